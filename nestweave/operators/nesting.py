"""Operators for documents with a nested array of arbitrary length.

An array too large for one row is stored in chunks: rows that repeat the document's top-level fields
and have different chunk ids in ``piece``. Every document has chunk 0, the only one that may be
empty; later chunk ids may have gaps. The readers also accept plain collections, which have no
``piece`` column but may split a document across rows in the same way.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    inline_outer,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from nestweave.operators.documents import find_by_key
from nestweave.operators.skew import HotKeys, lookup_join
from nestweave.sources import scratch

CHUNK_COLUMN = "piece"
MAX_ENTRIES_SETTING = "spark.nestweave.lists.maxEntries"
DEFAULT_MAX_ENTRIES = 10_000


def get_max_entries(df: DataFrame) -> int:
    """Return the maximum number of entries per chunk from the DataFrame's session config."""
    return int(df.sparkSession.conf.get(MAX_ENTRIES_SETTING, str(DEFAULT_MAX_ENTRIES)))


def pack(df: DataFrame, keys: list[str], value_col: str, array_col: str) -> DataFrame:
    """Collect ``value_col`` per group into size-limited arrays as ``(*keys, piece, array_col)``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(value_col)) - 1
    return (
        df.withColumn(CHUNK_COLUMN, floor(position / get_max_entries(df)))
        .groupBy(*keys, CHUNK_COLUMN)
        .agg(collect_list(value_col).alias(array_col))
    )


def nest(
    parents: DataFrame,
    entries: DataFrame,
    key: str,
    array_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Nest the non-key columns of ``entries`` as structs in the matching parent's ``array_col``.

    Parents without entries get an empty array, and orphaned entries are dropped. Entries are
    shuffled once, with hot keys salted across multiple tasks. Hot keys are detected in ``entries``,
    or in ``like`` if given: a DataFrame with a similar key distribution that is cheaper to scan.
    """
    fields = [column for column in entries.columns if column != key]
    entries = entries.where(col(key).isNotNull())
    hot_keys = HotKeys.find(entries if like is None else like, key)
    join_keys = [key, *hot_keys.columns]
    salted_entries = hot_keys.scatter(entries, key).select(
        *join_keys, struct(*fields).alias("entry")
    )
    # The chunks are larger than Spark estimates and already partitioned, so shuffle the parents.
    chunks = pack(salted_entries, join_keys, "entry", array_col).hint("merge")
    joined = hot_keys.replicate(parents, key).join(chunks, join_keys, "left")
    chunk_id = coalesce(CHUNK_COLUMN, lit(0))
    if hot_keys:
        joined = joined.where((col(hot_keys.salt) == 0) | col(array_col).isNotNull())
        chunk_id = chunk_id * hot_keys.ways_of(key) + col(hot_keys.salt)
    return joined.select(
        *parents.columns,
        chunk_id.alias(CHUNK_COLUMN),
        coalesce(array_col, array()).alias(array_col),
    )


def get_first_chunks(documents: DataFrame) -> DataFrame:
    """Return one row per document, for reading its top-level fields."""
    if CHUNK_COLUMN in documents.columns:
        return documents.where(col(CHUNK_COLUMN) == 0).drop(CHUNK_COLUMN)
    array_cols = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return documents.drop(*array_cols).distinct() if array_cols else documents


def unnest(documents: DataFrame, key: str, array_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per entry with the document key and the entry's fields."""
    return documents.select(key, inline(array_col))


def entry_count(array_col: str) -> Column:
    """Return the array size for a single row, treating a null array as empty."""
    return coalesce(array_size(array_col), lit(0)).cast("long")


def list_lengths(
    documents: DataFrame, key: str | list[str], array_col: str, length_col: str
) -> DataFrame:
    """Return each document's total array length across all chunks as ``(*key, length_col)``."""
    return documents.groupBy(key).agg(F.sum(entry_count(array_col)).alias(length_col))


def flatten(
    documents: DataFrame, key: str, array_col: str, length_col: str
) -> DataFrame:
    """Return one row per entry, with its document's fields and total array length.

    A document without entries produces one row with null entry fields.
    """
    lengths = list_lengths(documents, key, array_col, length_col)
    with_lengths = lookup_join(documents, lengths, key, weight=entry_count(array_col))
    with_lengths = with_lengths.where(
        (entry_count(array_col) > 0) | (col(length_col) == 0)
    )
    return with_lengths.select(
        *documents.drop(CHUNK_COLUMN, array_col).columns,
        length_col,
        inline_outer(array_col),
    )


def ensure_chunk_columns(documents: DataFrame, array_col: str) -> DataFrame:
    """Add ``piece`` and ``array_col`` if missing, defaulting to 0 and an empty array."""
    if CHUNK_COLUMN not in documents.columns:
        documents = documents.withColumn(CHUNK_COLUMN, lit(0).cast("long"))
    return (
        documents
        if array_col in documents.columns
        else documents.withColumn(array_col, array())
    )


def build_append_chunks(
    documents: DataFrame, entries: DataFrame, key: str, array_col: str
) -> DataFrame:
    """Build the new chunk rows that append ``entries`` to ``array_col`` in ``documents``.

    Existing arrays are not read, and entries without a matching document are dropped.
    """
    matched_chunks = find_by_key(
        ensure_chunk_columns(documents, array_col).drop(array_col),
        key,
        entries.select(key),
    )
    fields = matched_chunks.drop(CHUNK_COLUMN).columns
    new_chunks = nest(
        matched_chunks.groupBy(fields).agg(F.max(CHUNK_COLUMN).alias("_last")),
        entries,
        key,
        array_col,
    )
    chunk_id = (col("_last") + col(CHUNK_COLUMN) + 1).alias(CHUNK_COLUMN)
    return new_chunks.where(entry_count(array_col) > 0).select(
        *fields, chunk_id, array_col
    )


def append_entries(
    documents: DataFrame, entries: DataFrame, key: str, array_col: str
) -> DataFrame:
    """Append entries to the documents' arrays, then run a cheap, best-effort chunk compaction."""
    new_chunks = scratch.materialize(
        build_append_chunks(documents, entries, key, array_col), "entries"
    )
    return compact_chunks(
        ensure_chunk_columns(documents, array_col).unionByName(new_chunks),
        key,
        array_col,
    )


def compact_chunks(documents: DataFrame, key: str, array_col: str) -> DataFrame:
    """Merge adjacent chunks that are at most half full, preserving entry order."""
    half_capacity = math.ceil(get_max_entries(documents) / 2)
    sizes = documents.select(key, CHUNK_COLUMN, entry_count(array_col).alias("_size"))
    offset = F.sum("_size").over(Window.partitionBy(key).orderBy(CHUNK_COLUMN)) - col(
        "_size"
    )
    # Small chunks that start in the same half-capacity interval always fit in a single chunk.
    group_id = when(
        col("_size") <= half_capacity, floor(offset / half_capacity)
    ).otherwise(-1 - col(CHUNK_COLUMN))
    with_groups = documents.join(
        sizes.select(key, CHUNK_COLUMN, group_id.alias("_group")), [key, CHUNK_COLUMN]
    )
    grouped = with_groups.groupBy(with_groups.drop(CHUNK_COLUMN, array_col).columns)
    return grouped.agg(
        F.min(CHUNK_COLUMN).alias(CHUNK_COLUMN), _concat_chunks(array_col)
    ).select(documents.columns)


def reassemble_documents(documents: DataFrame, array_col: str) -> DataFrame:
    """Merge each document's chunks for export. The full array must fit in a single row."""
    return documents.groupBy(documents.drop(CHUNK_COLUMN, array_col).columns).agg(
        _concat_chunks(array_col)
    )


def _concat_chunks(array_col: str) -> Column:
    chunk = struct(CHUNK_COLUMN, coalesce(array_col, array()).alias("entries"))
    return F.flatten(sort_array(collect_list(chunk)).entries).alias(array_col)
