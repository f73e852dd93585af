"""Cross-document substring deduplication using Rabin-Karp rolling hashes.

Every window of a fixed number of words gets a rolling hash. Spark groups the hashes to find those
that occur in multiple documents. Each document's duplicate windows are then merged into maximal
intervals and removed, keeping the occurrence in the earliest document.

The grouping shuffles only hashes and ids, packed into arrays, at about nine bytes per window.
A second, independent hash selects the shuffle partition, so two different windows collide only if
both hashes match. The collision probability per window is (windows per partition) / 2**64 and
does not grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    length,
)
from xxhash import xxh3_64_intdigest

from nestweave.llm.batches import find_run_boundaries, split_batches, values
from nestweave.llm.columns import ROW_COLUMN, wrap_rows, unwrap_rows, encode_utf8
from nestweave.operators.ranking import require_positive
from nestweave.operators.skew import HotKeys, get_shuffle_partitions

# Odd multipliers for the two polynomial hashes, which are computed modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_SHARD_HASH_BASE = 0xD1342543DE82EF95
_SLICE_BYTES = 4 << 20
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_PACKED_WINDOWS_SCHEMA = (
    "shard INT, seen BOOLEAN, ids ARRAY<BIGINT>, hashes ARRAY<BIGINT>"
)
_REMOVAL_SCHEMA = "n_words BIGINT, n_removed BIGINT, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>, rest BINARY"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Returns every row with three added columns: ``n_words`` (before removal), ``n_removed``, and
    ``removed``, the maximal ``(start, end)`` intervals of zero-based word positions, end exclusive.
    Windows are matched against the original input, without normalizing words. Whitespace between
    the remaining words is preserved.

    Ids must be integers. Null texts, texts shorter than a window and rows with a null id are left
    unchanged and do not affect other rows. Repeats within a text or between rows that share an id,
    such as duplicate rows, are not removed. A text with all its words removed becomes empty, and
    long texts are searched in full. Other columns pass through unless an added column has the same
    name. Empty input returns no rows.
    """
    removal = col("cut")
    intervals = arrays_zip(removal.starts, removal.ends).cast(
        "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
    )
    output_columns = {
        text_column: _remaining_text(text_column),
        "n_words": removal.n_words,
        "n_removed": removal.n_removed,
        "removed": intervals,
    }
    return unwrap_rows(
        _with_removals(docs, window_words, id_column, text_column), output_columns
    )


def deduplicate_passages(
    docs: DataFrame,
    window_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows with all words removed."""
    rows = _with_removals(docs, window_words, id_column, text_column)
    retained = rows.where(col("cut.rest").isNull() | (length("cut.rest") > 0))
    return unwrap_rows(retained, {text_column: _remaining_text(text_column)})


def rolling_hashes(
    tokens: np.ndarray, width: int, base: int = _HASH_BASE
) -> np.ndarray:
    """Compute the polynomial hash of every window of ``width`` tokens, in O(1) per window.

    Each hash is the difference of two prefix sums, rescaled to be independent of its position.
    """
    num_windows = max(len(tokens) - width + 1, 0)
    powers = np.full(len(tokens), base, np.uint64).cumprod()
    inverse_powers = np.full(num_windows, pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows at ascending ``starts`` into maximal intervals and return their starts and ends."""
    if not len(starts):
        return starts, starts
    has_gap = np.diff(starts) > width
    return starts[np.append(True, has_gap)], starts[np.append(has_gap, True)] + width


def _with_removals(
    docs: DataFrame, width: int, id_column: str, text_column: str
) -> DataFrame:
    """Wrap each row and add its removal result as the ``cut`` struct column."""
    require_positive("window_words", width)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), encode_utf8(text_column).alias("text")
    )
    repeats = _find_repeated_windows(texts.where(col("id").isNotNull()), width)
    # Each list is bounded by its document's length, but together they are too large to broadcast.
    repeats_by_id = (
        repeats.groupBy("id").agg(collect_list("hash").alias("repeats")).hint("merge")
    )
    rows = wrap_rows(docs, id=col(id_column).cast("long"))
    joined = HotKeys.find(texts, "id").join(rows, repeats_by_id, ["id"], "left")
    return joined.withColumn(
        "cut", _remove_windows(col(ROW_COLUMN)[text_column], col("repeats"), width)
    )


def _remaining_text(text_column: str) -> Column:
    return coalesce(col("cut.rest").cast("string"), col(ROW_COLUMN)[text_column])


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(id, hash)`` for each window that also occurs in a document with a smaller id."""
    shards = get_shuffle_partitions(texts)
    # Sorting puts the smallest id first in each slice and keeps slices deterministic on task retries.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    packed = sorted_texts.mapInArrow(
        partial(_pack_window_hashes, width=width, shards=shards), _PACKED_WINDOWS_SCHEMA
    )
    windows = packed.repartitionById(shards, "shard").select(
        "shard", "seen", inline(arrays_zip("ids", "hashes")).alias("id", "hash")
    )
    first_id = F.min("id").over(Window.partitionBy("hash", "shard"))
    is_duplicate = col("seen") | (col("id") > col("first_id"))
    return (
        windows.withColumn("first_id", first_id)
        .where(is_duplicate)
        .select("id", "hash")
    )


def _pack_window_hashes(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct window hashes, packed into arrays by shard.

    A window is marked ``seen`` if it occurs under a smaller id in the same slice. These known
    duplicates need no further comparison and are salted by id to avoid skew, so even the most
    common passage sends only one unsalted entry per slice to its shard.
    """
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        doc_tokens = [_hash_words(text) for text in values(batch["text"])]
        tokens = np.concatenate(doc_tokens)
        doc_indices = np.repeat(np.arange(len(doc_tokens)), list(map(len, doc_tokens)))
        hashes = rolling_hashes(tokens, width)
        valid_starts = np.flatnonzero(
            doc_indices[: len(hashes)] == doc_indices[width - 1 :]
        )
        shard_hashes = (
            rolling_hashes(tokens, width, _SHARD_HASH_BASE)[valid_starts]
            >> np.uint64(32)
        ).view(np.int64)
        ids = batch["id"].to_numpy()[doc_indices[valid_starts]]
        hashes = hashes[valid_starts].view(np.int64)

        # Codes are assigned in order of appearance, so a first occurrence raises the running maximum.
        codes, _ = pd.factorize(hashes)
        emit_mask = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        seen = ids > ids[emit_mask][codes]
        emit_mask[seen] = (
            ~pd.DataFrame({"id": ids[seen], "code": codes[seen]})
            .duplicated()
            .to_numpy()
        )

        group_keys = (
            np.where(seen, shard_hashes + ids, shard_hashes) % shards * 2 + seen
        )[emit_mask]
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(2 * shards)), kind="stable"
        )
        boundaries = find_run_boundaries(group_keys[order])
        unique_keys = group_keys[order[boundaries[:-1]]]
        offsets = pa.array(boundaries, pa.int32())
        yield pa.record_batch(
            {
                "shard": pa.array(unique_keys // 2, pa.int32()),
                "seen": unique_keys % 2 == 1,
                "ids": pa.ListArray.from_arrays(offsets, ids[emit_mask][order]),
                "hashes": pa.ListArray.from_arrays(offsets, hashes[emit_mask][order]),
            }
        )


def _remove_windows(text: Column, repeated_hashes: Column, width: int) -> Column:
    count_fields = [("n_words", pa.int64()), ("n_removed", pa.int64())]
    interval_fields = [("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
    result_type = pa.struct([*count_fields, *interval_fields, ("rest", pa.binary())])

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows_udf(texts: pa.Array, hash_lists: pa.Array) -> pa.Array:
        removals = (
            _remove_windows_from_text(text, hashes.values, width)
            for text, hashes in zip(values(texts), hash_lists)
        )
        return pa.array(removals, result_type)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return remove_windows_udf.asNondeterministic()(encode_utf8(text), repeated_hashes)


def _remove_windows_from_text(
    text: bytes, repeated_hashes: pa.Array | None, width: int
) -> tuple:
    """Return a ``_REMOVAL_SCHEMA`` tuple; ``rest`` is null for unchanged text to avoid resending it."""
    if repeated_hashes is None:
        return len(text.split()), 0, [], [], None
    tokens = _hash_words(text)
    hashes = rolling_hashes(tokens, width).view(np.int64)
    sorted_repeats = np.sort(repeated_hashes.to_numpy())
    candidates = sorted_repeats.take(
        np.searchsorted(sorted_repeats, hashes), mode="clip"
    )
    starts, ends = merge_windows(np.flatnonzero(candidates == hashes), width)
    if not len(starts):
        return len(tokens), 0, [], [], None
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    retained_ranges = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    remaining = b"".join(text[start:end] for start, end in retained_ranges)
    remaining = remaining.rstrip() if ends[-1] == len(tokens) else remaining
    return len(tokens), int((ends - starts).sum()), starts, ends, remaining


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
