"""Finding, deduplicating and updating documents by key."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from nestweave.frames import fits_broadcast
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch


def distinct_keys(df: DataFrame, output_col: str) -> DataFrame:
    """Return the first column's distinct values as ``output_col``, ready for a lookup join."""
    return scratch.materialize_if_large(
        df.select(df[0].alias(output_col)).distinct(), "keys"
    )


def find_by_key(
    documents: DataFrame, key: str, key_values: Any, fields: Sequence[str] | None = None
) -> DataFrame:
    """Filter documents by a single key value, or by the keys in a DataFrame's first column."""
    if isinstance(key_values, DataFrame):
        matched = lookup_join(
            documents, distinct_keys(key_values, key), key, "left_semi"
        )
    else:
        matched = documents.where(col(key) == lit(key_values))
    return matched.select(*(fields or documents.columns))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, then the other columns, ascending, nulls last.

    This uses an aggregation, so keys with many rows are reduced map-side before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    sort_cols = [
        *order_by,
        *(column for column in value_cols if column not in order_by),
    ]
    sort_exprs = [
        expr
        for column in sort_cols
        for expr in (isnull(column).alias(f"_no_{column}"), column)
    ]
    first_rows = df.groupBy(key).agg(F.min(struct(*sort_exprs)).alias("_first"))
    return first_rows.select(
        key, *(col("_first")[column].alias(column) for column in value_cols)
    )


def versioned_value(field: str, order_by: Sequence[str]) -> Column:
    """Return a struct of the ``order_by`` columns and the field's ``value``, or null if unset.

    The greatest struct determines the final value, however the updates are batched or replayed.
    """
    return when(col(field).isNotNull(), struct(*order_by, col(field).alias("value")))


def update_documents(documents: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply the non-null fields of ``updates`` (one row per key) to the matching documents.

    An update that matches no document is dropped, never inserted.
    """
    new_names = {field: f"_new_{field}" for field in updates.columns if field != key}
    joined = lookup_join(documents, updates.withColumnsRenamed(new_names), key, "left")
    update_exprs = {
        field: coalesce(new_name, field) for field, new_name in new_names.items()
    }
    return joined.withColumns(update_exprs).select(documents.columns)


def check_foreign_key(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Add a ``problem`` column: ``null_key``, ``unknown_key``, or null for a valid foreign key.

    The first column of ``targets`` lists the valid keys, duplicates allowed. If they are too large
    to broadcast, the distinct keys are checked first and ``df`` is joined only to the unknown ones.
    """
    keys = distinct_keys(targets, column)
    keys_are_valid = True
    if not fits_broadcast(keys):
        unknown_keys = df.select(column).distinct().join(keys, column, "left_anti")
        keys = scratch.materialize(unknown_keys, "unknown")
        keys_are_valid = False
    joined = lookup_join(df, keys.withColumn("_listed", lit(True)), column, "left")
    is_unknown = isnull("_listed") == keys_are_valid
    problem = when(isnull(column), "null_key").when(is_unknown, "unknown_key")
    return joined.select(*df.columns, problem.alias("problem"))
