"""Reconcile a stored document collection against its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, struct, when

from nestweave.operators.documents import find_by_key
from nestweave.operators.nesting import get_first_chunks, unnest

_DIFF_COUNT_COLUMNS = ("missing_entries", "extra_entries")


def diff_documents(
    actual: DataFrame,
    key: str,
    expected: DataFrame,
    entries: DataFrame | None = None,
    array_col: str | None = None,
) -> DataFrame:
    """Return one row per document that differs between ``actual`` and ``expected``.

    The output is ``(document_key, status, changed_fields, missing_entries, extra_entries)``, where
    ``status`` is ``missing``, ``extra`` or ``changed``.

    ``expected`` has one row per document with its top-level fields, and ``entries`` has one row per
    expected element of ``array_col``. Rows in ``entries`` with no match in ``expected`` are
    ignored. Comparisons are null-safe, and arrays are compared as multisets.
    """
    fields = sorted(expected.drop(key).columns)
    expected_struct = col("wanted")
    actual_struct = col("found")
    joined = expected.select(key, struct(fields).alias("wanted")).join(
        get_first_chunks(actual).select(key, struct(fields).alias("found")), key, "full"
    )
    if entries is None:
        joined = joined.withColumns(
            dict.fromkeys(_DIFF_COUNT_COLUMNS, lit(0).cast("long"))
        )
    else:
        expected_entries = find_by_key(entries, key, expected.select(key))
        joined = joined.join(
            _diff_entries(expected_entries, unnest(actual, key, array_col), key),
            key,
            "left",
        )
    mismatch_exprs = [
        when(~expected_struct[field].eqNullSafe(actual_struct[field]), field)
        for field in fields
    ]
    changed_fields = concat_ws(",", *mismatch_exprs)
    status = (
        when(actual_struct.isNull(), "missing")
        .when(expected_struct.isNull(), "extra")
        .otherwise("changed")
    )
    report = joined.fillna(0, list(_DIFF_COUNT_COLUMNS)).select(
        col(key).cast("string").alias("document_key"),
        status.alias("status"),
        when(status == "changed", changed_fields).otherwise("").alias("changed_fields"),
        *_DIFF_COUNT_COLUMNS,
    )
    return report.where(
        "status != 'changed' OR changed_fields != '' OR missing_entries + extra_entries > 0"
    )


def _diff_entries(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Count missing and extra entries per document.

    Matching entries cancel out before grouping by document, so a long array is not a hot key.
    """
    signed_expected = expected.withColumn("_sign", lit(1))
    signed_actual = actual.withColumn("_sign", lit(-1))
    signed_entries = signed_expected.unionByName(signed_actual)
    count_diffs = signed_entries.groupBy(expected.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    count_diff = col("_balance")
    return (
        count_diffs.where(count_diff != 0)
        .groupBy(key)
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("missing_entries"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_entries"),
        )
    )
