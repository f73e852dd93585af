"""Top-k selection and consecutive row numbering without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
)

from nestweave.operators.skew import get_shuffle_partitions
from nestweave.sources import scratch

# monotonically_increasing_id stores the row offset in this many low bits, below the partition id.
_OFFSET_BITS = 33


def require_positive(name: str, value: int) -> None:
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def require_fraction(name: str, value: float) -> None:
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {value}")


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with the 1-based rank ``place`` prepended."""
    require_positive("k", k)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark's window group limit keeps only ``k`` rows per group and task before the shuffle. If ``k``
    exceeds the threshold for that optimisation, a partial top-k runs per hash bucket first.
    """
    require_positive("k", k)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("place", rank).where(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, pmod(F.hash(*df.columns), get_shuffle_partitions(df))
        )
    return rank_and_limit(df, *keys)


def sort_positions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add an id increasing in the total order ``order_by``, with gaps only between partitions."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers. ``order_by`` must define a total order.

    Each range partition is numbered independently and offset by the sizes of preceding partitions.
    """
    with_positions = scratch.materialize(
        sort_positions(df, order_by, output_col), "positions"
    )
    with_partition_id = with_positions.withColumn(
        "_range", shiftright(output_col, _OFFSET_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = (
        with_partition_id.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_start"))
    )
    row_offset = col(output_col).bitwiseAND(2**_OFFSET_BITS - 1)
    numbered = with_partition_id.join(broadcast(offsets), "_range").withColumn(
        output_col, col("_start") + row_offset
    )
    return numbered.select(*df.columns, output_col)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a per-group cumulative sum of ``value_col``, excluding the current row.

    Rows are ordered by ``bucket_cols``, then ``order_by``. Each bucket is summed independently and
    offset by the totals of preceding buckets, so the task that handles a whole group processes
    only one row per bucket.
    """
    keys = [*group_cols, *bucket_cols]
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offset = F.sum("_total").over(
        preceding_window.partitionBy(*group_cols).orderBy(*bucket_cols)
    )
    local_sum = F.sum(value_col).over(
        preceding_window.partitionBy(*keys).orderBy(order_by)
    )
    bucket_totals = df.groupBy(keys).agg(F.sum(value_col).alias("_total"))
    with_offsets = df.join(
        bucket_totals.select(*keys, bucket_offset.alias("_start")), keys
    )
    total = coalesce("_start", lit(0)) + coalesce(local_sum, lit(0))
    return with_offsets.select(*df.columns, total.alias(output_col))
