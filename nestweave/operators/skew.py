"""Salted joins for skewed data.

Rows with a hot key are distributed across several salt buckets, and the matching rows on the other
side are replicated to each bucket. All other keys use salt 0 and add no overhead. The choice of hot
keys only affects load balancing, never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from nestweave.frames import fits_broadcast

MIN_ROWS_SETTING = "spark.nestweave.skew.minRows"
DEFAULT_MIN_ROWS = 100_000
SALT = "_salt"

# Hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
_HOT_KEY_LOAD_FRACTION = 1 / 4
_SALT_BUCKET_LOAD_FRACTION = 1 / 16
# Expected number of sampled rows for the smallest key that can qualify as hot.
_SAMPLED_ROWS = 100
# Spark cannot hash columns containing these types.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


@dataclass(frozen=True)
class HotKeys:
    """Hot key values (at most a few per shuffle partition) and their salt bucket counts."""

    ways: Mapping[Any, int] = field(default_factory=dict)
    salt: str = SALT

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: str,
        weight: Column | None = None,
        num_partitions: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling the key column. Small inputs are skipped.

        ``weight`` is the number of rows each row represents, such as the size of an array column.
        ``num_partitions`` is the target partition count and defaults to the shuffle setting.
        """
        if _is_below_skew_threshold(df):
            return cls()
        sampling_interval = max(_get_min_rows(df) / _SAMPLED_ROWS, 1.0)
        weight = lit(1) if weight is None else weight
        loads = df.select(col(key).alias("key"), weight.alias("load"))
        sample = loads.where(rand(0) * sampling_interval < col("load"))
        estimated_loads = sample.withColumn(
            "load", greatest("load", lit(sampling_interval))
        )
        return cls(_compute_salt_factors(estimated_loads, num_partitions))

    def __bool__(self) -> bool:
        return bool(self.ways)

    @property
    def columns(self) -> list[str]:
        """The salt columns added by ``scatter`` and ``replicate``; empty if no key is hot."""
        return [self.salt] if self else []

    def ways_of(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key."""
        salt_factor = when(col(key).isNull(), self.ways.get(None, 1))
        non_null_factors = {
            value: factor for value, factor in self.ways.items() if value is not None
        }
        if non_null_factors:
            factor_map = create_map(
                [lit(element) for item in non_null_factors.items() for element in item]
            )
            salt_factor = salt_factor.when(
                col(key).isin(list(non_null_factors)), factor_map[col(key)]
            )
        return salt_factor.otherwise(1)

    def scatter(self, df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt for its key by hashing the ``by`` columns or the whole row.

        The whole-row hash includes the input partition ID so that duplicate rows are spread too.
        Unlike a random salt, this one is deterministic across task retries.
        """
        if not self:
            return df
        salt_factor = self.ways_of(key)
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        salt_bucket = pmod(
            F.hash(*(by or [spark_partition_id(), *hashable_columns])), salt_factor
        )
        return df.withColumn(self.salt, when(salt_factor > 1, salt_bucket).otherwise(0))

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        if not self:
            return df
        return df.withColumn(
            self.salt, explode(sequence(lit(0), self.ways_of(key) - 1))
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        """Join salted ``facts`` to a replicated ``lookup`` table, salting on the first join key."""
        replicated = self.replicate(lookup, join_keys[0])
        joined = self.scatter(facts, join_keys[0]).join(
            replicated, join_keys + self.columns, how
        )
        return joined.drop(self.salt) if self else joined


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join ``facts`` with many rows per key to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if
    it fits the session's threshold. Otherwise, hot values of the first join key are salted. They
    are detected in ``facts``, or in ``like``, a similar DataFrame that is cheaper to scan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        # The size estimate may differ inside a larger plan, and a shuffle here would be unsalted.
        return facts.join(
            lookup if _is_below_skew_threshold(facts) else broadcast(lookup),
            join_keys,
            how,
        )
    hot_keys = HotKeys.find(facts if like is None else like, join_keys[0], weight)
    return hot_keys.join(facts, lookup, join_keys, how)


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a skew-aware many-to-many inner join.

    A key's load is its number of output rows. For each hot key, the side with more rows is salted
    and the other side is replicated.
    """
    key_counts = (
        left.groupBy(key)
        .agg(count("*").alias("left_rows"))
        .join(right.groupBy(key).agg(count("*").alias("right_rows")), key)
    )
    load = col("left_rows").cast("double") * col("right_rows")
    key_with_side = struct(key, col("left_rows") >= col("right_rows"))
    salt_factors = _compute_salt_factors(
        key_counts.select(key_with_side.alias("key"), load.alias("load"))
    )
    if not salt_factors:
        return left.join(right, key)
    left_factors = {
        value: factor for (value, is_left), factor in salt_factors.items() if is_left
    }
    right_factors = {
        value: factor
        for (value, is_left), factor in salt_factors.items()
        if not is_left
    }
    left_hot_keys = HotKeys(left_factors, "_left_salt")
    right_hot_keys = HotKeys(right_factors, "_right_salt")
    salt_columns = left_hot_keys.columns + right_hot_keys.columns
    # Repartition even small inputs so that the large output is not produced by a single task.
    num_partitions = get_shuffle_partitions(left)
    left = right_hot_keys.replicate(left_hot_keys.scatter(left, key), key).repartition(
        num_partitions, key, *salt_columns
    )
    right = left_hot_keys.replicate(
        right_hot_keys.scatter(right, key), key
    ).repartition(num_partitions, key, *salt_columns)
    return left.join(right, [key, *salt_columns]).drop(*salt_columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``df``."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _is_below_skew_threshold(df: DataFrame) -> bool:
    """Check ``df`` against a reduced broadcast threshold, as hot key rows compress very well."""
    return fits_broadcast(df, share=1 / 4)


def _get_min_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _compute_salt_factors(
    loads: DataFrame, num_partitions: int | None = None
) -> dict[Any, int]:
    """Map the hot keys in ``(key, load)`` rows to salt bucket counts, in descending load order."""
    min_rows = _get_min_rows(loads)
    num_partitions = num_partitions or get_shuffle_partitions(loads)
    # At most this many keys can exceed the hot key threshold, so the limit never drops one.
    max_hot_keys = math.ceil(num_partitions / _HOT_KEY_LOAD_FRACTION)
    top_loads = (
        loads.rollup("key")
        .agg(F.sum("load").alias("load"), grouping("key").alias("is_total"))
        .where(col("load") >= min_rows)
        .orderBy(desc("is_total"), desc("load"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    if not top_loads:
        return {}
    total_row, *key_rows = top_loads
    avg_partition_load = total_row.load / num_partitions
    bucket_load = max(avg_partition_load, min_rows) * _SALT_BUCKET_LOAD_FRACTION
    hot_key_rows = (
        row
        for row in key_rows
        if row.load > avg_partition_load * _HOT_KEY_LOAD_FRACTION
    )
    return {row.key: math.ceil(row.load / bucket_load) for row in hot_key_rows}
