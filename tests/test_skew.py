"""Salting must distribute hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from nestweave.frames import create_small_dataframe
from nestweave.operators import ranking
from nestweave.operators.nesting import nest, unnest
from nestweave.operators.skew import HotKeys, balanced_join, lookup_join
from tests.support import physical_plan, rows, settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id"))
    value = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(3000, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_hot_keys_are_salted(facts, at_scale):
    assert set(HotKeys.find(facts, "key").ways) == {7, None}


def test_more_partitions_allow_more_hot_keys(spark, at_scale):
    keys_df = spark.range(1200 * 5).select((col("id") % 1200).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": 400}):
        assert len(HotKeys.find(keys_df, "key").ways) == 1200


def test_hot_key_detection_skips_small_inputs(facts):
    assert not HotKeys.find(facts, "key")


def test_hot_key_detection_uses_row_weights(spark, at_scale):
    lengths_df = spark.range(200).withColumn(
        "length", when(col("id") == 5, 900).otherwise(1)
    )
    assert set(HotKeys.find(lengths_df, "id", col("length")).ways) == {5}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, facts, at_scale, how):
    lookup_df = spark.range(1, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    salted_df = lookup_join(facts, lookup_df, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert rows(salted_df) == rows(facts.join(lookup_df, "key", how))


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, facts, at_scale
):
    lookup_df = spark.range(3000).toDF("key")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert largest_partition_share(facts.join(lookup_df, "key")) > 0.4
        assert largest_partition_share(lookup_join(facts, lookup_df, "key")) < 0.25


def test_rows_with_maps_can_be_salted(spark, facts, at_scale):
    with_map_df = facts.withColumn("more", struct(create_map(lit(1), "value")))
    assert (
        lookup_join(with_map_df, spark.range(7, 8).toDF("key"), "key").count() == 1000
    )


def test_nest_distributes_hot_key_across_partitions(spark, facts, at_scale):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        documents_df = nest(spark.range(3000).toDF("key"), facts, "key", "values")
        assert largest_partition_share(unnest(documents_df, "key", "values")) < 0.25


def test_lookup_join_forces_broadcast_once_size_check_passes(spark, facts):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        joined_df = lookup_join(facts, spark.range(10).toDF("key"), "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "BroadcastHashJoin" in physical_plan(joined_df)


def test_balanced_join_distributes_keys_skewed_on_both_sides(spark, at_scale):
    def create_join_input(value_col, key_counts):
        keys = [key for key, count in enumerate(key_counts) for _ in range(count)]
        return create_small_dataframe(
            spark, list(zip(keys, range(len(keys)))), f"key INT, {value_col} INT"
        )

    left_df = create_join_input("x", [120, 30, 1, 0, 2])
    right_df = create_join_input("y", [40, 90, 1, 3, 0])
    joined_df = balanced_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_number_rows_has_no_gaps_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**40), 2**40), 500)
    df = create_small_dataframe(spark, [(value,) for value in ids], "id BIGINT")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ranking.number_rows(df, ["id"], "number")
    assert rows(numbered_df) == [(value, i) for i, value in enumerate(sorted(ids))]


def test_running_total_continues_across_buckets(spark):
    df = spark.range(20).selectExpr("id % 2 AS parity", "id DIV 6 AS bucket", "id")
    totals_df = ranking.running_total(df, ["parity"], ["bucket"], "id", "id", "before")
    expected = [(value, sum(range(value % 2, value, 2))) for value in range(20)]
    assert rows(totals_df.select("id", "before")) == expected


def test_top_k_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    expected = [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    top_k_df = ranking.top_k_per_group(df, ["group"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert rows(top_k_df) == expected
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 1}):
        assert rows(ranking.top_k_per_group(df, ["group"], [desc("id")], 2)) == expected
