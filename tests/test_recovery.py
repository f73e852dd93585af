"""Jobs must return the same rows after executor loss removes shuffle files and cached blocks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from nestweave.operators.nesting import nest
from tests.support import rows, settings


@pytest.fixture
def lose_executor(spark):
    """Return a function that drops each new shuffle's first map output and each cache's first block."""
    spark_package = spark._jvm.org.apache.spark
    spark_env = spark_package.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()

    def get_shuffle_ids() -> set[str]:
        return set(map_output_tracker.shuffleStatuses().keys().mkString(" ").split())

    existing_shuffle_ids = get_shuffle_ids()

    def simulate_executor_loss() -> int:
        new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
        for shuffle_id in new_shuffle_ids:
            status = map_output_tracker.shuffleStatuses().get(int(shuffle_id))
            if status.isDefined():
                status.get().removeMapOutput(0, block_manager.blockManagerId())
        map_output_tracker.incrementEpoch()
        for rdd_id in spark._jsc.getPersistentRDDs().keySet():
            block_manager.removeBlock(spark_package.storage.RDDBlockId(rdd_id, 0), True)
        return len(new_shuffle_ids)

    return simulate_executor_loss


def test_salted_chunks_are_recomputed_deterministically(spark, at_scale, lose_executor):
    entries_df = spark.range(600, numPartitions=6).selectExpr(
        "id % 2 AS key", "id % 7 AS item"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        documents_df = nest(spark.range(2).toDF("key"), entries_df, "key", "items")
        expected = sorted(documents_df.collect())
        assert lose_executor()
        assert sorted(documents_df.collect()) == expected
    assert documents_df.agg(F.sum(size("items"))).first()[0] == 600
