"""DataFrame utilities shared across the library."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether ``df`` fits within ``share`` times the session's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= share * sql_conf.autoBroadcastJoinThreshold()


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a subset of ``df`` that includes every row matching ``keys``.

    If only ``keys`` is small enough to broadcast, a semi join filters ``df`` during the scan. This
    avoids shuffling all of ``df`` in a later outer or anti join from ``keys``, which cannot
    broadcast that side. Otherwise, ``df`` is returned unchanged.
    """
    if fits_broadcast(df) or not fits_broadcast(keys):
        return df
    return df.join(broadcast(keys.distinct()), keys.columns, "left_semi")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action on independent items, one thread each, so their jobs share the cluster."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
