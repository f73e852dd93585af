"""Mergeable quantile sketches as DataFrames (based on Masson, Rim and Lee, DDSketch, 2019).

A sketch counts values in buckets whose widths grow geometrically, so every quantile has a bounded
relative error and a group needs only a few hundred rows regardless of its size. Merging sums the
bucket counts, so it is lossless and independent of order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_column: str, accuracy: float = 0.01
) -> DataFrame:
    """Sketch each group's non-negative values as ``(*keys, bucket, weight)``, ignoring nulls.

    ``bucket`` is within the relative error ``accuracy`` of all values that it counts.
    """
    if not 0 < accuracy < 1:
        raise ValueError(f"accuracy must be between 0 and 1, not {accuracy}")
    gamma = (1 + accuracy) / (1 - accuracy)
    upper_bound = F.pow(lit(gamma), ceil(log(gamma, value_column)))
    bucket = when(col(value_column) > 0, upper_bound * (1 - accuracy)).otherwise(0.0)
    non_null = df.where(col(value_column).isNotNull())
    return non_null.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("weight")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. All sketches must have the same accuracy."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Estimate the quantiles of each sketch as ``(*keys, weight, *probabilities)``.

    Each estimate is the smallest bucket whose cumulative weight fraction reaches the probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    quantile_exprs = [
        F.min(when(col("reached") >= probability, col("bucket"))).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("weight").alias("weight"), *quantile_exprs)
