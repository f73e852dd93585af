"""Density, triangle counts and the degree distribution of an undirected graph.

A wedge is a vertex with two of its neighbours; transitivity is the fraction of wedges closed by an
edge. The triangle functions expect a simple graph: distinct edges with ``src < dst``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)

from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    degrees,
    triplets,
)
from nestweave.operators.nesting import CHUNK_COLUMN, pack
from nestweave.operators.ranking import require_fraction
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

# Z-score for a two-sided 99% confidence interval.
_Z_SCORE = 2.58


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return one row with the exact number of ``triangles``.

    Each edge is oriented toward its higher-degree endpoint. This caps out-degree at sqrt(2m), gives
    hubs the fewest targets, and counts each triangle once, as a common target of an edge's endpoints.
    """
    edges_with_degrees = triplets(degrees(edges), edges)
    is_forward = col("src_degree") <= col("dst_degree")
    oriented_edges = edges_with_degrees.select(
        when(is_forward, col("src")).otherwise(col("dst")).alias("id"),
        when(is_forward, col("dst")).otherwise(col("src")).alias("target"),
    )
    oriented_edges = scratch.materialize(oriented_edges, "pointed")
    adjacency_lists = pack(oriented_edges, ["id"], "target", "targets").drop(
        CHUNK_COLUMN
    )
    two_hop_targets = lookup_join(
        oriented_edges, adjacency_lists.toDF("target", "further"), "target"
    )
    common_target_count = size(array_intersect("targets", "further"))
    return two_hop_targets.join(adjacency_lists, "id").agg(
        coalesce(F.sum(common_target_count), lit(0)).alias("triangles")
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return one row of vertex, edge and triangle counts, max degree, density and transitivity."""
    counts = degrees(edges).agg(
        count("*").alias("vertices"),
        floor(F.sum("degree") / 2).alias("edges"),
        F.max("degree").alias("max_degree"),
        _wedge_count().cast("double").alias("wedges"),
    )
    counts = counts.fillna(0).withColumn("triangles", count_triangles(edges).scalar())
    ordered_pairs = col("vertices") * (col("vertices") - 1.0)
    return counts.withColumns(
        {
            "density": try_divide(2 * col("edges"), ordered_pairs),
            "transitivity": try_divide(3 * col("triangles"), "wedges"),
        }
    ).drop("wedges")


def wedge_sample_size(error: float) -> int:
    """Return the sample size to estimate transitivity within +/- ``error`` at 99% confidence."""
    require_fraction("error", error)
    return math.ceil((_Z_SCORE / 2 / error) ** 2)


def approx_transitivity(edges: DataFrame, error: float = 0.002) -> DataFrame:
    """Return one row with the exact number of ``wedges`` and the estimated ``transitivity``.

    Each vertex's neighbours are hashed into buckets, and the wedges within a bucket are checked for
    closure. All wedges are equally likely to be sampled, and the bucket count is chosen to sample
    about ``wedge_sample_size(error)`` of them, regardless of graph or hub size. Graphs with fewer
    wedges are counted exactly.
    """
    sample_size = wedge_sample_size(error)
    num_wedges = int(degrees(edges).agg(_wedge_count()).first()[0] or 0)
    bucket = pmod(
        xxhash64("id", "neighbor"), max(math.ceil(num_wedges / sample_size), 1)
    )
    bucketed_edges = symmetrize_edges(edges).select("id", bucket, "neighbor")
    join_keys = ["id", "bucket"]
    sampled_wedges = bucketed_edges.toDF(*join_keys, "src").join(
        bucketed_edges.toDF(*join_keys, "dst"), join_keys
    )
    endpoint_counts = (
        sampled_wedges.where(col("src") < col("dst")).groupBy(*ENDPOINT_COLUMNS).count()
    )
    flagged_counts = endpoint_counts.join(
        edges.withColumn("closed", lit(1)), list(ENDPOINT_COLUMNS), "left"
    ).fillna(0)
    closed_fraction = try_divide(F.sum(col("count") * col("closed")), F.sum("count"))
    return flagged_counts.select(
        lit(num_wedges).cast("long").alias("wedges"),
        closed_fraction.alias("transitivity"),
    )


def approx_degree_quantiles(
    edges: DataFrame, quantiles: Sequence[float], rank_error: float = 0.0001
) -> DataFrame:
    """Return ``(quantile, degree)`` rows, each an observed degree ranked within ``rank_error``."""
    percentiles = percentile_approx(
        "degree", list(quantiles), math.ceil(1 / rank_error)
    )
    exploded = (
        degrees(edges).agg(percentiles.alias("found")).select(posexplode("found"))
    )
    return exploded.select(lit(list(quantiles))[col("pos")], "col").toDF(
        "quantile", "degree"
    )


def _wedge_count() -> Column:
    degree = col("degree").cast("decimal(14, 0)")
    return F.sum(degree * (degree - 1)) / 2
