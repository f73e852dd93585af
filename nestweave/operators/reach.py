"""Approximate the mean k-hop neighborhood size (reach) of a graph's vertices.

An accurate per-vertex sketch would send kilobytes along each edge. Since only the mean is needed,
two cheap passes suffice. The first estimates every neighborhood size from a small MinHash sketch
(Cohen, 1997). The second samples vertices in proportion to those estimates and computes their exact
neighborhood sizes, using one bit per sampled vertex. The exact sizes then correct the sum of the
estimates, giving an error that depends on the sample size but not on the graph.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, lit, log1p, log2, rint

from nestweave.frames import create_small_dataframe
from nestweave.functions.numbers import hash_uniform
from nestweave.functions.vectors import column_sum
from nestweave.operators.adjacency import Adjacency
from nestweave.operators.ranking import require_fraction, require_positive
from nestweave.sources import scratch

_HASHES = 8
# Relative standard deviation of an estimate built from _HASHES hashes and rounded to a power of 2.
_ESTIMATE_RELATIVE_STDDEV = 0.45
# The error tolerance corresponds to this many standard errors of the estimate.
_Z_SCORE = 5
_BITS_PER_WORD = 63


class _SampledSource(NamedTuple):
    """A sampled vertex with its bitset column, bit mask and sampling weight."""

    id: Any
    word: str
    bit: int
    factor: float


def approx_reach(
    edges: DataFrame, max_hops: int, relative_error: float = 0.1
) -> DataFrame:
    """Return ``(hops, vertices, mean_reach)`` for each hop count from 1 to ``max_hops``.

    A neighborhood includes its source vertex. To stay within ``relative_error``,
    ``(2.25 / relative_error) ** 2`` neighborhoods are measured per hop. The result is exact if the
    vertex count does not exceed that sample size.
    """
    require_fraction("error", relative_error)
    sample_size = math.ceil(
        (_Z_SCORE * _ESTIMATE_RELATIVE_STDDEV / relative_error) ** 2
    )
    require_positive("hops", max_hops)
    with Adjacency(edges) as graph:
        num_vertices, sources_by_hop = _sample_sources(graph, max_hops, sample_size)
        totals = _estimate_total_reach(graph, sources_by_hop) if num_vertices else []
    means = accumulate(
        (min(max(total / num_vertices, 1), num_vertices) for total in totals), max
    )
    report = [(hop, num_vertices, float(mean)) for hop, mean in enumerate(means, 1)]
    return create_small_dataframe(
        edges.sparkSession, report, "hops INT, vertices BIGINT, mean_reach DOUBLE"
    )


def _sample_sources(
    graph: Adjacency, max_hops: int, sample_size: int
) -> tuple[int, list[list[_SampledSource]]]:
    """Return the vertex count and the sampled source vertices for each hop."""
    hash_cols = [f"least_{i}" for i in range(_HASHES)]
    hash_exprs = [
        (-log1p(-hash_uniform(i, "id"))).alias(name) for i, name in enumerate(hash_cols)
    ]
    min_exprs = [F.min(name).alias(name) for name in hash_cols]
    # Round estimates to powers of two so that many sources share a sampling weight.
    estimate = F.pow(lit(2), rint(log2(_HASHES / column_sum(map(col, hash_cols)))))
    state = graph.vertices().select("id", *hash_exprs)
    checkpoint = None
    sources_by_hop = []
    for hop in range(1, max_hops + 1):
        merged = graph.send(state, to_self=True).groupBy("id").agg(*min_exprs)
        checkpoint = scratch.save(
            merged, "minima", replaces=checkpoint, total=F.sum(estimate)
        )
        state = checkpoint.table
        estimates = state.select("id", estimate.alias("guess"))
        sources_by_hop.append(
            _priority_sample(estimates, checkpoint.metrics["total"], hop, sample_size)
        )
    return checkpoint.rows, sources_by_hop


def _priority_sample(
    estimates: DataFrame, total: float, hop: int, sample_size: int
) -> list[_SampledSource]:
    """Sample vertices in proportion to their estimated reach (Duffield, Lund and Thorup, 2007).

    Vertices whose estimate meets the priority threshold are always included and get weight 1. The
    other sampled vertices are weighted to account for the remainder of the total.
    """
    prioritized = estimates.withColumn(
        "priority", col("guess") / (1 - hash_uniform(-hop, "id"))
    )
    sampled_rows = (
        prioritized.orderBy(desc("priority"), "id").limit(sample_size + 1).collect()
    )
    threshold = sampled_rows.pop().priority if len(sampled_rows) > sample_size else 0.0
    large_estimates = [row.guess for row in sampled_rows if row.guess >= threshold]

    def compute_weight(estimate: float) -> float:
        return (
            1.0
            if estimate >= threshold
            else (total - sum(large_estimates))
            / (len(sampled_rows) - len(large_estimates))
            / estimate
        )

    bit_positions = (divmod(i, _BITS_PER_WORD) for i in range(len(sampled_rows)))
    return [
        _SampledSource(
            row.id, f"hop_{hop}_word_{word}", 1 << bit, compute_weight(row.guess)
        )
        for row, (word, bit) in zip(
            sorted(sampled_rows, key=lambda row: row.guess), bit_positions
        )
    ]


def _estimate_total_reach(
    graph: Adjacency, sources_by_hop: Sequence[Sequence[_SampledSource]]
) -> list[float]:
    """Propagate each source's bit for its hop count and estimate the total reach per hop."""
    words_by_hop = [
        sorted({source.word for source in sources}) for sources in sources_by_hop
    ]
    vertices = graph.vertices()
    seeds = create_small_dataframe(
        vertices.sparkSession,
        [
            (source.id, source.word, source.bit)
            for sources in sources_by_hop
            for source in sources
        ],
        f"{vertices.schema.toDDL()}, word STRING, bit BIGINT",
    )
    state = (
        seeds.groupBy("id")
        .pivot("word", sum(words_by_hop, []))
        .agg(F.sum("bit"))
        .fillna(0)
    )
    checkpoint, totals = None, []
    for hop, sources in enumerate(sources_by_hop):
        bit_or_exprs = [
            bit_or(word).alias(word) for word in sum(words_by_hop[hop:], [])
        ]
        reached = graph.send(state, to_self=True).groupBy("id").agg(*bit_or_exprs)
        checkpoint = scratch.save(
            reached,
            "reached",
            replaces=checkpoint,
            total=F.sum(_sum_source_weights(sources)),
        )
        state = checkpoint.table
        totals.append(float(checkpoint.metrics["total"]))
    checkpoint.discard()
    return totals


def _sum_source_weights(sources: Sequence[_SampledSource]) -> Column:
    """Sum the weights of the sources that reached a vertex, as a decimal for exact aggregation."""
    masks = defaultdict(int)
    for source in sources:
        masks[source.word, source.factor] |= source.bit
    return column_sum(
        bit_count(col(word).bitwiseAND(mask)) * weight
        for (word, weight), mask in masks.items()
    ).cast("decimal(28, 6)")
