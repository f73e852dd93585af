"""Shortest paths from a set of targets over reversed edges.

The edges are partitioned once. Each pass expands the previous frontier by a few hops and writes
only the distances that it improves. Chains of papers with a single citer are shortcut by pointer
doubling, so the number of passes is logarithmic in their length.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from nestweave.frames import prefilter_by_keys, union_all
from nestweave.operators.adjacency import Adjacency
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

_HOPS_PER_PASS = 4


def citing_closure(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(paper, hops)``, the shortest distance for each paper that can reach a target.

    The targets are the ids in the first column of ``targets`` and have 0 hops.
    """
    citations = edges.select("src", "dst").where(col("src") != col("dst"))
    with Adjacency(citations, backwards=True) as graph:
        return _breadth_first_search(graph, citations, targets)


def _breadth_first_search(
    graph: Adjacency, citations: DataFrame, targets: DataFrame
) -> DataFrame:
    frontier = scratch.materialize_if_large(
        targets.select(targets[0], lit(0)).toDF("id", "hops"), "targets"
    )
    visited = [frontier]
    shortcuts = []
    shortcut_levels = _build_shortcuts(citations)
    while True:
        with scratch.temporary(
            _expand_frontier(frontier, graph, shortcuts), "found"
        ) as candidates:
            known_distances = prefilter_by_keys(
                union_all(visited), candidates.select("id")
            ).toDF("known", "known_hops")
            not_improved = (col("id") == col("known")) & (
                col("hops") >= col("known_hops")
            )
            improved = candidates.join(known_distances, not_improved, "left_anti")
            saved = scratch.save(improved, "frontier", open=count_if("open"))
        visited.append(saved.table.drop("open"))
        if not saved.metrics["open"]:
            return _min_hops(union_all(visited)).toDF("paper", "hops")
        frontier = saved.table.where("open").drop("open")
        shortcuts += islice(shortcut_levels, 1)


def _expand_frontier(
    frontier: DataFrame, graph: Adjacency, shortcuts: list[DataFrame]
) -> DataFrame:
    """Return ``(id, hops, open)``, where ``open`` marks papers whose citers still need visiting."""
    levels = [frontier]
    for _ in range(_HOPS_PER_PASS):
        levels.append(
            _min_hops(graph.send(levels[-1].withColumn("hops", col("hops") + 1)))
        )
    unexpanded = [levels.pop()]
    if shortcuts:
        jumps = frontier.join(union_all(shortcuts), "id")
        unexpanded.append(
            jumps.select("far", col("hops") + col("length")).toDF("id", "hops")
        )
    expanded = union_all(levels[1:]).withColumn("open", lit(False))
    paths = expanded.unionByName(union_all(unexpanded).withColumn("open", lit(True)))
    shortest = paths.groupBy("id").agg(F.min(struct("hops", "open")).alias("best"))
    return shortest.select("id", "best.*")


def _build_shortcuts(citations: DataFrame) -> Iterator[DataFrame]:
    """Yield ``(id, far, length)`` shortcuts along single-citer chains, for lengths 1, 2, 4, etc."""
    citers = citations.groupBy(col("dst").alias("id")).agg(
        F.min("src").alias("far"), F.max("src").alias("last")
    )
    jumps = scratch.save(citers.where("far = last").drop("last"), "shortcuts")
    length = 1
    # A walk longer than the number of single-citer papers must contain a cycle.
    max_length = jumps.rows
    while jumps.rows and length <= max_length:
        yield jumps.table.withColumn("length", lit(length))
        doubled = lookup_join(
            jumps.table.toDF("id", "via"), jumps.table.toDF("via", "far"), "via"
        )
        jumps = scratch.save(doubled.where("id != far").drop("via"), "shortcuts")
        length *= 2


def _min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy("id").agg(F.min("hops").alias("hops"))
