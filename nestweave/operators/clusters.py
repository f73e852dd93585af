"""Partitioning a citation graph into clusters whose SimRank iterations need no shuffle.

A paper that cites nothing propagates no score, regardless of its in-degree. Scores therefore only
propagate within a cluster: a connected set of citing papers plus every paper they cite. A paper
cited by several clusters is shared, and the score of a pair of shared papers is the sum of each
cluster's contribution. Every other pair belongs to a single cluster.

Spark finds the clusters and collects each small cluster's links into one row, where an iteration is
a matrix product. Large clusters fall back to the joins in ``PairWalks``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    sort_array,
    struct,
)

from nestweave.frames import fits_broadcast
from nestweave.operators.components import find_connected_groups
from nestweave.operators.documents import find_by_key
from nestweave.operators.graph import ENDPOINT_COLUMNS, explode_endpoints
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

MAX_PAPERS_SETTING = "spark.nestweave.simrank.maxClusterPapers"
DEFAULT_MAX_PAPERS = 1500

_BATCH_ROWS = 50_000
# Scores that differ by more than this remain distinct when rounded to nine decimals.
_TIE_TOLERANCE = 2e-9

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_max_cluster_papers(links: DataFrame) -> int:
    """Return the paper limit per collected cluster, or 0 if the graph is too small to benefit."""
    if fits_broadcast(links, share=1 / 4):
        return 0
    return int(links.sparkSession.conf.get(MAX_PAPERS_SETTING, str(DEFAULT_MAX_PAPERS)))


def split(links: DataFrame) -> tuple[Clusters | None, DataFrame]:
    """Return the small clusters containing a ``wanted`` paper, if any, and the remaining links."""
    max_papers = get_max_cluster_papers(links)
    if not max_papers:
        return None, links
    citer_links = lookup_join(
        links.select(*ENDPOINT_COLUMNS),
        links.select("src").distinct().toDF("dst"),
        "dst",
    )
    with scratch.temporary(
        citer_links.select(*ENDPOINT_COLUMNS), "passing"
    ) as citer_edges:
        groups = scratch.materialize(
            find_connected_groups(citer_edges).toDF("src", "cluster"), "groups"
        )
    labeled_links = lookup_join(links, groups, "src", "left").withColumn(
        "cluster", coalesce("cluster", "src")
    )
    with scratch.temporary(labeled_links, "links") as clustered_links:
        ineligible = _find_ineligible_clusters(clustered_links, max_papers)
        links_agg = sort_array(
            collect_list(struct(*ENDPOINT_COLUMNS, "weight", "wanted"))
        ).alias("links")
        collected = (
            lookup_join(clustered_links, ineligible, "cluster", "left_anti")
            .groupBy("cluster")
            .agg(links_agg)
        )
        small_clusters = scratch.save(collected.select("links"), "clusters")
        if not small_clusters.rows:
            return None, links
        remaining_links = lookup_join(
            clustered_links, ineligible, "cluster", "left_semi"
        ).select(links.columns)
        return Clusters(small_clusters.table), scratch.materialize(
            remaining_links, "links"
        )


def _find_ineligible_clusters(clustered_links: DataFrame, max_papers: int) -> DataFrame:
    """Return each ``cluster`` with no ``wanted`` paper or with more than ``max_papers`` papers."""
    # A cluster is connected, so its paper count is at most its link count plus one.
    cluster_stats = clustered_links.groupBy("cluster").agg(
        (count("*") >= max_papers).alias("long"), F.max("wanted").alias("wanted")
    )
    candidates = scratch.save(
        cluster_stats.where("long OR NOT wanted"), "doubtful", any=F.max("wanted")
    )
    unwanted = candidates.table.where("NOT wanted").select("cluster")
    if not candidates.metrics["any"]:
        return unwanted
    candidate_links = lookup_join(
        clustered_links,
        candidates.table.where("wanted").select("cluster"),
        "cluster",
        "left_semi",
    )
    paper_counts = (
        candidate_links.select("cluster", explode_endpoints(id=ENDPOINT_COLUMNS))
        .distinct()
        .groupBy("cluster")
        .count()
    )
    oversized = paper_counts.where(col("count") > max_papers).select("cluster")
    return scratch.materialize(unwanted.union(oversized), "others")


@dataclass(frozen=True)
class Clusters:
    """A table with the ``links`` of one cluster in each row.

    Pairs are ordered ``a < b``. A ``shared`` pair may have one row per cluster, to be summed.
    """

    table: DataFrame

    def scores(self, decay: float, steps: int) -> DataFrame:
        """Return unshared pairs as ``(a, b, score, step)``; ``step`` is the first non-zero step."""
        return self._each(
            partial(_compute_pair_scores, decay=decay, steps=steps),
            "score DOUBLE, step INT",
        )

    def leading(self, decay: float, steps: int, k: int) -> DataFrame:
        """Return ``(a, b, score)`` for the unshared pairs that may rank in a paper's top ``k``."""
        return self._each(
            partial(_compute_top_k_candidates, decay=decay, steps=steps, k=k),
            "score DOUBLE",
        )

    def outline(self, first: int, last: int) -> DataFrame:
        """Return each step's shared and maximum unshared terms as ``(a, b, score, step, shared)``.

        A task emits an unshared term only if it exceeds the task's running maximum for that step.
        """
        schema = "score DOUBLE, step INT, shared BOOLEAN"
        return self._per_task(partial(_summarize_steps, first=first, last=last), schema)

    def settle(
        self, decay: float, allowed: float, all_pairs: bool = False
    ) -> DataFrame:
        """Return converged ``(a, b, settled, residual, shared)`` for ``wanted`` pairs or all pairs.

        No residual exceeds the tolerance ``allowed``, and shared pairs have a residual of 0.
        """
        converge = partial(
            _converge_cluster, decay=decay, allowed=allowed, all_pairs=all_pairs
        )
        return self._each(converge, "settled DOUBLE, residual DOUBLE, shared BOOLEAN")

    def cited(self) -> DataFrame:
        """Return each cluster's distinct cited papers as ``dst``."""
        return self.table.select(explode(array_distinct("links.dst")).alias("dst"))

    def citing(self, papers: Any) -> Clusters:
        """Filter to clusters that cite the given paper, or any in a DataFrame's first column."""
        # Each citer belongs to exactly one cluster, so the first citer serves as the cluster key.
        keyed_clusters = self.table.withColumn("citer", col("links")[0]["src"])
        cited = keyed_clusters.select(
            "citer", explode(array_distinct("links.dst")).alias("dst")
        )
        matched_keys = scratch.materialize(
            find_by_key(cited, "dst", papers, ["citer"]), "citers"
        )
        return Clusters(find_by_key(keyed_clusters, "citer", matched_keys, ["links"]))

    def _each(
        self, func: Callable[[_ClusterMatrix], Iterator[pa.Table]], value_schema: str
    ) -> DataFrame:
        return self._per_task(
            lambda clusters: chain.from_iterable(map(func, clusters)), value_schema
        )

    def _per_task(
        self,
        func: Callable[[Iterator[_ClusterMatrix]], Iterator[pa.Table]],
        value_schema: str,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, num_rows = [], 0
            for pairs in func(
                _ClusterMatrix(row.values)
                for batch in batches
                for row in batch["links"]
            ):
                buffer.append(pairs)
                num_rows += len(pairs)
                if num_rows >= _BATCH_ROWS:
                    yield from _to_record_batches(buffer)
                    buffer, num_rows = [], 0
            yield from _to_record_batches(buffer)

        id_type = (
            self.table.schema["links"]
            .dataType.elementType["dst"]
            .dataType.simpleString()
        )
        pairs = self.table.mapInArrow(
            process_partition, f"a {id_type}, b {id_type}, {value_schema}"
        )
        return pairs.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


class _ClusterMatrix:
    """A cluster's links as a citer-by-paper weight matrix, with the citers indexed first."""

    def __init__(self, links: pa.StructArray):
        src, dst, weight, wanted = links.flatten()
        encoded_ids = pa.concat_arrays([src.cast(dst.type), dst]).dictionary_encode()
        citer, cited = encoded_ids.indices.to_numpy().reshape(2, -1)
        self.papers = encoded_ids.dictionary
        num_papers = len(encoded_ids.dictionary)
        self.weights = np.zeros((citer.max() + 1, num_papers))
        np.add.at(self.weights, (citer, cited), weight.to_numpy())
        is_wanted, is_shared = np.zeros((2, num_papers), bool)
        is_wanted[cited] = wanted.to_numpy(zero_copy_only=False)
        # A paper's incoming weights are equal and sum to 1, so a lower sum means an external citer.
        is_shared[cited] = self.weights.sum(axis=0)[cited] < 1 - weight.to_numpy() / 2
        self.distinct = ~np.eye(num_papers, dtype=bool)
        self.upper = np.triu(self.distinct)
        self.wanted = np.logical_or.outer(is_wanted, is_wanted) & self.distinct
        self.shared = np.logical_and.outer(is_shared, is_shared)

    def terms(self, mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each step's first-meeting probabilities for pairs in ``mask``, until all are 0."""
        num_citers = len(self.weights)
        term = self.weights.T @ self.weights * mask
        while term.any():
            yield term
            term = (
                self.weights.T @ (term[:num_citers, :num_citers] @ self.weights) * mask
            )

    def pairs(self, mask: np.ndarray, **matrices: np.ndarray) -> Iterator[pa.Table]:
        """Yield a table of the unique pairs in ``mask``, if any, with their ``matrices`` values."""
        a, b = np.divmod(np.flatnonzero(mask & self.upper), len(mask))
        if len(a):
            entries = {name: matrix[a, b] for name, matrix in matrices.items()}
            yield pa.table(
                {"a": self.papers.take(a), "b": self.papers.take(b), **entries}
            )


def _accumulate_scores(
    cluster: _ClusterMatrix, decay: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    score = np.zeros(cluster.upper.shape)
    first_step = np.zeros(cluster.upper.shape, np.int32)
    for step, term in enumerate(islice(cluster.terms(cluster.wanted), steps), 1):
        score += decay**step * term
        first_step[(first_step == 0) & (term > 0)] = step
    return score, first_step


def _compute_pair_scores(
    cluster: _ClusterMatrix, decay: float, steps: int
) -> Iterator[pa.Table]:
    score, first_step = _accumulate_scores(cluster, decay, steps)
    yield from cluster.pairs(
        (first_step > 0) & ~cluster.shared, score=score, step=first_step
    )


def _compute_top_k_candidates(
    cluster: _ClusterMatrix, decay: float, steps: int, k: int
) -> Iterator[pa.Table]:
    score = _accumulate_scores(cluster, decay, steps)[0] * ~cluster.shared
    thresholds = np.sort(score)[:, -min(k, len(score))] - _TIE_TOLERANCE
    yield from cluster.pairs(
        (score > 0) & (score >= np.minimum.outer(thresholds, thresholds)), score=score
    )


def _summarize_steps(
    clusters: Iterator[_ClusterMatrix], first: int, last: int
) -> Iterator[pa.Table]:
    max_by_step = np.zeros(last + 1)
    for cluster in clusters:
        shared_indices = np.flatnonzero(cluster.upper & cluster.shared)
        unshared_mask = cluster.upper & ~cluster.shared
        buffer = []
        for step, term in islice(
            enumerate(cluster.terms(cluster.wanted), 1), first - 1, last
        ):
            indices = shared_indices[term.take(shared_indices) > 0]
            unshared_terms = term * unshared_mask
            if (max_term := unshared_terms.max()) > max_by_step[step]:
                indices, max_by_step[step] = (
                    np.append(indices, unshared_terms.argmax()),
                    max_term,
                )
            if len(indices):
                buffer.append(
                    (indices, term.take(indices), np.full(len(indices), step, np.int32))
                )
            if len(buffer) * len(shared_indices) >= _BATCH_ROWS:
                yield _build_summary_table(cluster, buffer)
                buffer = []
        if buffer:
            yield _build_summary_table(cluster, buffer)


def _build_summary_table(
    cluster: _ClusterMatrix, entries: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    indices, score, step = map(np.concatenate, zip(*entries))
    a, b = map(cluster.papers.take, np.divmod(indices, len(cluster.papers)))
    is_shared = cluster.shared.take(indices)
    return pa.table({"a": a, "b": b, "score": score, "step": step, "shared": is_shared})


def _converge_cluster(
    cluster: _ClusterMatrix, decay: float, allowed: float, all_pairs: bool
) -> Iterator[pa.Table]:
    settled, residual = np.zeros((2, *cluster.upper.shape))
    citer_pairs = (slice(len(cluster.weights)),) * 2
    for step, term in enumerate(cluster.terms(cluster.distinct), 1):
        delta = decay**step * term
        # Only pairs of citers propagate scores; all other deltas are final.
        if converged := delta[citer_pairs].max() <= allowed:
            residual[citer_pairs] = delta[citer_pairs]
        settled += delta - residual
        if converged:
            break
    mask = (settled + residual > 0) & (all_pairs | cluster.wanted)
    yield from cluster.pairs(
        mask, settled=settled, residual=residual, shared=cluster.shared
    )


def _to_record_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    return pa.concat_tables(tables).combine_chunks().to_batches() if tables else []
