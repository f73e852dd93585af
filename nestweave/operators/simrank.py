"""SimRank (Jeh and Widom, 2002): two papers are similar if similar papers cite them.

A paper's self-similarity is 1. Any other pair scores ``decay`` times the mean score over all pairs
of their citers. Iterating that rule ``k`` times from zero gives

    score(a, b) = sum over steps t <= k of  decay ** t * meeting(t, a, b)

where ``meeting`` is the probability that two reverse random walks from ``a`` and ``b`` first meet
after ``t`` steps. Storing these terms instead of the cumulative scores has several benefits:

* an iteration processes only the pairs whose score still changes, and each unordered pair once;
* a step's maximum term gives its maximum score change, so checking convergence needs no join;
* the terms are independent of the decay, so a run can be reused for any smaller decay.

Small clusters of papers are iterated locally within tasks, so their pairs are never shuffled.

All functions take the distinct ``(src, dst)`` citations, where ``src`` cites ``dst``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, greatest, lit, xxhash64

from nestweave.frames import create_small_dataframe, union_all
from nestweave.operators.clusters import Clusters, get_max_cluster_papers, split
from nestweave.operators.documents import find_by_key
from nestweave.operators.graph import transition_weights, vertices_from_edges
from nestweave.operators.ranking import require_fraction, require_positive
from nestweave.operators.walks import PairWalks, symmetrize_pairs, sum_by_pair, wanting
from nestweave.sources import files, scratch

DECAY = 0.9
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

# Minimum number of cluster iterations to precompute in one pass.
_LOOKAHEAD_STEPS = 40


@dataclass(frozen=True)
class SimRankRun:
    """The checkpointed terms of a completed run, with each step's maximum term in ``peaks``.

    ``meetings`` excludes pairs local to one of the ``clusters``. Their terms are aggregated within
    tasks, and the sums are written to ``folder`` only when all of them are requested.
    """

    papers: DataFrame
    meetings: DataFrame
    peaks: list[float]
    decay: float
    tolerance: float
    clusters: Clusters | None
    folder: str

    def scores(self) -> DataFrame:
        """Return ``(a, b, score)`` for all ordered pairs scoring above 0, including self-pairs."""
        pairs = self._pairs(self.decay).where(col("score") > 0)
        diagonal = self.papers.select("id", "id", lit(1.0)).toDF("a", "b", "score")
        return symmetrize_pairs(pairs).unionByName(diagonal)

    def similarities(self, papers: Any = None, decay: float | None = None) -> DataFrame:
        """Return ``(paper, similar_paper, score)`` rows with a positive score.

        ``papers`` is a single paper, a DataFrame of papers, or ``None`` for all. Passing a smaller
        ``decay`` than the run's gives the same result as rerunning with that decay.
        """
        decay = self.decay if decay is None else decay
        if papers is None:
            pairs = symmetrize_pairs(self._pairs(decay))
        else:
            terms = self._terms(decay)
            if self.clusters:
                num_steps = self.stopping_iteration(decay, self.tolerance)
                terms = terms.union(
                    self.clusters.citing(papers).scores(decay, num_steps).drop("step")
                )
            pairs = sum_by_pair(find_by_key(symmetrize_pairs(terms), "a", papers))
        return pairs.where(col("score") > 0).toDF("paper", "similar_paper", "score")

    def contenders(self, k: int) -> DataFrame:
        """Return a subset of :meth:`similarities` containing each paper's top ``k``, with ties."""
        require_positive("k", k)
        pairs = sum_by_pair(self._terms(self.decay))
        if self.clusters:
            pairs = pairs.union(self.clusters.leading(self.decay, len(self.peaks), k))
        return (
            symmetrize_pairs(pairs)
            .where(col("score") > 0)
            .toDF("paper", "similar_paper", "score")
        )

    def convergence(self) -> DataFrame:
        """Return ``max_change`` and the number of nonzero ordered ``pairs`` per ``round_no``."""
        changes = list(enumerate(self.changes(self.decay), 1))
        steps = create_small_dataframe(
            self.papers.sparkSession, changes, "step INT, max_change DOUBLE"
        )
        first_steps = self.meetings.groupBy("a", "b").agg(F.min("step").alias("step"))
        if self.clusters:
            cluster_scores = self.clusters.scores(self.decay, len(self.peaks))
            first_steps = first_steps.unionByName(cluster_scores.drop("score"))
        # An unpartitioned window is safe here: there is only one row per iteration.
        cumulative_count = F.sum(coalesce("count", lit(0))).over(Window.orderBy("step"))
        pair_count = self.papers.agg(count("*")).scalar() + 2 * cumulative_count
        return (
            steps.join(first_steps.groupBy("step").count(), "step", "left")
            .select(
                col("step").alias("round_no"), "max_change", pair_count.alias("pairs")
            )
            .where(col("pairs") > 0)
        )

    def changes(self, decay: float) -> list[float]:
        """Return the maximum score change in each iteration."""
        return [decay**step * peak for step, peak in enumerate(self.peaks, 1)]

    def stopping_iteration(self, decay: float, tolerance: float) -> int:
        """Return the first iteration with all changes below ``tolerance``, or the last if none."""
        converged_steps = (
            step
            for step, change in enumerate(self.changes(decay), 1)
            if change < tolerance
        )
        return next(converged_steps, len(self.peaks))

    def _pairs(self, decay: float) -> DataFrame:
        return self._with_clusters(sum_by_pair(self._terms(decay)), decay)

    def _with_clusters(self, pairs: DataFrame, decay: float) -> DataFrame:
        """Append the scores of cluster-local pairs, checkpointing them on first use."""
        if self.clusters is None:
            return pairs
        spark = pairs.sparkSession
        num_steps = self.stopping_iteration(decay, self.tolerance)
        scores = self.clusters.scores(decay, num_steps)
        marker_path = f"{self.folder}/clusters-{decay}-{num_steps}.json"
        if not files.exists(spark, marker_path):
            _save_step(scores, self.folder, marker_path)
        scores_path = (
            f"{self.folder}/{json.loads(files.read_text(spark, marker_path))['folder']}"
        )
        return pairs.union(
            spark.read.schema(scores.schema).parquet(scores_path).select(pairs.columns)
        )

    def _terms(self, decay: float) -> DataFrame:
        if not 0 < decay <= self.decay:
            raise ValueError(
                f"decay must be above 0 and at most {self.decay}, not {decay}"
            )
        terms = self.meetings.where(
            col("step") <= self.stopping_iteration(decay, self.tolerance)
        )
        return terms.select(
            "a", "b", (col("score") * F.pow(lit(decay), "step")).alias("score")
        )


def simrank(
    edges: DataFrame,
    decay: float = DECAY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    progress: str | None = None,
) -> SimRankRun:
    """Run SimRank until all changes are below ``tolerance`` or ``max_iterations`` is reached.

    Small scores are never pruned. Each iteration is checkpointed under ``progress`` (scratch space
    by default); a later run with the same graph and directory resumes from those checkpoints.
    """
    return iterate(
        wanting(transition_weights(edges)), decay, tolerance, max_iterations, progress
    )


def iterate(
    links: DataFrame,
    decay: float,
    tolerance: float,
    max_iterations: int,
    progress: str | None,
) -> SimRankRun:
    """Run :func:`simrank` for the pairs containing a paper flagged as ``wanted`` in ``links``.

    Each step's terms are written to a new directory and then committed with a marker file, so
    partial output from an interrupted run is never read.
    """
    require_fraction("decay", decay)
    require_positive("max_iterations", max_iterations)
    spark = links.sparkSession
    id_type = links.schema["dst"].dataType.simpleString()
    schema = f"a {id_type}, b {id_type}, score DOUBLE"
    saved_links = scratch.save(
        links, "links", digest=bit_xor(xxhash64("src", "dst", "wanted"))
    )
    root_dir = progress or scratch.new_folder(spark, "simrank")
    # Checkpoints must never be reused for different links or a different clustering.
    checkpoint_dir = f"{root_dir}/graph-{saved_links.rows}-{saved_links.metrics['digest']}-{get_max_cluster_papers(saved_links.table)}"
    clusters, remaining_links = split(saved_links.table)
    step_paths = []
    peaks = []
    lookahead = None
    has_remaining_links = not (clusters and remaining_links.isEmpty())
    with PairWalks(remaining_links) as walks:
        for step in range(1, max_iterations + 1):
            marker_path = f"{checkpoint_dir}/step={step}.json"
            if not files.exists(spark, marker_path):
                previous_terms = [
                    spark.read.schema(schema).parquet(path) for path in step_paths[-1:]
                ]
                contributions, cluster_peak = [], 0.0
                if has_remaining_links:
                    contributions.append(
                        walks.advance(*previous_terms)
                        if previous_terms
                        else walks.first_meetings()
                    )
                if clusters:
                    lookahead = lookahead or _cluster_steps(
                        clusters, step, max_iterations
                    )
                    shared_terms, cluster_peak = next(lookahead)
                    contributions.append(shared_terms)
                terms = sum_by_pair(union_all(contributions)).withColumn(
                    "step", lit(step)
                )
                _save_step(terms, checkpoint_dir, marker_path, cluster_peak)
            metadata = json.loads(files.read_text(spark, marker_path))
            step_paths.append(f"{checkpoint_dir}/{metadata['folder']}")
            peaks.append(metadata["peak"])
            if decay**step * peaks[-1] < tolerance or not (
                metadata["rows"] or metadata["peak"]
            ):
                break
    terms = spark.read.schema(f"{schema}, step INT").parquet(*step_paths)
    papers = vertices_from_edges(saved_links.table)
    return SimRankRun(papers, terms, peaks, decay, tolerance, clusters, checkpoint_dir)


def _cluster_steps(
    clusters: Clusters, first: int, last: int
) -> Iterator[tuple[DataFrame, float]]:
    """Yield, per step, the clusters' terms for shared pairs and the maximum cluster-local term."""
    while first <= last:
        batch_end = min(max(2 * first, _LOOKAHEAD_STEPS), last)
        summary = scratch.materialize(clusters.outline(first, batch_end), "outline")
        peaks = dict(summary.where("NOT shared").groupBy("step").max("score").collect())
        for step in range(first, batch_end + 1):
            shared_terms = summary.where(col("shared") & (col("step") == step))
            yield shared_terms.select("a", "b", "score"), peaks.get(step, 0.0)
        first = batch_end + 1


def _save_step(
    terms: DataFrame, checkpoint_dir: str, marker_path: str, cluster_peak: float = 0.0
) -> None:
    folder = files.unique_name("terms")
    peak = greatest(F.max("score"), lit(cluster_peak))
    metrics = files.write_parquet(terms, f"{checkpoint_dir}/{folder}", peak=peak)
    files.write_text_atomically(
        terms.sparkSession, marker_path, json.dumps({"folder": folder, **metrics})
    )
