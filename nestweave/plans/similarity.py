"""Queries that score and rank papers by SimRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nestweave.jobs import citations as jobs
from nestweave.operators import closure, similarity
from nestweave.operators.matrix import max_abs_diff
from nestweave.operators.simrank import DECAY, MAX_ITERATIONS, TOLERANCE, simrank
from nestweave.operators.simrank_approximate import approximate_simrank
from nestweave.operators.simrank_local import NEGLIGIBLE_CHANGE, single_source_simrank
from nestweave.plans.inputs import citation_delivery, citations, merge_citation_lines
from nestweave.sources import scratch
from nestweave.sources.tables import load


def simrank_all_pairs(
    spark: SparkSession,
    data_dir: str,
    decay: float = DECAY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    progress: str | None = None,
) -> DataFrame:
    """Compute all-pairs SimRank over incoming citations, iterating until convergence."""
    return simrank(
        citations(spark, data_dir), decay, tolerance, max_iterations, progress
    ).scores()


def simrank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the maximum score change and the number of scored pairs per iteration."""
    change = col("max_change")
    report = simrank(citations(spark, data_dir)).convergence()
    return report.withColumn(
        "max_change", when(change < NEGLIGIBLE_CHANGE, 0).otherwise(change)
    )


def simrank_early_stop_error(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Compute the maximum absolute error between early-stopped and converged scores."""
    edges = citations(spark, data_dir)
    checkpoint_dir = scratch.new_folder(spark, "simrank")
    early = simrank(edges, max_iterations=iterations, progress=checkpoint_dir)
    converged = simrank(edges, progress=checkpoint_dir)
    # Scores are symmetric and self-similarity is constant, so compare only the upper triangle.
    return max_abs_diff(
        early.scores().where("a < b"), converged.scores().where("a < b")
    )


def similar_papers(
    spark: SparkSession, data_dir: str, paper: int = 2982615777, k: int = 5
) -> DataFrame:
    """Find the ``k`` papers most similar to ``paper`` from the raw citation lines."""
    return jobs.similar_papers(spark, citation_delivery(spark, data_dir), paper, k)


def similar_papers_local(
    spark: SparkSession,
    data_dir: str,
    paper: int = 2982615777,
    k: int = 5,
    error: float = 0.001,
) -> DataFrame:
    """Find a paper's top-k similar papers using single-source SimRank, within ``error``."""
    return jobs.similar_papers(
        spark, citation_delivery(spark, data_dir), paper, k, error=error
    )


def similar_papers_for_all(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write a lookup table of each paper's top-k similar papers and read it back."""
    store = jobs.store_closest_papers(
        scratch.new_store(spark), citations(spark, data_dir), k
    )
    return store.read("closest_papers")


def simrank_decay_sweep(
    spark: SparkSession,
    data_dir: str,
    decays: Sequence[float] = (0.7, 0.8, 0.9),
    papers: int = 20,
) -> DataFrame:
    """Compare similarity rankings for the most cited papers across decay factors."""
    edges = citations(spark, data_dir)
    return similarity.decay_sweep(edges, similarity.most_cited(edges, papers), decays)


def simrank_approximate(
    spark: SparkSession, data_dir: str, error: float = 0.02
) -> DataFrame:
    """Approximate all-pairs SimRank within ``error``, pruning negligible scores."""
    return approximate_simrank(citations(spark, data_dir), error)


def simrank_single_source(
    spark: SparkSession, data_dir: str, papers: int = 20, error: float = 0.005
) -> DataFrame:
    """Estimate the similarity of the most cited papers to all others."""
    edges = citations(spark, data_dir)
    return single_source_simrank(edges, similarity.most_cited(edges, papers), error)


def simrank_refresh_after_merge(
    spark: SparkSession, data_dir: str, error: float = 0.002
) -> DataFrame:
    """Store scores for the existing links, merge in the citation lines and refresh the scores."""
    base = jobs.load_links(
        scratch.new_store(spark), load(spark, data_dir, "citation_links")
    )
    merged = merge_citation_lines(jobs.refresh_scores(base, error), data_dir)
    return jobs.refresh_scores(merged, error).read("scores")


def citing_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all papers that cite the most cited paper, directly or transitively."""
    edges = scratch.materialize(citations(spark, data_dir), "citations")
    return closure.citing_closure(edges, similarity.most_cited(edges, 1))
