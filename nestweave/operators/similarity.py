"""Rank papers by SimRank score, rounded to nine decimals, breaking ties by ascending id."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from nestweave.frames import create_small_dataframe, union_all
from nestweave.functions.numbers import round_for_comparison
from nestweave.operators.graph import in_degrees, vertices_from_edges
from nestweave.operators.ranking import require_positive, top_k, top_k_per_group
from nestweave.operators.simrank import DECAY, MAX_ITERATIONS, TOLERANCE, simrank
from nestweave.operators.simrank_local import simrank_for_paper, single_source_simrank
from nestweave.sources import scratch


def most_cited(edges: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most cited papers in a ``paper`` column."""
    ranked = in_degrees(edges).orderBy(desc("in_degree"), "dst")
    return ranked.limit(k).select(col("dst").alias("paper"))


def closest_papers(similarities: DataFrame, k: int = 5) -> DataFrame:
    """Return each paper's top ``k`` nonzero matches as ``(paper, place, similar_paper, score)``."""
    order_by = [round_for_comparison(col("score")).desc(), "similar_paper"]
    ranked = top_k_per_group(similarities, ["paper"], order_by, k)
    return ranked.select("paper", "place", "similar_paper", "score")


def most_similar(
    edges: DataFrame,
    paper: Any,
    k: int = 5,
    max_error: float | None = None,
    checkpoint_dir: str | None = None,
    decay: float = DECAY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``(place, paper, score)`` for the ``k`` papers most similar to ``paper``.

    The result is padded with zero-score papers if needed. By default, scores match the final
    iteration of all-pairs SimRank, and intermediate results are saved under ``checkpoint_dir``.
    If ``max_error`` is set, scores are instead within that error of the fully converged values.
    """
    require_positive("k", k)
    if edges.where((col("src") == paper) | (col("dst") == paper)).isEmpty():
        raise ValueError(f"paper {paper} neither cites nor is cited")
    if max_error is None:
        scores = simrank_for_paper(
            edges, paper, decay, tolerance, max_iterations, checkpoint_dir
        )
    else:
        source_df = create_small_dataframe(
            edges.sparkSession, [(paper,)], edges.select("dst").schema
        )
        scores = single_source_simrank(edges, source_df, max_error, decay)
    other_papers = vertices_from_edges(edges).where(col("id") != paper).toDF("paper")
    scores = scores.select(col("similar_paper").alias("paper"), "score")
    candidates = other_papers.join(scores, "paper", "left").fillna(0.0, ["score"])
    return top_k(candidates, [round_for_comparison(col("score")).desc(), "paper"], k)


def decay_sweep(
    edges: DataFrame, papers: DataFrame, decays: Sequence[float], k: int = 5
) -> DataFrame:
    """Return the top ``k`` matches for ``papers`` at each decay factor, using one SimRank run."""
    result, papers = simrank(edges, max(decays)), scratch.materialize(papers, "papers")
    return union_all(
        closest_papers(result.similarities(papers, decay), k).select(
            lit(decay).alias("decay"), "*"
        )
        for decay in decays
    )
