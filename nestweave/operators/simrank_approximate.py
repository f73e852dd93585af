"""Approximate SimRank with a guaranteed error bound, using residual propagation.

A pair's residual is the change still needed to satisfy its SimRank equation. Large residuals are
added to the settled score and propagated; small ones are deferred, and propagated only if their sum
is too large. Once none exceeds ``error * (1 - decay)``, their total downstream contribution is at
most ``error * decay``. The remaining error budget allows pruning scores up to that threshold.

The state is ``(a, b, settled, residual)`` with ``a < b``. It retains all residuals, so the bound
holds after any number of incremental updates. Small clusters are solved locally within tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from nestweave.frames import union_all
from nestweave.operators.clusters import split
from nestweave.operators.documents import distinct_keys, find_by_key
from nestweave.operators.graph import (
    induced_subgraph,
    transition_weights,
    triplets,
    vertices_from_edges,
)
from nestweave.operators.ranking import require_fraction
from nestweave.operators.simrank import DECAY
from nestweave.operators.walks import PairWalks, sum_by_pair, wanting
from nestweave.sources import scratch

# Propagate residuals above this fraction of the tolerance, so that residuals deferred across
# iterations rarely sum to more than the tolerance.
_PUSH_THRESHOLD_RATIO = 1 / 8
# Shifts thresholds off round decimals, where summation order could change which rows are kept.
_SAFETY_FACTOR = 1 - 1e-9


def approximate_simrank(
    edges: DataFrame, error: float, decay: float = DECAY
) -> DataFrame:
    """Return ``(a, b, score)`` with ``a < b``, each within ``error`` of its converged score."""
    return extract_scores(
        solve(wanting(transition_weights(edges)), error, decay), error, decay
    )


def solve(links: DataFrame, error: float, decay: float = DECAY) -> DataFrame:
    """Compute a state accurate to within ``error`` for pairs containing a ``wanted`` paper."""
    allowed = _residual_tolerance(error, decay)
    with scratch.temporary(links, "links") as saved_links:
        clusters, remaining_links = split(saved_links)
        with PairWalks(remaining_links) as walks:
            state = _propagate_residuals(
                walks,
                allowed,
                decay,
                _scale_scores(walks.first_meetings(), decay),
                [],
                [],
            )
    return (
        _merge_cluster_state(
            state, clusters.settle(decay, allowed * _PUSH_THRESHOLD_RATIO)
        )
        if clusters
        else state
    )


def refresh_state(
    state: DataFrame,
    edges: DataFrame,
    changed_papers: DataFrame,
    error: float,
    decay: float = DECAY,
) -> DataFrame:
    """Incrementally update ``state`` for ``edges``, given all papers whose citers changed.

    Only pairs containing a changed paper have a new equation, so only their residuals are
    recomputed. Affected small clusters are fully recomputed, which is cheaper than loading their
    state.
    """
    allowed = _residual_tolerance(error, decay)
    with scratch.temporary(
        wanting(transition_weights(edges), changed_papers), "links"
    ) as links:
        clusters, remaining_links = split(links)
        if not clusters:
            return _refresh_by_joins(
                state, links.drop("wanted"), changed_papers, allowed, decay
            )
    papers = scratch.materialize(vertices_from_edges(remaining_links), "papers")
    retained_state = induced_subgraph(
        state.withColumnsRenamed({"a": "src", "b": "dst"}), papers
    )
    retained_state = scratch.materialize(retained_state.toDF(*state.columns), "state")
    # Shared papers are stale too: their stored scores include cluster contributions being recomputed.
    stale_papers = find_by_key(
        distinct_keys(changed_papers, "id").union(clusters.cited()), "id", papers
    )
    stale_papers = scratch.materialize(stale_papers, "changed")
    state = _refresh_by_joins(
        retained_state, remaining_links.drop("wanted"), stale_papers, allowed, decay
    )
    return _merge_cluster_state(
        state, clusters.settle(decay, allowed * _PUSH_THRESHOLD_RATIO, all_pairs=True)
    )


def extract_scores(state: DataFrame, error: float, decay: float = DECAY) -> DataFrame:
    """Return ``(a, b, score)`` for the pairs in ``state`` scoring above the residual tolerance."""
    score = col("settled") + col("residual")
    significant_pairs = state.where(score > _residual_tolerance(error, decay))
    return significant_pairs.select("a", "b", least(score, lit(decay)).alias("score"))


def _refresh_by_joins(
    state: DataFrame,
    weights: DataFrame,
    changed_papers: DataFrame,
    allowed: float,
    decay: float,
) -> DataFrame:
    changed_papers = distinct_keys(changed_papers, "id")
    change_flags = changed_papers.withColumn("changed", lit(True))
    flagged_state = triplets(
        change_flags, state.withColumnsRenamed({"a": "src", "b": "dst"}), "left"
    )
    is_affected = coalesce("src_changed", "dst_changed", lit(False))
    retractions = (
        flagged_state.where(is_affected)
        .select("src", "dst", -col("settled"))
        .toDF("a", "b", "score")
    )
    unaffected_residuals = (
        flagged_state.where(~is_affected)
        .select("src", "dst", "residual")
        .toDF("a", "b", "score")
    )
    settled = state.where("settled != 0").select(
        "a", "b", col("settled").alias("score")
    )
    with PairWalks(
        scratch.materialize(wanting(weights, changed_papers), "links")
    ) as walks:
        recomputed_terms = _scale_scores(
            walks.first_meetings().union(walks.advance_to_few(settled)), decay
        )
        initial_residuals = scratch.materialize(
            sum_by_pair(recomputed_terms.union(retractions)), "residuals"
        )
    with PairWalks(wanting(weights)) as walks:
        return _propagate_residuals(
            walks, allowed, decay, initial_residuals, [settled], [unaffected_residuals]
        )


def _merge_cluster_state(state: DataFrame, cluster_state: DataFrame) -> DataFrame:
    """Merge ``cluster_state`` into ``state`` without shuffling the cluster-local pairs."""
    shared_state, local_state = (
        cluster_state.where(condition).drop("shared")
        for condition in ("shared", "NOT shared")
    )
    return scratch.materialize(_sum_states([state, shared_state]), "state").unionByName(
        local_state
    )


def _sum_states(states: list[DataFrame]) -> DataFrame:
    combined = union_all(
        state.toDF("a", "b", "settled", "residual") for state in states
    )
    grouped = combined.groupBy("a", "b")
    return grouped.agg(
        F.sum("settled").alias("settled"), F.sum("residual").alias("residual")
    )


def _propagate_residuals(
    walks: PairWalks,
    allowed: float,
    decay: float,
    pending: DataFrame,
    settled: list[DataFrame],
    deferred: list[DataFrame],
) -> DataFrame:
    should_propagate = F.abs("score") > allowed * _PUSH_THRESHOLD_RATIO
    while True:
        residuals = scratch.save(
            sum_by_pair(pending), "residuals", peak=F.max(F.abs("score"))
        )
        if (residuals.metrics["peak"] or 0.0) > allowed:
            settled = [*settled, residuals.table.where(should_propagate)]
            deferred = [*deferred, residuals.table.where(~should_propagate)]
            pending = _scale_scores(walks.advance(settled[-1]), decay)
        elif deferred:
            pending = union_all([residuals.table, *deferred])
            deferred = []
        else:
            break
    partial_states = [scores.select("a", "b", "score", lit(0.0)) for scores in settled]
    partial_states.append(residuals.table.select("a", "b", lit(0.0), "score"))
    return _sum_states(partial_states)


def _residual_tolerance(error: float, decay: float) -> float:
    require_fraction("decay", decay)
    require_fraction("error", error)
    return error * (1 - decay) * _SAFETY_FACTOR


def _scale_scores(terms: DataFrame, factor: float) -> DataFrame:
    return terms.withColumn("score", col("score") * factor)
