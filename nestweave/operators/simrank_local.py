"""Single-source SimRank: scores for a few query papers without an all-pairs computation."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    zeroifnull,
)

from nestweave.frames import run_concurrently, create_small_dataframe, union_all
from nestweave.operators.closure import citing_closure
from nestweave.operators.clusters import split
from nestweave.operators.documents import distinct_keys, find_by_key
from nestweave.operators.graph import in_degrees, transition_weights
from nestweave.operators.ranking import require_fraction
from nestweave.operators.simrank import (
    DECAY,
    MAX_ITERATIONS,
    TOLERANCE,
    SimRankRun,
    iterate,
)
from nestweave.operators.simrank_approximate import extract_scores, solve
from nestweave.operators.skew import lookup_join
from nestweave.operators.walks import (
    symmetrize_pairs,
    restrict_to_citing_closure,
    sum_by_pair,
    wanting,
)
from nestweave.sources import scratch

# Score changes below this threshold are treated as floating-point noise.
NEGLIGIBLE_CHANGE = 1e-12

# Number and length of the most probable walks tracked to detect slow convergence.
_MAX_PROBE_WALKS = 64
_PROBE_STEPS = 10
# Fraction of the error budget allocated to truncating the walks.
_TAIL_ERROR_FRACTION = 1 / 2
# Fraction of the error budget allocated to small clusters, where extra iterations are cheap.
_CLUSTER_ERROR_FRACTION = 1 / 16


def simrank_for_paper(
    edges: DataFrame,
    paper: Any,
    decay: float = DECAY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    progress: str | None = None,
) -> DataFrame:
    """Return one paper's nonzero ``(paper, similar_paper, score)`` rows, as in an all-pairs run.

    The scores depend only on pairs containing the paper or one of its transitive citers. The rest
    of the graph only determines when an all-pairs run stops. Omitting pairs can only lower the
    remaining terms, so a run over these pairs and those along a few long walks stops no later than
    the full run. If the paper's scores have converged by then, they are final. Otherwise, this
    falls back to iterating over all pairs.
    """
    spark = edges.sparkSession
    query_papers = create_small_dataframe(spark, [(paper,)], edges.select("dst").schema)
    searches = [partial(citing_closure, targets=query_papers), _papers_on_long_walks]
    with scratch.temporary(transition_weights(edges), "links") as weights:
        closure, probe_papers = run_concurrently(
            spark, lambda search: search(weights).select("paper"), searches
        )
        run = iterate(
            wanting(weights, closure.union(probe_papers)),
            decay,
            tolerance,
            max_iterations,
            progress,
        )
        if (
            len(run.peaks) < max_iterations
            and _remaining_score_bound(run, closure) > NEGLIGIBLE_CHANGE
        ):
            run = iterate(wanting(weights), decay, tolerance, max_iterations, progress)
    return run.similarities(paper)


def single_source_simrank(
    edges: DataFrame, papers: DataFrame, error: float, decay: float = DECAY
) -> DataFrame:
    """Return ``(paper, similar_paper, score)`` for ``papers``, accurate to within ``error``.

    Small clusters containing a query paper are solved locally within tasks. On the remaining links,
    each paper's scores are first bounded using vectors whose size is linear in the number of
    papers. The bounds are tight for highly cited papers, whose walks disperse. The other papers are
    solved over the pairs containing them or their transitive citers.
    """
    require_fraction("decay", decay)
    require_fraction("error", error)
    papers = scratch.materialize(distinct_keys(papers, "paper"), "papers")
    with scratch.temporary(
        wanting(transition_weights(edges), papers), "links"
    ) as links:
        clusters, remaining_links = split(links)
        if not clusters:
            return _estimate_scores(links.drop("wanted"), papers, error, decay)
    state = clusters.settle(decay, error * _CLUSTER_ERROR_FRACTION * (1 - decay))
    pairs = state.withColumn("score", col("settled") + col("residual"))
    partial_scores = find_by_key(symmetrize_pairs(pairs), "a", papers)
    if not remaining_links.where("wanted").isEmpty():
        remaining_error = error * (1 - _CLUSTER_ERROR_FRACTION)
        partial_scores = partial_scores.union(
            _estimate_scores(
                remaining_links.drop("wanted"), papers, remaining_error, decay
            )
        )
    scores = sum_by_pair(partial_scores).withColumn("score", least("score", lit(decay)))
    return scores.toDF("paper", "similar_paper", "score")


def _estimate_scores(
    weights: DataFrame, papers: DataFrame, error: float, decay: float
) -> DataFrame:
    bounds = _brackets(weights, papers, error * _TAIL_ERROR_FRACTION, decay)
    exceeds_error_budget = (col("high") - col("low")) / 2 > error * (
        1 - _TAIL_ERROR_FRACTION
    )
    unresolved = scratch.save(
        bounds.where(exceeds_error_budget).select("paper").distinct(), "unsure"
    )
    midpoint = least((col("low") + col("high")) / 2, lit(decay))
    estimates = [
        lookup_join(bounds, unresolved.table, "paper", "left_anti").select(
            "paper", "id", midpoint
        )
    ]
    if unresolved.rows:
        pairs = extract_scores(
            solve(restrict_to_citing_closure(weights, unresolved.table), error, decay),
            error,
            decay,
        )
        estimates.append(find_by_key(symmetrize_pairs(pairs), "a", unresolved.table))
    return union_all(df.toDF("paper", "similar_paper", "score") for df in estimates)


def _remaining_score_bound(run: SimRankRun, closure: DataFrame) -> float:
    """Return an upper bound on what further iterations could add to a score in the closure.

    A term never exceeds its largest input term, and every input involves a paper in the closure.
    """
    last_terms = symmetrize_pairs(run.meetings.where(col("step") == len(run.peaks)))
    peak = find_by_key(last_terms, "a", closure).agg(F.max("score")).first()[0] or 0.0
    return peak * run.decay ** (len(run.peaks) + 1) / (1 - run.decay)


def _papers_on_long_walks(weights: DataFrame) -> DataFrame:
    """Return each ``paper`` on the dominant paths of the walks most likely to meet late."""

    def advance_walks(frontier: DataFrame) -> DataFrame:
        probability = col("weight") * col("chance")
        path = array_append(F.max(struct(probability, "route")).route, col("dst"))
        transitions = weights.join(frontier.toDF("src", "chance", "route"), "src")
        return transitions.groupBy("dst").agg(
            F.sum(probability).alias("chance"), path.alias("route")
        )

    # Walks can only meet at a paper with out-degree > 1; its maximum weight bounds the probability.
    citers = weights.groupBy("src").agg(F.max("weight"), count("*").alias("cited"))
    meeting_points = (
        citers.where("cited > 1").drop("cited").withColumn("route", array("src"))
    )
    frontier = scratch.iterate_with_checkpoints(
        meeting_points, advance_walks, _PROBE_STEPS, "alive"
    )
    top_walks = frontier.orderBy(col("chance").cast("float").desc(), "dst").limit(
        _MAX_PROBE_WALKS
    )
    return scratch.materialize(
        top_walks.select(explode("route").alias("paper")), "witnesses"
    )


def _brackets(
    weights: DataFrame, papers: DataFrame, tail: float, decay: float
) -> DataFrame:
    """Return score bounds as ``(paper, id, low, high)``, with truncation error at most ``tail``.

    A score is the decayed probability that two walks reach the same paper at the same step, summed
    over all steps and papers, with each paper discounted for the probability of meeting again
    (Kusumoto, Maehara and Kawarabayashi, 2014). The paper's in-degree bounds that discount. Each
    query paper's walk is propagated backward to its citers, then forward to the papers they cite.
    """
    decayed_weight = (decay * col("weight")).alias("weight")
    backward_links = weights.select(
        col("dst").alias("id"), col("src").alias("next"), decayed_weight
    )
    forward_links = weights.select(
        col("src").alias("id"), col("dst").alias("next"), "weight"
    )

    def propagate(values: DataFrame, links: DataFrame) -> DataFrame:
        value_columns = values.drop("paper", "id").columns
        grouped = lookup_join(links, values, "id").groupBy(
            "paper", col("next").alias("id")
        )
        return grouped.agg(
            *(F.sum(col("weight") * col(name)).alias(name) for name in value_columns)
        )

    # The decayed probability that a walk continues, summed over all walks, bounds the truncation error.
    distribution = papers.select("paper", "paper", lit(1.0))
    visits = []
    remaining_mass = 1.0
    while not visits or remaining_mass * decay > tail:
        propagated = propagate(
            distribution.toDF("paper", "id", "chance"), backward_links
        )
        checkpoint = scratch.save(propagated, "visits", total=F.sum("chance"))
        distribution = checkpoint.table
        remaining_mass = checkpoint.metrics["total"] or 0.0
        visits.append(distribution.withColumn("step", lit(len(visits))))

    same_citer_prob = 1 / col("in_degree")
    repeat_meeting_bounds = {
        "low": same_citer_prob + decay * (1 - same_citer_prob),
        "high": same_citer_prob,
    }
    discounted_columns = {
        name: col("chance") * (1 - decay * zeroifnull(prob))
        for name, prob in repeat_meeting_bounds.items()
    }
    visits_with_degrees = lookup_join(
        union_all(visits), in_degrees(weights).toDF("id", "in_degree"), "id", "left"
    )
    meetings = visits_with_degrees.withColumns(discounted_columns).select(
        "step", "paper", "id", *discounted_columns
    )
    meetings = scratch.materialize(meetings, "meetings")
    bounds = None
    for step in reversed(range(len(visits))):
        step_meetings = meetings.where(col("step") == step).drop("step")
        combined = (
            step_meetings if bounds is None else step_meetings.unionByName(bounds.table)
        )
        bounds = scratch.save(
            propagate(combined, forward_links), "bounds", replaces=bounds
        )
    return bounds.table.where(col("paper") != col("id"))
