"""Tests for SimRank on graphs whose small clusters are scored locally within tasks."""

from itertools import combinations

import pytest

from nestweave.frames import create_small_dataframe
from nestweave.jobs import citations as jobs
from nestweave.operators import clusters, simrank_local
from nestweave.operators.similarity import closest_papers, decay_sweep
from nestweave.operators.simrank import simrank
from nestweave.operators.simrank_approximate import approximate_simrank
from nestweave.sources import files, scratch
from tests import brute_force
from tests.support import (
    SimulatedJobKill,
    assert_rows,
    edge_table,
    rows,
    settings,
    count_shuffled_rows,
)
from tests.test_citations import (
    ACYCLIC_EDGES,
    CYCLIC_EDGES,
    assert_scores_within_tolerance,
    score_rows,
)

CLUSTERED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": 2000,
    "spark.nestweave.simrank.maxClusterPapers": 9,
}
# Three small clusters and one above maxClusterPapers. Every cluster cites 900 and 901,
# except the one formed by the last edge of SMALL_CLUSTER_EDGES.
SMALL_CLUSTER_EDGES = CYCLIC_EDGES + [
    (src + 10, dst + 10) for src, dst in ACYCLIC_EDGES
]
LARGE_CLUSTER_EDGES = [(20, cited) for cited in range(21, 31)] + [(21, 25), (22, 26)]
MIXED_CLUSTER_EDGES = (
    SMALL_CLUSTER_EDGES
    + LARGE_CLUSTER_EDGES
    + [(2, 900), (3, 901), (12, 900), (12, 901), (13, 901), (21, 900), (22, 901)]
)
# Few edges, but every pair of cited papers has a nonzero similarity.
SURVEY_EDGES = [(0, cited) for cited in range(1, 201)]
SURVEY_PAIRS = list(combinations(range(1, 201), 2))


@pytest.fixture
def clustered(spark):
    with settings(spark, CLUSTERED_CONF):
        yield


@pytest.fixture
def saved_rows(spark, monkeypatch):
    """Force the clustered code path and yield a lookup of written row counts by table prefix."""
    row_counts = []
    original_write = files.write_parquet

    def write_spy(df, path, **metrics):
        write_metrics = original_write(df, path, **metrics)
        row_counts.append((path.rpartition("/")[2], write_metrics["rows"]))
        return write_metrics

    monkeypatch.setattr(files, "write_parquet", write_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda prefix="": [
            count for name, count in row_counts if name.startswith(prefix)
        ]


@pytest.fixture(scope="module")
def survey_run(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        return simrank(edge_table(spark, SURVEY_EDGES))


def test_mixed_size_clusters_match_brute_force_after_resume(
    spark, clustered, tmp_path, stop_at
):
    edges = [(f"p{src}", f"p{dst}") for src, dst in MIXED_CLUSTER_EDGES]
    edges_df = create_small_dataframe(spark, edges, "src STRING, dst STRING")
    stop_at("step=2")
    with pytest.raises(SimulatedJobKill):
        simrank(edges_df, tolerance=0.1, progress=str(tmp_path))
    run = simrank(edges_df, tolerance=0.1, progress=str(tmp_path))
    assert run.clusters.table.count() == 3
    assert_rows(run.scores(), score_rows(brute_force.simrank(edges, tolerance=0.1)))
    low_decay_rows = score_rows(brute_force.simrank(edges, decay=0.5, tolerance=0.1))
    assert_rows(
        run.similarities(decay=0.5), [row for row in low_decay_rows if row[0] != row[1]]
    )
    previous = {(paper, paper): 1.0 for edge in edges for paper in edge}
    for step, max_delta, pair_count in rows(run.convergence()):
        current = brute_force.simrank(edges, max_iterations=step)
        assert pair_count == len(current)
        assert max_delta == pytest.approx(
            max(current[pair] - previous.get(pair, 0) for pair in current)
        )
        previous = current


def test_top_k_similar_papers_limits_pairs_before_shuffle(spark, survey_run):
    top_k_df = closest_papers(survey_run.similarities(), 1)
    assert count_shuffled_rows(spark, top_k_df.collect) < len(SURVEY_PAIRS) / 10
    assert_rows(
        top_k_df, [(paper, 1, 2 if paper == 1 else 1, 0.9) for paper in range(1, 201)]
    )


def test_cluster_scores_are_not_shuffled(spark, survey_run):
    scores_df = survey_run.scores()
    assert count_shuffled_rows(spark, scores_df.collect) < len(SURVEY_PAIRS) / 10
    assert_rows(scores_df.where("a < b"), [(a, b, 0.9) for a, b in SURVEY_PAIRS])


def test_convergence_counts_pairs_without_shuffling_them(spark, survey_run):
    report_df = survey_run.convergence()
    pair_count = 2 * len(SURVEY_PAIRS) + 201
    assert count_shuffled_rows(spark, report_df.collect) < len(SURVEY_PAIRS) / 10
    assert_rows(report_df, [(1, 0.9, pair_count), (2, 0.0, pair_count)])


def test_lower_decay_does_not_require_materialized_cluster_terms(survey_run):
    assert survey_run.meetings.isEmpty()
    assert_rows(
        survey_run.similarities(1, 0.7), [(1, paper, 0.7) for paper in range(2, 201)]
    )


def test_refresh_replaces_only_changed_cluster_contributions_to_shared_pairs(
    spark, clustered, saved_plans
):
    store = jobs.load_links(
        scratch.new_store(spark), edge_table(spark, MIXED_CLUSTER_EDGES)
    )
    new_edges = [(6, 2), (6, 3)]
    store = jobs.load_links(
        jobs.refresh_scores(store, 0.002), edge_table(spark, new_edges)
    )
    saved_plans.clear()
    assert_scores_within_tolerance(
        jobs.refresh_scores(store, 0.002).read("scores"),
        MIXED_CLUSTER_EDGES + new_edges,
        0.002,
    )
    assert any("MapInArrow" in plan for plan in saved_plans)


def test_approximate_cluster_scores_are_not_shuffled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores_df = approximate_simrank(edge_table(spark, SURVEY_EDGES), 0.02)
    assert count_shuffled_rows(spark, scores_df.collect) < len(SURVEY_PAIRS) / 10
    assert_rows(scores_df, [(a, b, 0.9) for a, b in SURVEY_PAIRS])


def test_single_source_traverses_only_edges_outside_small_clusters(
    spark, clustered, monkeypatch
):
    traversed_edges = []
    original_brackets = simrank_local._brackets

    def brackets_spy(weights_df, *args):
        traversed_edges.extend(rows(weights_df.select("src", "dst")))
        return original_brackets(weights_df, *args)

    monkeypatch.setattr(simrank_local, "_brackets", brackets_spy)
    papers_df = create_small_dataframe(spark, [(3,), (900,)], "paper BIGINT")
    scores_df = simrank_local.single_source_simrank(
        edge_table(spark, MIXED_CLUSTER_EDGES), papers_df, 0.005
    )
    assert_scores_within_tolerance(
        scores_df, MIXED_CLUSTER_EDGES, 0.005, lambda a, b: a != b and a in (3, 900)
    )
    assert sorted(traversed_edges) == sorted(
        [*LARGE_CLUSTER_EDGES, (21, 900), (22, 901), SMALL_CLUSTER_EDGES[-1]]
    )


def test_store_closest_papers_does_not_materialize_all_pairs(spark, saved_rows):
    store = jobs.store_closest_papers(
        scratch.new_store(spark), edge_table(spark, SURVEY_EDGES), 1
    )
    expected = [(paper, 1, 2 if paper == 1 else 1, 0.9) for paper in range(1, 201)]
    assert_rows(store.read("closest_papers"), expected)
    assert max(saved_rows()) <= len(SURVEY_EDGES)


def test_top_k_from_candidates_matches_top_k_from_all_similarities(spark, clustered):
    dense_edges = [
        (src, dst)
        for src, dst in combinations(range(40, 48), 2)
        if (src * dst) % 5 != 1
    ]
    run = simrank(
        edge_table(spark, MIXED_CLUSTER_EDGES + dense_edges + [(41, 900)]),
        tolerance=0.1,
    )
    assert run.contenders(1).count() < run.similarities().count()
    for k in (1, 3, 20):
        expected = rows(closest_papers(run.similarities(), k))
        assert_rows(closest_papers(run.contenders(k), k), expected)


def test_max_delta_is_not_materialized_per_cluster(spark, saved_rows):
    edges = [(10 * i, 10 * i + cited) for i in range(300) for cited in (1, 2)]
    run = simrank(edge_table(spark, edges))
    assert run.peaks == [1.0, 0.0]
    assert 0 < sum(saved_rows("outline")) < 100
    expected = [(10 * i + 1, 10 * i + 2, 0.9) for i in range(300)]
    assert_rows(run.scores().where("a < b"), expected)


def test_convergence_counts_pairs_without_materializing_them(spark, saved_rows):
    report_df = simrank(edge_table(spark, SURVEY_EDGES)).convergence()
    pair_count = 2 * len(SURVEY_PAIRS) + 201
    assert_rows(report_df, [(1, 0.9, pair_count), (2, 0.0, pair_count)])
    assert max(saved_rows()) <= len(SURVEY_EDGES)


def test_decay_sweep_does_not_materialize_pairs_for_unrequested_papers(
    spark, saved_rows
):
    edges = SURVEY_EDGES + [(300, 301), (300, 900), (400, 401), (400, 900)]
    papers_df = create_small_dataframe(spark, [(900,), (900,), (None,)], "paper BIGINT")
    sweep_df = decay_sweep(edge_table(spark, edges), papers_df, (0.6, 0.8))
    ranked_matches = [(1, 301), (2, 401)]
    assert_rows(
        sweep_df,
        [
            (decay, 900, *match, decay / 2)
            for decay in (0.6, 0.8)
            for match in ranked_matches
        ],
    )
    assert max(saved_rows()) <= len(edges)


def test_papers_are_counted_only_in_clusters_with_many_edges(spark):
    small_edges = [
        (i, i, 1000 * i + cited, True) for i in range(10, 20) for cited in range(99)
    ]
    dense_edges = [(1, src, dst, True) for src, dst in combinations(range(100, 115), 2)]
    large_edges = [(2, 2, cited, True) for cited in range(200, 300)]
    schema = "cluster BIGINT, src BIGINT, dst BIGINT, wanted BOOLEAN"
    edges_df = create_small_dataframe(
        spark, [*small_edges, *dense_edges, *large_edges, (3, 3, 4, False)], schema
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(rows(clusters._find_ineligible_clusters(edges_df, 100))),
    )
    assert actual == [(2,), (3,)]
    assert shuffled_rows < len(small_edges) / 2
