"""Tests for citation graph storage, sparse matrix operators and SimRank."""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from nestweave.frames import create_small_dataframe
from nestweave.jobs import citations as jobs
from nestweave.operators import graph, matrix, simrank_local
from nestweave.operators.closure import citing_closure
from nestweave.operators.similarity import most_similar
from nestweave.operators.simrank import simrank
from nestweave.operators.simrank_approximate import approximate_simrank
from nestweave.operators.simrank_local import simrank_for_paper, single_source_simrank
from nestweave.plans import similarity
from nestweave.plans.citations_sql import CITATION_IN_DEGREES, CITATION_RECORDS
from nestweave.plans.inputs import merge_citation_lines
from nestweave.plans.similarity_sql import SIMILAR_PAPERS
from nestweave.sources import scratch
from nestweave.sources.lines import InvalidLineError
from nestweave.sources.store import Store
from tests import brute_force
from tests.awkward_tables import make_timestamp
from tests.support import (
    SimulatedJobKill,
    assert_rows,
    read_non_null_edges,
    edge_table,
    rows,
    sql_rows,
    write_tables,
)

# Synthetic input batch; the last line is intentionally truncated.
CITATIONS_JSONL = """\
{"paper": 1, "reference": [2, 3, 3]}
{"paper": 2, "reference": [4], "venue": "ignored"}
{"paper": 3, "reference": [4]}
{"paper": 3, "reference": [5]}
{"paper": 2982615777, "reference": [5]}
{"paper": 6}
{"paper": 7, "refer
"""
ACYCLIC_EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (2982615777, 5)]
CYCLIC_EDGES = [(1, 2), (1, 3), (2, 4), (4, 1), (3, 5), (5, 3)]


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "delivery.json").write_text(CITATIONS_JSONL)
    return str(tmp_path / "delivery.json")


def score_rows(scores: dict) -> list[tuple]:
    return [(a, b, score) for (a, b), score in scores.items()]


def assert_scores_within_tolerance(
    df, edges, max_error, pair_filter=lambda a, b: a < b
):
    """Assert that selected pairs are within ``max_error`` of converged SimRank and no others appear."""
    expected = brute_force.simrank(edges, tolerance=1e-9)
    expected = {pair: score for pair, score in expected.items() if pair_filter(*pair)}
    actual_rows = rows(df)
    actual = {(a, b): score for a, b, score in actual_rows}
    assert len(actual) == len(actual_rows) and actual.keys() <= expected.keys()
    assert all(0 < score <= 0.9 for score in actual.values())
    assert (
        max(abs(score - actual.get(pair, 0)) for pair, score in expected.items())
        <= max_error
    )


def test_load_is_atomic_and_idempotent(spark, delivery, tmp_path, stop_at):
    location = str(tmp_path / "graph")
    with pytest.raises(InvalidLineError):
        jobs.load_citations(spark, delivery, location, strict=True)
    stop_at("_versions")
    with pytest.raises(SimulatedJobKill):
        jobs.load_citations(spark, delivery, location)
    assert not Store.open(spark, location).tables
    store = jobs.load_citations(spark, delivery, location)
    assert jobs.load_citations(spark, delivery, location) == store
    assert rows(store.read("edges")) == ACYCLIC_EDGES
    assert store.read("vertices").count() == 7
    assert rows(store.read("quarantine").select("line", "copies")) == [
        ('{"paper": 7, "refer', 1)
    ]


def test_replay_quarantines_each_invalid_line_once_with_id_and_text(spark, tmp_path):
    # Synthetic lines that cannot be stored verbatim in a text file; only the last is valid.
    lines = [
        None,
        "",
        "a\nb",
        '\ufeff{"paper": 1}',
        "\x1bnull",
        "a\rb",
        "",
        '{"paper":\n2}',
    ]
    archived_rows = [
        (line_id, make_timestamp(1), line) for line_id, line in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, citation_lines=archived_rows)
    store = merge_citation_lines(scratch.new_store(spark), data_dir)
    assert merge_citation_lines(store, data_dir) == store
    assert rows(store.read("quarantine").select("line_no", "line")) == list(
        enumerate(lines[:-1])
    )
    assert rows(store.read("vertices")) == [(2,)]


@pytest.fixture
def whole_graph_runs(monkeypatch):
    """Record each time single-paper scoring falls back to an all-pairs run."""
    runs, original_fn = [], simrank_local.wanting

    def spy(weights, papers=None):
        runs.extend([weights] if papers is None else [])
        return original_fn(weights, papers)

    monkeypatch.setattr(simrank_local, "wanting", spy)
    return runs


def scores_of_paper(edges, paper, **simrank_kwargs) -> list[tuple]:
    scores = brute_force.simrank(edges, **simrank_kwargs)
    return [(a, b, score) for (a, b), score in scores.items() if a == paper != b]


def test_single_paper_is_scored_exactly_from_its_citing_subgraph(
    spark, whole_graph_runs, at_scale
):
    edges = ACYCLIC_EDGES + [(src + 10, dst + 10) for src, dst in CYCLIC_EDGES]
    scores_df = simrank_for_paper(
        edge_table(spark, edges), 4, decay=0.5, tolerance=0.01
    )
    assert_rows(scores_df, scores_of_paper(edges, 4, decay=0.5, tolerance=0.01))
    assert not whole_graph_runs


def test_disconnected_component_can_determine_single_paper_convergence(
    spark, whole_graph_runs
):
    disconnected_edges = [
        *pairwise([100, 101, 102, 103, 104]),
        *pairwise([100, 201, 202, 203, 204]),
    ]
    expected = scores_of_paper(CYCLIC_EDGES + disconnected_edges, 1, tolerance=0.5)
    assert expected != scores_of_paper(CYCLIC_EDGES, 1, tolerance=0.5)
    assert_rows(
        simrank_for_paper(
            edge_table(spark, CYCLIC_EDGES + disconnected_edges), 1, tolerance=0.5
        ),
        expected,
    )
    assert whole_graph_runs


def test_long_walk_in_another_component_avoids_all_pairs_fallback(
    spark, whole_graph_runs
):
    # Walks from papers 4 and 8 meet after four steps; their component alone would converge earlier.
    local_edges = [*pairwise([0, 1, 2, 3, 4]), *pairwise([0, 5, 6, 7, 8])]
    local_edges += [(citing_paper, 1) for citing_paper in range(10, 30)]
    disconnected_edges = [
        *pairwise([100, *range(101, 112)]),
        *pairwise([100, *range(201, 212)]),
    ]
    expected = scores_of_paper(local_edges + disconnected_edges, 4, tolerance=0.5)
    assert expected and not scores_of_paper(local_edges, 4, tolerance=0.5)
    assert_rows(
        simrank_for_paper(
            edge_table(spark, local_edges + disconnected_edges), 4, tolerance=0.5
        ),
        expected,
    )
    assert not whole_graph_runs


def test_top_k_similar_papers_are_padded_with_zero_scores(spark, delivery):
    similar_df = jobs.similar_papers(spark, delivery, paper=4, k=3)
    assert_rows(similar_df, [(1, 5, 0.4275), (2, 1, 0.0), (3, 2, 0.0)])


@pytest.mark.parametrize("paper, k", [(6, 5), (4, 0)])
def test_most_similar_rejects_isolated_paper_or_zero_k(spark, paper, k):
    with pytest.raises(ValueError):
        most_similar(edge_table(spark, ACYCLIC_EDGES), paper, k)


def test_simrank_stops_at_convergence(spark):
    convergence_df = simrank(edge_table(spark, ACYCLIC_EDGES)).convergence()
    assert_rows(convergence_df, [(1, 0.9, 10), (2, 0.2025, 10), (3, 0.0, 10)])


def test_interrupted_run_resumes_from_checkpoints(spark, tmp_path, stop_at):
    edges_df = edge_table(spark, CYCLIC_EDGES)
    checkpoint_dir = str(tmp_path)
    stop_at("step=4")
    with pytest.raises(SimulatedJobKill):
        simrank(edges_df, decay=0.8, progress=checkpoint_dir)
    committed_dirs = {
        json.loads(marker.read_text())["folder"] for marker in tmp_path.glob("*/step=*")
    }
    (uncommitted_dir,) = (
        folder
        for folder in tmp_path.glob("*/terms-*")
        if folder.name not in committed_dirs
    )
    for part_file in uncommitted_dir.glob("*.parquet"):
        part_file.write_bytes(b"cut off")
    resumed_run = simrank(edges_df, decay=0.8, progress=checkpoint_dir)
    input_dirs = {
        Path(part_file).parent.name for part_file in resumed_run.meetings.inputFiles()
    }
    assert (
        len(committed_dirs) == 3
        and committed_dirs < input_dirs
        and uncommitted_dir.name not in input_dirs
    )
    assert len(resumed_run.peaks) == 17
    assert_rows(
        resumed_run.scores(), score_rows(brute_force.simrank(CYCLIC_EDGES, decay=0.8))
    )

    capped_run = simrank(edges_df, decay=0.6, max_iterations=2, progress=checkpoint_dir)
    assert_rows(
        capped_run.scores(),
        score_rows(brute_force.simrank(CYCLIC_EDGES, 0.6, max_iterations=2)),
    )
    other_graph_run = simrank(edge_table(spark, ACYCLIC_EDGES), progress=checkpoint_dir)
    assert_rows(
        other_graph_run.scores(), score_rows(brute_force.simrank(ACYCLIC_EDGES))
    )


def test_simrank_handles_hubs_long_adjacency_lists_and_string_ids(spark, at_scale):
    int_edges = {
        *brute_force.random_edges(1, 25, 50, 0.4),
        *((1, cited) for cited in range(25)),
    }
    edges = [(f"p{src}", f"p{dst}") for src, dst in int_edges]
    run = simrank(
        create_small_dataframe(spark, edges, "src STRING, dst STRING"), tolerance=0.05
    )
    assert_rows(run.scores(), score_rows(brute_force.simrank(edges, tolerance=0.05)))


def test_approximate_scores_are_within_error_bound(spark, data_dir):
    edges = read_non_null_edges(data_dir, "citation_links")
    assert_scores_within_tolerance(
        similarity.simrank_approximate(spark, data_dir), edges, 0.02
    )


def test_error_bound_holds_when_small_deltas_accumulate(spark):
    complete_graph = [(src, dst) for src in range(8) for dst in range(8)]
    assert_scores_within_tolerance(
        approximate_simrank(edge_table(spark, complete_graph), error=0.1),
        complete_graph,
        0.1,
    )


def test_single_source_scores_are_within_error_bound(spark, data_dir):
    most_cited = sql_rows(
        data_dir, f"{CITATION_IN_DEGREES} ORDER BY in_degree DESC, paper LIMIT 20"
    )
    assert_scores_within_tolerance(
        similarity.simrank_single_source(spark, data_dir),
        read_non_null_edges(data_dir, "citation_links"),
        0.005,
        lambda a, b: a != b and a in dict(most_cited),
    )


def test_single_source_is_compared_with_papers_outside_its_closure(spark):
    scores_df = single_source_simrank(
        edge_table(spark, ACYCLIC_EDGES), spark.range(4, 5), error=0.005
    )
    assert_rows(scores_df, [(4, 5, 0.4275)])


def test_highly_cited_paper_is_scored_without_pairwise_solver(spark, monkeypatch):
    cluster_edges = [
        (src + 6 * i, dst + 6 * i) for i in range(60) for src, dst in ACYCLIC_EDGES[:-1]
    ]
    edges = cluster_edges + [(paper, 0) for paper in range(1, 360)]
    monkeypatch.delattr(simrank_local, "solve")
    scores_df = single_source_simrank(
        edge_table(spark, edges), spark.range(1), error=0.005
    )
    assert_scores_within_tolerance(scores_df, edges, 0.005, lambda a, b: a == 0 != b)


def test_repeated_refreshes_stay_within_error_bound(spark):
    edges = sorted(set(brute_force.random_edges(2, 30, 70)))
    store = scratch.new_store(spark)
    for num_edges in (40, 42, len(edges)):
        store = jobs.refresh_scores(
            jobs.load_links(store, edge_table(spark, edges[:num_edges])), 0.05
        )
        assert_scores_within_tolerance(store.read("scores"), edges[:num_edges], 0.05)


def test_refreshed_scores_match_merged_graph(spark, data_dir):
    incoming_edges = sql_rows(
        data_dir, f"WITH {CITATION_RECORDS} SELECT src, dst FROM mentions"
    )
    merged_edges = read_non_null_edges(data_dir, "citation_links") + incoming_edges
    assert_scores_within_tolerance(
        similarity.simrank_refresh_after_merge(spark, data_dir), merged_edges, 0.002
    )


def test_local_similar_papers_match_reference_sql(spark, data_dir):
    expected = sorted(sql_rows(data_dir, SIMILAR_PAPERS))
    actual = rows(similarity.similar_papers_local(spark, data_dir))
    assert actual == [(*row[:2], pytest.approx(row[2], abs=0.001)) for row in expected]


def test_refresh_is_atomic_and_can_lower_scores(spark, tmp_path, stop_at):
    store = jobs.load_links(
        Store.open(spark, str(tmp_path)), edge_table(spark, [(1, 2), (1, 3)])
    )
    store = jobs.load_links(
        jobs.refresh_scores(store, 0.002), edge_table(spark, [(9, 3)])
    )
    stop_at("_versions")
    with pytest.raises(SimulatedJobKill):
        jobs.refresh_scores(store, 0.002)
    assert_rows(Store.open(spark, store.location).read("scores"), [(2, 3, 0.9)])
    assert_rows(jobs.refresh_scores(store, 0.002).read("scores"), [(2, 3, 0.45)])


@pytest.mark.parametrize("length", [3, 8])
def test_closure_traverses_cycle_once(spark, length):
    cycle = [((paper + 1) % (length + 1), paper) for paper in range(length + 1)]
    closure_df = citing_closure(edge_table(spark, [*cycle, (0, 50)]), spark.range(1))
    assert rows(closure_df) == [(paper, paper) for paper in range(length + 1)]


def test_closure_of_long_chain_with_shortcut_converges_in_few_iterations(spark):
    chain = [(paper + 1, paper) for paper in range(2000)]
    closure_df = citing_closure(
        edge_table(spark, [*chain, (1500, 1000)]), spark.range(1)
    )
    assert rows(closure_df) == [
        (paper, paper - 499 * (paper >= 1500)) for paper in range(2001)
    ]
    assert len({Path(part_file).parent for part_file in closure_df.inputFiles()}) < 30


def test_long_adjacency_lists_are_split_into_sorted_chunks(spark, at_scale):
    edges_df = edge_table(spark, [(1, cited) for cited in range(30, -10, -1)])
    chunks = [
        row.neighbors
        for row in graph.adjacency_list(edges_df).orderBy("piece").collect()
    ]
    assert max(map(len, chunks)) <= 3
    assert sum(chunks, []) == list(range(-9, 31))


def test_matrix_operators_match_numpy(spark, at_scale):
    def to_sparse(array):
        entries = [
            (int(i), int(j), float(array[i, j])) for i, j in zip(*array.nonzero())
        ]
        return create_small_dataframe(
            spark, entries, "i BIGINT, j BIGINT, value DOUBLE"
        )

    def to_dense(df):
        array = np.zeros((9, 9))
        for i, j, value in df.collect():
            array[i, j] += value
        return array

    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 9, 9)) * (rng.random((2, 9, 9)) < 0.4)
    assert np.allclose(
        to_dense(matrix.matrix_multiply(to_sparse(a), to_sparse(b))), a @ b
    )
    assert np.allclose(
        to_dense(matrix.matrix_add(to_sparse(a), to_sparse(b), sign=-1)), a - b
    )
    assert np.allclose(
        to_dense(matrix.matrix_scale(matrix.matrix_transpose(to_sparse(a)), 3)), 3 * a.T
    )
    assert np.allclose(
        to_dense(matrix.matrix_unit_diagonal(to_sparse(0 * a), spark.range(9))),
        np.eye(9),
    )
    assert_rows(
        matrix.max_abs_diff(to_sparse(a), to_sparse(b)), [(float(np.abs(a - b).max()),)]
    )
