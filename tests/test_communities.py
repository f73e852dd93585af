"""Tests for label propagation, community membership, modularity and graph layout."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from nestweave.jobs import social as jobs
from nestweave.plans import communities
from nestweave.plans.inputs import edge_delivery
from nestweave.sources.lines import InvalidLineError
from nestweave.sources.store import Store
from tests import brute_force
from tests.support import (
    SimulatedJobKill,
    assert_rows,
    read_non_null_edges,
    rows,
    write_tables,
)

BARBELL_EDGES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
PATH_EDGES = [(vertex, vertex + 1) for vertex in range(1, 8)]


def write_edge_file(directory, header: str = "") -> str:
    """Write the barbell graph and one malformed line to a CSV file and return its path."""
    path = directory / f"edges-{len(header)}.csv"
    path.write_text(
        header + "".join(f"{a},{b}\n" for a, b in BARBELL_EDGES) + "n/a,1\n"
    )
    return str(path)


def best_merge_gain(edges, labels) -> float:
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    cross_edge_counts = Counter(
        frozenset((labels[a], labels[b])) for a, b in edges if labels[a] != labels[b]
    )
    gains = (
        count / len(edges)
        - math.prod(degree_sums[label] for label in pair) / 2 / len(edges) ** 2
        for pair, count in cross_edge_counts.items()
    )
    return max(gains, default=0.0)


def test_labels_are_written_once_and_never_overwritten(spark, tmp_path, stop_at):
    input_path = write_edge_file(tmp_path, "src,dst\n")
    output_dir = tmp_path / "out"
    stop_at("out/labels")
    with pytest.raises(SimulatedJobKill):
        jobs.detect_by_majority(spark, input_path, str(output_dir))
    jobs.detect_by_majority(spark, input_path, str(output_dir))
    parts = [part.read_text().split() for part in (output_dir / "labels").glob("*.csv")]
    assert {lines[0] for lines in parts} == {"id,label"}
    data_lines = sorted(line for lines in parts for line in lines[1:])
    assert data_lines == ["1,1", "2,1", "3,1", "4,3", "5,3", "6,3"]
    assert rows(
        Store.open(spark, str(output_dir)).read("quarantine").select("line")
    ) == [("n/a,1",)]
    with pytest.raises(FileExistsError):
        jobs.detect_by_majority(spark, input_path, str(output_dir))


def test_strict_detection_raises_on_malformed_line(spark, tmp_path):
    with pytest.raises(InvalidLineError):
        jobs.detect_by_min_label(
            spark, write_edge_file(tmp_path), str(tmp_path / "out"), strict=True
        )


def test_merge_edge_files_is_idempotent(spark, tmp_path):
    crawls = write_edge_file(tmp_path, "dst,src\n"), write_edge_file(tmp_path)
    store = jobs.merge_edge_files(Store.open(spark, str(tmp_path / "graph")), *crawls)
    assert jobs.merge_edge_files(store, *crawls) == store
    assert rows(store.read("edges")) == BARBELL_EDGES
    assert store.read("quarantine").count() == 2


def test_replayed_crawls_quarantine_each_line_once_with_source_file(
    spark, awkward_dir, tmp_path
):
    def merge_crawls(store):
        crawls = [
            edge_delivery(spark, awkward_dir, has_header)
            for has_header in (True, False)
        ]
        return jobs.merge_edge_files(store, *crawls)

    store = merge_crawls(Store.open(spark, str(tmp_path)))
    assert merge_crawls(store) == store
    rejected = rows(store.read("quarantine").select("file_name", "line_no", "line"))
    assert len(rejected) == 23
    assert {("a.csv", 5, "src,dst"), ("a.csv", 7, None), ("", 2, "80,81")} < set(
        rejected
    )
    assert {
        ("f.csv", 1, "\ufeff1,2"),
        ("f.csv", 5, "1,2\n"),
        ("b/c.csv", 4, "1,2"),
    } < set(rejected)


def test_optimized_communities_satisfy_connectivity_and_modularity_invariants(
    spark, data_dir
):
    edges = read_non_null_edges(data_dir, "social_edges")
    actual = rows(communities.optimize_modularity(spark, data_dir))
    labels = {vertex: label for vertex, label, _ in actual}
    modularity = brute_force.modularity(edges, labels)
    assert [row[2] for row in actual] == pytest.approx(
        [modularity] * len(brute_force.neighbors(edges))
    )
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert brute_force.components([*internal_edges, *zip(labels, labels)]) == labels
    assert best_merge_gain(edges, labels) <= 1e-12
    for baseline in (
        brute_force.components,
        brute_force.majority_labels,
        brute_force.smallest_labels,
    ):
        assert modularity >= brute_force.modularity(edges, baseline(edges)) - 1e-12


def test_layout_separates_vertices_and_communities(spark, sample_dir):
    edges = read_non_null_edges(sample_dir, "social_edges")
    layout = rows(communities.social_graph_layout(spark, sample_dir))
    assert [row[0] for row in layout] == sorted(brute_force.neighbors(edges))
    assert brute_force.modularity(edges, dict(row[:2] for row in layout)) > 0.7
    assert min(math.dist(a[2:], b[2:]) for a, b in combinations(layout, 2)) > 0.1
    points_by_label = defaultdict(list)
    for _, label, x, y in layout:
        points_by_label[label].append((x, y))
    bounding_boxes = [
        (np.min(points, axis=0), np.max(points, axis=0))
        for points in points_by_label.values()
    ]
    for (low, high), (other_low, other_high) in combinations(bounding_boxes, 2):
        assert any(high < other_low) or any(other_high < low)


@pytest.mark.parametrize(
    "edges",
    [
        [
            (offset + 7, offset + leaf)
            for offset in (0, 100, 200)
            for leaf in range(21)
            if leaf != 7
        ],
        [*combinations(range(5), 2), *combinations(range(100, 105), 2)] * 3
        + [(4, 100)],
    ],
    ids=["three stars", "two bridged cliques"],
)
def test_layout_detects_communities_with_high_degree_vertices(spark, tmp_path, edges):
    data_dir = write_tables(tmp_path, social_edges=edges)
    layout = rows(communities.social_graph_layout(spark, data_dir))
    group_labels = {(vertex // 100, label) for vertex, label, *_ in layout}
    assert (
        len(group_labels)
        == len(dict(group_labels))
        == len(set(dict(group_labels).values()))
    )


def test_layout_assigns_distinct_positions_on_edge_case_data(spark, awkward_dir):
    vertices = sorted(
        brute_force.neighbors(read_non_null_edges(awkward_dir, "social_edges"))
    )
    layout = rows(communities.social_graph_layout(spark, awkward_dir))
    assert [row[0] for row in layout] == vertices
    assert min(math.dist(a[2:], b[2:]) for a, b in combinations(layout, 2)) > 0.1


def test_random_membership_diffusion_matches_brute_force(spark, data_dir):
    adjacency = brute_force.neighbors(read_non_null_edges(data_dir, "social_edges"))
    initial_values = [
        value for *_, value in rows(communities.init_membership(spark, data_dir))
    ]
    vectors = dict(
        zip(sorted(adjacency), np.reshape(initial_values, (-1, 5)), strict=True)
    )
    for _ in range(10):
        sums = {
            vertex: sum(vectors[neighbor] for neighbor in adjacency[vertex])
            for vertex in adjacency
        }
        vectors = {vertex: total / total.sum() for vertex, total in sums.items()}
    assert_rows(
        communities.diffuse_random_membership(spark, data_dir),
        [
            (vertex, i, float(vectors[vertex][i]))
            for vertex in adjacency
            for i in range(5)
        ],
    )
