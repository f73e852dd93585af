"""Partitioning by region must avoid shuffling edges, distribute hubs and preserve results."""

import math
from itertools import combinations

import numpy as np
import pytest
from nestweave.models import links
from nestweave.operators import blocks
from nestweave.plans import communities
from nestweave.sources import files
from tests import brute_force
from tests.support import edge_table, rows, settings, count_shuffled_rows, write_tables

CLIQUE_EDGES = [(a, b) for a, b in combinations(range(400), 2) if a // 10 == b // 10]
EDGES_WITH_HUBS = brute_force.random_edges(4, 60, 200, hub_share=0.3) + [
    (1, dst) for dst in range(40)
]


@pytest.fixture
def shuffled_for(spark, monkeypatch):
    """Yield a lookup of shuffled row counts for each written table, filtered by name prefix."""
    shuffle_counts = []
    original_write = files.write_parquet

    def write_spy(df, path, **metrics):
        write_metrics = {}
        shuffled_rows = count_shuffled_rows(
            spark, lambda: write_metrics.update(original_write(df, path, **metrics))
        )
        shuffle_counts.append((path.rpartition("/")[2], shuffled_rows))
        return write_metrics

    monkeypatch.setattr(files, "write_parquet", write_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda prefix: [
            count for name, count in shuffle_counts if name.startswith(prefix)
        ]


def common_neighbors(spark, pairs, edges):
    labels_df = spark.range(0).selectExpr("id", "id AS label", "0D AS rarity")
    features_df = links._build_features(
        edge_table(spark, pairs), edge_table(spark, edges), labels_df
    )
    return features_df.select("src", "dst", "common_neighbors")


def test_finds_all_common_neighbors_of_hubs(spark, at_scale):
    edges = brute_force.to_simple_edges(EDGES_WITH_HUBS)
    pairs = list(combinations(range(30), 2))
    adjacency = {
        vertex: set(neighbors)
        for vertex, neighbors in brute_force.neighbors(edges).items()
    }
    actual = rows(common_neighbors(spark, pairs, edges))
    assert [row[:2] for row in actual] == pairs
    for a, b, score in actual:
        shared_neighbors = adjacency.get(a, set()) & adjacency.get(b, set())
        expected = math.log1p(
            sum(len(adjacency[vertex]) ** -0.5 for vertex in shared_neighbors)
        )
        assert score == pytest.approx(expected, abs=1e-5)


def test_open_wedges_are_not_shuffled_individually(spark):
    edges = [(vertex, 100 * vertex + i) for vertex in range(1, 41) for i in range(50)]
    pairs = list(combinations(range(1, 41), 2))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: common_neighbors(spark, pairs, edges).collect()
        )
    assert 0 < shuffled_rows < 50 * len(pairs)


def reference_diffusion(edges, vectors, iterations):
    adjacency = brute_force.neighbors(edges)
    for _ in range(iterations):
        sums = {
            vertex: sum(vectors[neighbor] for neighbor in adjacency[vertex])
            for vertex in adjacency
        }
        vectors = {vertex: total / (total.sum() or 1) for vertex, total in sums.items()}
    return vectors


def test_overlapping_communities_diffusion_shuffles_few_rows(
    spark, shuffled_for, tmp_path
):
    data_dir = write_tables(tmp_path, social_edges=CLIQUE_EDGES)
    overlaps_df = communities.overlapping_communities(spark, data_dir, threshold=0.2)
    assert rows(overlaps_df) == [(a, b, 400) for a in range(5) for b in range(a, 5)]
    assert shuffled_for("membership")[-1] < len(CLIQUE_EDGES) / 2


def test_overlapping_communities_with_hubs_does_not_materialize_routes(
    spark, at_scale, shuffled_for, tmp_path
):
    vectors = {vertex: np.eye(5)[vertex % 3] for vertex in range(61)}
    developers = [
        (vertex, None, None, None, vector.tolist())
        for vertex, vector in vectors.items()
    ]
    data_dir = write_tables(
        tmp_path, social_edges=EDGES_WITH_HUBS, developer=developers
    )
    overlaps_df = communities.overlapping_communities(spark, data_dir)
    is_member = (
        np.array([*reference_diffusion(EDGES_WITH_HUBS, vectors, 10).values()]).T
        >= 0.25
    )
    assert is_member.any()
    expected = [
        (a, b, np.sum(is_member[a] & is_member[b]))
        for a in range(5)
        for b in range(a, 5)
    ]
    assert rows(overlaps_df) == expected
    assert not shuffled_for("routes")


def test_overlapping_communities_never_shuffles_one_row_per_edge(
    spark, at_scale, tmp_path
):
    edges = [(a, b) for a, b in combinations(range(300), 2) if a // 100 == b // 100]
    developers = [
        (vertex, None, None, None, np.eye(5)[vertex // 100].tolist())
        for vertex in range(300)
    ]
    data_dir = write_tables(tmp_path, social_edges=edges, developer=developers)
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            rows(communities.overlapping_communities(spark, data_dir))
        ),
    )
    assert actual == [(a, b, 100 * (a == b < 3)) for a in range(5) for b in range(a, 5)]
    assert 0 < shuffled_rows < len(edges) / 2


def test_neighbors_of_small_hub_are_not_replicated_to_its_region(spark, at_scale):
    hub_neighbors = range(0, 400, 2)
    edges_df = edge_table(
        spark, CLIQUE_EDGES * 4 + [(1000, neighbor) for neighbor in hub_neighbors]
    )
    with blocks.close_blocks(edges_df) as (graph, assignments_df):
        stored_vertex_count = graph.table.selectExpr("sum(size(ids))").first()[0]
        assert stored_vertex_count - assignments_df.count() < len(hub_neighbors) / 2


def test_packed_regions_are_persisted_on_disk_only(spark):
    with blocks.close_blocks(edge_table(spark, CLIQUE_EDGES)) as (graph, _):
        storage_level = graph.table.storageLevel
        assert storage_level.useDisk and not storage_level.useMemory
