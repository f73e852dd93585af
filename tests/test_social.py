"""Tests for message passing, connected components and graph metrics."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from nestweave.frames import create_small_dataframe
from nestweave.operators import graph, triangles
from nestweave.operators.adjacency import Adjacency
from nestweave.operators.components import connected_components
from nestweave.operators.reach import approx_reach
from nestweave.plans import social
from tests import brute_force
from tests.support import (
    assert_rows,
    read_non_null_edges,
    edge_table,
    physical_plan,
    rows,
    settings,
)


def mean_reach(edges, hops: int) -> list[float]:
    adjacency = brute_force.neighbors(edges)
    reach_masks, means = {vertex: 1 << i for i, vertex in enumerate(adjacency)}, []
    for _ in range(hops):
        previous_masks, reach_masks = reach_masks, dict(reach_masks)
        for vertex, neighbors in adjacency.items():
            for neighbor in neighbors:
                reach_masks[vertex] |= previous_masks[neighbor]
        means.append(
            sum(mask.bit_count() for mask in reach_masks.values()) / len(reach_masks)
        )
    return means


def test_message_passing_accepts_custom_messages_and_updates(spark):
    vertices_df = create_small_dataframe(
        spark, [(1, 10), (2, 20), (3, None), (4, 40)], "id BIGINT, size INT"
    )
    aggregated_df = graph.aggregate_neighbors(
        vertices_df,
        edge_table(spark, [(1, 2), (2, 3), (9, 1)]),
        to_src=-col("dst_size"),
        to_dst=col("src_size"),
        aggregates=[F.sum("message").alias("total")],
    )
    assert rows(aggregated_df) == [(1, -20), (2, 10), (3, 20), (9, -10)]
    updated_df = graph.join_vertices(
        vertices_df, aggregated_df, {"size": nullif("total", lit(10))}
    )
    assert rows(updated_df) == [(1, -20), (2, None), (3, 20), (4, 40)]


def test_induced_subgraph_ignores_duplicate_vertex_ids(spark):
    ids_df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "member BIGINT")
    edges_df = edge_table(spark, [(1, 2), (1, 2), (2, 3), (1, None)])
    assert rows(graph.induced_subgraph(edges_df, ids_df)) == [(1, 2), (1, 2)]


def test_hub_sends_one_message_per_edge_to_each_neighbor(spark, at_scale):
    edges = brute_force.random_edges(2, 40, 150, hub_share=0.5)
    with Adjacency(edge_table(spark, edges)) as adjacency:
        messages = rows(
            adjacency.send(adjacency.vertices().withColumn("sender", col("id")))
        )
    assert messages == sorted(edges + [(b, a) for a, b in edges])


@pytest.mark.parametrize("partitions", [2, 200])
def test_send_does_not_shuffle_adjacency_lists(spark, partitions):
    non_adaptive_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.enabled": False,
    }
    edges_df = edge_table(spark, brute_force.random_edges(3, 20, 40))
    with settings(spark, non_adaptive_conf), Adjacency(edges_df) as adjacency:
        plan = physical_plan(adjacency.send(graph.degrees(edges_df)))
    plan_above_scan = plan[: plan.index("InMemoryTableScan")]
    assert "Exchange" not in plan_above_scan and "Sort [" not in plan_above_scan


def test_connected_components_on_long_paths_stars_and_disconnected_subgraphs(spark):
    permuted_ids = random.Random(5).sample(range(5000, 7000), 2000)
    edges = [
        *((vertex, vertex + 1) for vertex in range(1000, 3000)),
        *zip(permuted_ids, permuted_ids[1:]),
        *((9999, leaf) for leaf in range(9000, 9500)),
        *brute_force.random_edges(5, 600, 330),
    ]
    components_df = connected_components(edge_table(spark, edges))
    assert dict(
        rows(components_df.select("id", "component"))
    ) == brute_force.components(edges)


def test_triangles_are_counted_across_adjacency_list_chunks(spark, at_scale):
    edges = brute_force.to_simple_edges(
        brute_force.random_edges(4, 25, 260, hub_share=0.2)
    )
    assert rows(triangles.count_triangles(edge_table(spark, edges))) == [
        (brute_force.count_triangles(edges),)
    ]


def test_sampled_transitivity_is_within_tolerance(spark, larger_dir):
    edges = brute_force.to_simple_edges(read_non_null_edges(larger_dir, "social_edges"))
    degrees = map(len, brute_force.neighbors(edges).values())
    wedge_count = sum(degree * (degree - 1) // 2 for degree in degrees)
    assert wedge_count > triangles.wedge_sample_size(0.002)
    expected = pytest.approx(
        3 * brute_force.count_triangles(edges) / wedge_count, rel=0.05
    )
    assert rows(social.approx_transitivity(spark, larger_dir)) == [
        (wedge_count, expected)
    ]


def test_degree_quantiles_are_within_rank_error(spark, larger_dir):
    adjacency = brute_force.neighbors(read_non_null_edges(larger_dir, "social_edges"))
    degrees = [len(neighbors) for neighbors in adjacency.values()]
    actual = sorted(social.approx_degree_quantiles(spark, larger_dir).collect())
    assert [quantile for quantile, _ in actual] == list(social.QUANTILES)
    for quantile, degree in actual:
        assert degree in degrees
        assert (
            sum(other < degree for other in degrees) / len(degrees) <= quantile + 0.0005
        )
        assert (
            sum(other <= degree for other in degrees) / len(degrees)
            >= quantile - 0.0005
        )


def test_transitivity_and_quantiles_are_exact_for_small_graph(spark, awkward_dir):
    edges = read_non_null_edges(awkward_dir, "social_edges")
    distinct_neighbors = brute_force.neighbors(
        brute_force.to_simple_edges(edges)
    ).values()
    wedge_count = sum(math.comb(len(neighbors), 2) for neighbors in distinct_neighbors)
    transitivity = 3 * brute_force.count_triangles(edges) / wedge_count
    assert_rows(
        social.approx_transitivity(spark, awkward_dir), [(wedge_count, transitivity)]
    )
    degrees = sorted(map(len, brute_force.neighbors(edges).values()))
    assert_rows(
        social.approx_degree_quantiles(spark, awkward_dir),
        [
            (quantile, degrees[math.ceil(quantile * len(degrees)) - 1])
            for quantile in social.QUANTILES
        ],
    )


def test_approx_reach_is_within_tolerance(spark, larger_dir):
    edges = read_non_null_edges(larger_dir, "social_edges")
    actual = rows(social.approx_reach_by_hops(spark, larger_dir))
    assert [row[2] for row in actual] == pytest.approx(mean_reach(edges, 5), rel=0.1)
    assert {row[1] for row in actual} == {len(brute_force.neighbors(edges))}


def test_approx_reach_is_within_tolerance_when_one_hub_dominates(spark):
    pairs_df = spark.range(1000, 61_000, 2).selectExpr("id AS src", "id + 1 AS dst")
    star_df = spark.range(1, 600).selectExpr("0L AS src", "id AS dst")
    actual = [row[2] for row in rows(approx_reach(pairs_df.union(star_df), 2))]
    expected_totals = [120_000 + 600 + 2 * 599, 120_000 + 600 * 600]
    assert actual == pytest.approx(
        [total / 60_600 for total in expected_totals], rel=0.1
    )


def test_approx_reach_is_exact_for_small_graph(spark, awkward_dir, at_scale):
    edges = read_non_null_edges(awkward_dir, "social_edges")
    reach_df = approx_reach(edge_table(spark, edges), 2).select("hops", "mean_reach")
    assert_rows(reach_df, enumerate(mean_reach(edges, 2), 1))
