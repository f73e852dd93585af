import math

import numpy as np
from pyspark.sql.functions import collect_set

from nestweave.frames import create_small_dataframe
from nestweave.llm import embeddings
from nestweave.llm.embeddings import StableHashTables, group_similar_embeddings
from nestweave.llm.queries import embedding_duplicates
from nestweave.llm.sign_sketch import SignSketch
from tests.llm.corpus import (
    read_rows,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def table(spark, input_rows):
    return create_small_dataframe(
        spark, list(input_rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(degrees)
    ]


def test_sample_vectors_match_brute_force(spark, sample_dir):
    embedding_rows = sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in embedding_rows])
    assert_rows(
        embedding_duplicates(spark, sample_dir), brute_force_deduplicate(vectors)
    )


def test_multi_tile_cluster_chain_and_duplicates_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 120, axis=0), 0.95, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.92, rng))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:9], 3 * base_vectors[2:5], *chain])
    )
    input_df = table(spark, enumerate(vectors.tolist()))
    result_df = group_similar_embeddings(input_df, recall=1 - 1e-9, tile_rows=32)
    assert_rows(result_df, brute_force_deduplicate(vectors))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tile_sides = []
    original_tiles = embeddings._tiles
    base_vectors = normalize_vectors(rng.normal(size=(1200, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(np.repeat(base_vectors[:1], 600, axis=0), 0.99, rng),
        ]
    )

    def spy_tiles(nodes, tile_rows):
        ball_tiles = original_tiles(nodes, tile_rows).where("ball >= 0").groupBy("tile")
        tile_sides.extend(ball_tiles.agg(collect_set("side")).collect())
        return original_tiles(nodes, tile_rows)

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    result_df = group_similar_embeddings(
        table(spark, enumerate(vectors.tolist())), tile_rows=200
    )
    assert_rows(result_df, brute_force_deduplicate(vectors))
    assert tile_sides and all(len(sides) == 1 for _, sides in tile_sides)


def test_recalls_pairs_just_above_threshold_and_excludes_pairs_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    neighbours = make_vectors_at_cosine(
        base_vectors[:2000], 0.900001, rng
    ), make_vectors_at_cosine(base_vectors[2000:], 0.899999, rng)
    result_df = group_similar_embeddings(
        table(spark, enumerate(np.vstack([base_vectors, *neighbours]).tolist()))
    )
    dropped = result_df.where("NOT kept").collect()
    assert all(
        row.vec_id - 3000 == row.component_id < 2000 and row.n_links == 1
        for row in dropped
    )
    assert len(dropped) >= 0.975 * 2000


def test_hash_tables_for_large_corpus_have_high_recall_and_few_false_positives():
    rng = np.random.default_rng(2)
    hash_tables = StableHashTables.sized_for(10**9, 0.9, 0.99, 0)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    buckets = hash_tables.buckets(base_vectors)
    assert (
        buckets == hash_tables.buckets(make_vectors_at_cosine(base_vectors, 0.9, rng))
    ).any(axis=1).mean() > 0.975
    assert (buckets == buckets[::-1]).any(axis=1).mean() < 0.01


def test_sketches_accept_pairs_at_threshold_and_reject_unrelated_pairs():
    rng = np.random.default_rng(4)
    sketch = SignSketch.sized_for(10**6, 0.9, 0.001, 0)
    base_vectors = normalize_vectors(rng.normal(size=(20000, 64)))
    signs = sketch.signs(sketch.pack(base_vectors).tolist())
    neighbour_signs = sketch.signs(
        sketch.pack(make_vectors_at_cosine(base_vectors, 0.9, rng)).tolist()
    )
    assert (
        (signs * neighbour_signs).sum(axis=1) >= sketch.least_product
    ).mean() > 0.998
    assert ((signs * signs[::-1]).sum(axis=1) >= sketch.least_product).mean() < 0.001


def test_fetches_near_duplicate_vectors_once_and_skips_most_singletons(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    fetch_counts = []
    original_with_vectors = embeddings._with_vectors
    base_vectors = normalize_vectors(rng.normal(size=(3000, 256)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:300], 0.99, rng)]
    )

    def spy_with_vectors(clusters, nodes):
        fetch_counts.append(clusters.rows)
        return original_with_vectors(clusters, nodes)

    monkeypatch.setattr(embeddings, "_with_vectors", spy_with_vectors)
    assert_rows(
        group_similar_embeddings(table(spark, enumerate(vectors.tolist()))),
        brute_force_deduplicate(vectors),
    )
    assert 600 <= fetch_counts[0] < 750


def test_edge_case_vectors_null_ids_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    input_rows += [
        (22, [1.0, 1.0, 0.0]),
        (22, [1.0, 1.0, 0.0]),
        (None, [2.0, 2.0]),
        (None, [-1.0, 0.0]),
    ]
    expected = [(i, 0, i, True) for i in range(12)] + [
        (20, 2, 20, True),
        (21, 2, 20, False),
    ]
    expected += [
        (22, 1, 22, True),
        (22, 1, 22, True),
        (None, 2, 20, False),
        (None, 0, None, True),
    ]
    assert_rows(
        group_similar_embeddings(with_conflicting_columns(table(spark, input_rows))),
        expected,
    )


def test_empty_table(spark):
    assert rows(group_similar_embeddings(table(spark, []))) == []
