"""Near-duplicate embedding detection using p-stable LSH candidates and exact cosine verification.

The hash tables store sign sketches of a few bytes, regardless of vector dimension. Large buckets
are split into tiles, which separate tasks screen for clusters of similar sketches. Full vectors are
joined only to cluster members, and only once even if several tables produce the same cluster.
Neither step emits pairs: both return one row per vector, ultimately holding its count of new links
and a representative node.

Large duplicate groups cost no more than other rows. Identical vectors are hashed once. By the
triangle inequality, all vectors within half the threshold angle of a centre (a ball) are linked, so
they are counted without pairwise comparison. Balls are only an optimisation, so their centres can
come from a small sample.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from nestweave.functions.numbers import is_finite
from nestweave.llm.batches import runs
from nestweave.llm.bloom import BlockedBloomFilter
from nestweave.llm.sign_sketch import SignSketch
from nestweave.llm.stable_hashing import StableHashTables
from nestweave.operators.components import find_connected_groups
from nestweave.operators.ranking import require_fraction, require_positive
from nestweave.operators.skew import lookup_join, get_shuffle_partitions
from nestweave.sources import scratch

# A ball is created where at least _MIN_BALL_SUPPORT sampled vectors are similar to one of them.
_MIN_BALL_SUPPORT = 8
_BALL_SAMPLE_SIZE = 2048
_NO_BALL = -1
# Excludes borderline vectors from a ball, since their links could depend on rounding error.
_BALL_MARGIN = 1e-9
# Number of tile rows compared at a time.
_BLOCK_ROWS = 256
# Fraction of the false-negative budget allocated to the sketches rather than the hash tables.
_SKETCH_SHARE = 0.1

_CLUSTERS_SCHEMA = "node LONG, cluster BINARY, table INT, side INT"
_LINKS_SCHEMA = "src LONG, dst LONG, links LONG"


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tile_rows: int = 512,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability ``recall`` at any corpus size, and more
    similar pairs with higher probability. ``n_links`` counts the other directly linked rows. Each
    connected component is identified by its smallest id, and rows with that id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row
    with a null id is linked as usual, but is kept only if all ids in its component are null. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    require_fraction("threshold", threshold)
    require_fraction("recall", recall)
    require_positive("tile_rows", tile_rows)
    vector = col(vector_column)
    is_valid = forall(vector, is_finite) & exists(vector, lambda x: x != 0)
    digest = concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))
    rows = embeddings.select(
        col(id_column).alias("id"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )
    valid_rows = rows.where(col("digest").isNotNull())
    deduplicated = valid_rows.groupBy("digest").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    distinct = scratch.save(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    sketch_miss_rate = _SKETCH_SHARE * (1 - recall)
    tables = StableHashTables.sized_for(
        distinct.rows, threshold, recall + sketch_miss_rate, seed
    )
    sketch = SignSketch.sized_for(distinct.rows, threshold, sketch_miss_rate, seed)
    index_entry = _index_vector(
        tables, sketch, _find_ball_centres(distinct.table, threshold), threshold
    )
    indexed = distinct.table.withColumn("place", index_entry).select(
        *distinct.table.columns, "place.*"
    )
    nodes = scratch.save(indexed, "nodes", replaces=distinct)
    clusters = scratch.save(
        _find_candidate_clusters(_tiles(nodes.table, tile_rows), sketch), "clusters"
    )
    compare = partial(_compare_clusters, tables=tables, threshold=threshold)
    verified_links = _with_vectors(clusters, nodes.table).mapInArrow(
        compare, _LINKS_SCHEMA
    )
    with scratch.temporary(
        verified_links.union(_ball_links(nodes.table)), "links"
    ) as links:
        assignments = _assign_components(nodes.table, links)
    clusters.discard()
    nodes.discard()

    assigned_rows = lookup_join(
        valid_rows.select("id", "digest"), assignments, "digest"
    ).drop("digest")
    invalid_rows = rows.where(col("digest").isNull()).select(
        "id", lit(0).alias("n_links"), col("id").alias("component_id")
    )
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    return assigned_rows.unionByName(invalid_rows).select(
        col("id").alias(id_column), "n_links", "component_id", is_kept
    )


def _find_ball_centres(nodes: DataFrame, threshold: float) -> dict[int, np.ndarray]:
    """Return the normalised centroids of dense groups in a sample, keyed by vector dimension."""
    sample = nodes.orderBy("digest").limit(_BALL_SAMPLE_SIZE).select("vector").toArrow()
    centres = defaultdict(list)
    for _, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks()):
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (counts := is_similar.sum(axis=1)).max() >= _MIN_BALL_SUPPORT:
            group_mask = is_similar[counts.argmax()].copy()
            vector_sum = unit_vectors[group_mask].sum(axis=0)
            centres[len(vector_sum)].append(vector_sum / np.linalg.norm(vector_sum))
            is_similar[:, group_mask] = False
    return {dim: np.array(dim_centres) for dim, dim_centres in centres.items()}


def _index_vector(
    tables: StableHashTables,
    sketch: SignSketch,
    centres: dict[int, np.ndarray],
    threshold: float,
) -> Column:
    """Return a struct of each vector's ``buckets`` (one per table), ``sketch`` and ``ball``."""
    min_ball_cosine = math.cos(math.acos(threshold) / 2) + _BALL_MARGIN

    @arrow_udf("buckets ARRAY<BIGINT>, sketch BINARY, ball BIGINT")
    def index_batch(vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), tables.tables), np.int64)
        sketches = np.empty(len(vectors), object)
        balls = np.full(len(vectors), _NO_BALL, np.int64)
        for mask, unit_vectors in _group_by_dimension(vectors):
            buckets[mask], sketches[mask] = tables.buckets(unit_vectors), sketch.pack(
                unit_vectors
            )
            if (dim := unit_vectors.shape[1]) in centres:
                cosines = unit_vectors @ centres[dim].T
                nearest = dim * _BALL_SAMPLE_SIZE + cosines.argmax(axis=1)
                balls[mask] = np.where(
                    cosines.max(axis=1) >= min_ball_cosine, nearest, _NO_BALL
                )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * tables.tables
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
        fields = [bucket_lists, pa.array(sketches, pa.binary()), balls]
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch", "ball"])

    return index_batch("vector")


def _ball_links(nodes: DataFrame) -> DataFrame:
    """Link each ball member to the smallest node in its ball, as ``(src, dst, links)``.

    ``links`` counts the input rows represented by the other nodes in the ball.
    """
    members = nodes.where(col("ball") != _NO_BALL).select("ball", "node", "copies")
    balls = members.groupBy("ball").agg(
        F.min("node").alias("dst"), F.sum("copies").alias("rows")
    )
    # Safe to broadcast: there are fewer balls than sampled vectors.
    joined = members.join(broadcast(balls), "ball")
    return joined.select("node", "dst", col("rows") - col("copies"))


def _tiles(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each node to every ``tile`` it is compared in, sorted by tile within partitions.

    Each bucket is split into stripes of about ``tile_rows`` rows, and a tile is a pair of stripes.
    Members of the bucket's largest ball go in the last stripes, which are not compared with each
    other.
    """
    node_columns = ["node", "sketch", "ball"]
    hashed = nodes.select(*node_columns, posexplode("buckets").alias("table", "bucket"))
    ball_sort_key = when(col("ball") != _NO_BALL, struct("count", "ball"))
    counts = hashed.groupBy("bucket", "ball").count().groupBy("bucket")
    bucket_sizes = counts.agg(
        F.sum("count").alias("rows"), F.max(ball_sort_key).alias("largest")
    )
    main_ball_size = zeroifnull("largest.count")
    large_buckets = bucket_sizes.where(col("rows") > tile_rows).select(
        "bucket",
        col("largest.ball").alias("main_ball"),
        ceil((col("rows") - main_ball_size) / tile_rows).alias("loose_stripes"),
        ceil(main_ball_size / tile_rows).alias("ball_stripes"),
    )
    joined = lookup_join(
        hashed, scratch.materialize(large_buckets, "buckets"), "bucket", "left"
    )

    loose_stripes = coalesce("loose_stripes", lit(1))
    ball_stripes = zeroifnull("ball_stripes")
    in_main_ball = col("ball").eqNullSafe(col("main_ball"))
    salt = xxhash64("node")
    stripe = when(in_main_ball, loose_stripes + pmod(salt, ball_stripes)).otherwise(
        pmod(salt, loose_stripes)
    )
    num_tiles = when(in_main_ball, loose_stripes).otherwise(
        loose_stripes + ball_stripes
    )
    other_stripe = explode(sequence(lit(0), num_tiles - 1))
    striped = (
        joined.where(num_tiles > 0)
        .withColumn("stripe", stripe)
        .withColumn("other", other_stripe)
    )
    tile = xxhash64("bucket", F.least("stripe", "other"), greatest("stripe", "other"))
    side = signum(col("stripe") - col("other")).cast("int")
    return _repartition_and_sort(
        striped.select(*node_columns, "table", tile.alias("tile"), side.alias("side")),
        "tile",
    )


def _find_candidate_clusters(tiles: DataFrame, sketch: SignSketch) -> DataFrame:
    """Return ``(cluster, node, table, side)`` from the first hash table that produces each cluster.

    Dropping later occurrences loses no pairs: all members already share a bucket in that table.
    """
    candidates = tiles.mapInArrow(
        partial(_screen_tiles, sketch=sketch), _CLUSTERS_SCHEMA
    )
    first_table_aggs = [
        F.min("table").alias("table"),
        min_by("side", "table").alias("side"),
    ]
    return candidates.groupBy("cluster", "node").agg(*first_table_aggs)


def _with_vectors(clusters: scratch.MaterializedTable, nodes: DataFrame) -> DataFrame:
    """Join cluster members to their vectors, using a Bloom filter to avoid shuffling the rest."""
    member_filter = BlockedBloomFilter.build(clusters.table, "node", clusters.rows)
    vectors = member_filter.possible_hits(
        nodes.select("node", "copies", "vector", "ball"), "node"
    )
    return _repartition_and_sort(
        lookup_join(clusters.table, vectors, "node"), "cluster"
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(key)


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, n_links, component_id)`` for each distinct vector."""
    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    edges = links.where(col("src") != col("dst")).select("src", "dst")
    components = find_connected_groups(edges).toDF("node", "group")
    joined = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    members = joined.select(
        "digest",
        "first_id",
        coalesce("group", "node").alias("group"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    members = scratch.materialize(members, "members")
    component_ids = (
        members.where("n_links > 0")
        .groupBy("group")
        .agg(F.min("first_id").alias("name"))
    )
    labelled = lookup_join(
        members, scratch.materialize(component_ids, "components"), "group", "left"
    )
    return labelled.select(
        "digest", "n_links", coalesce("name", "first_id").alias("component_id")
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], sketch: SignSketch
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes connected by similar sketches in each tile, keyed by a cluster digest."""
    for tile in runs(batches, "tile"):
        if len(tile) == 1:
            continue
        signs, roots = sketch.signs(tile["sketch"].to_pylist()), np.arange(len(tile))
        for pairs in _find_similar_pairs(tile, signs, sketch.least_product):
            roots = _merge_components(roots, pairs)
        cluster_sizes = np.bincount(roots)
        if cluster_sizes.max() > 1:
            nodes = tile["node"].to_numpy()
            digests = {
                root: xxh3_128_digest(np.sort(nodes[roots == root]).tobytes())
                for root in np.flatnonzero(cluster_sizes > 1)
            }
            is_clustered = cluster_sizes[roots] > 1
            members = tile.select(["node", "table", "side"]).filter(is_clustered)
            yield members.add_column(
                1, "cluster", pa.array(map(digests.get, roots[is_clustered]))
            )


def _compare_clusters(
    batches: Iterator[pa.RecordBatch], tables: StableHashTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate clusters by exact cosine similarity and yield ``(src, dst, links)``.

    ``dst`` is the representative of ``src``, and ``links`` is its link count within the cluster. A
    pair is counted only for the first hash table in which it shares a bucket.
    """
    for cluster in runs(batches, "cluster"):
        nodes = cluster["node"].to_numpy()
        copies = cluster["copies"].to_numpy()
        link_counts = np.zeros(len(cluster), np.int64)
        roots = np.arange(len(cluster))
        unit_vectors = _normalize_vectors(cluster["vector"])
        earlier_tables = tables.buckets(unit_vectors).T[: cluster["table"][0].as_py()]
        for pairs in _find_similar_pairs(cluster, unit_vectors, threshold):
            for buckets in earlier_tables:
                pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            roots = _merge_components(roots, pairs)
        if link_counts.any():
            link_batch = pa.record_batch(
                {"src": nodes, "dst": nodes[roots], "links": link_counts}
            )
            yield link_batch.filter(link_counts > 0)


def _find_similar_pairs(
    batch: pa.RecordBatch, vectors: np.ndarray, least: float
) -> Iterator[np.ndarray]:
    """Yield the index pairs with a dot product of ``least`` or more, one block at a time.

    Pairs are formed across the batch's two stripes, or within the stripe if there is only one.
    Pairs in the same ball are excluded.
    """
    sides = batch["side"].to_numpy()
    balls = batch["ball"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    right_vectors = vectors[right]
    is_single_stripe = not sides.any()
    for start in range(0, len(left), _BLOCK_ROWS):
        block = left[start : start + _BLOCK_ROWS]
        right_offset = start * is_single_stripe
        is_similar = vectors[block] @ right_vectors[right_offset:].T >= least
        row_idx, col_idx = np.divmod(np.flatnonzero(is_similar), is_similar.shape[1])
        i = block[row_idx]
        j = right[right_offset + col_idx]
        no_shared_ball = (balls[i] != balls[j]) | (balls[i] == _NO_BALL)
        pairs = np.array([i, j])[
            :, no_shared_ball & (i < j) if is_single_stripe else no_shared_ball
        ]
        if pairs.size:
            yield pairs


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching unit vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _normalize_vectors(vectors.filter(dims == dim))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension in double precision, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge components linked by ``pairs`` and return each row's smallest reachable row index."""
    src_roots = roots[pairs.ravel()]
    dst_roots = roots[pairs[::-1].ravel()]
    parents = np.arange(len(roots))
    while (parents[src_roots] != parents[dst_roots]).any():
        np.minimum.at(parents, src_roots, parents[dst_roots])
        parents = parents[parents]
    return parents[roots]
