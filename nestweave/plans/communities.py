"""Queries that detect, score and profile communities in the social graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from nestweave.frames import union_all
from nestweave.jobs.social import detect_by_majority, detect_by_min_label
from nestweave.operators import membership, merging, modularity, propagation
from nestweave.operators.graph import vertices_from_edges
from nestweave.operators.layout import community_layout
from nestweave.plans.inputs import edge_delivery, follows
from nestweave.sources import scratch
from nestweave.sources.tables import load


def detect_communities_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write majority-vote labels for edge files with headers and count intra-community edges."""
    edge_files = edge_delivery(spark, data_dir, has_header=True)
    output_dir = scratch.new_folder(spark, "communities")
    return detect_by_majority(spark, edge_files, output_dir)


def detect_communities_min_label(
    spark: SparkSession, data_dir: str, hops: int = propagation.ITERATIONS
) -> DataFrame:
    """Run min-label propagation on the headerless edge files and compute modularity."""
    edge_files = edge_delivery(spark, data_dir, has_header=False)
    output_dir = scratch.new_folder(spark, "communities")
    return detect_by_min_label(spark, edge_files, output_dir, hops)


def min_label_propagation(
    spark: SparkSession, data_dir: str, hops: int = propagation.ITERATIONS
) -> DataFrame:
    """Label every vertex with the minimum vertex id within ``hops`` hops."""
    return propagation.min_label_propagation(follows(spark, data_dir), hops)


def label_propagation_trace(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Report label propagation metrics per iteration, to help tune the iteration count."""
    return propagation.label_propagation_trace(follows(spark, data_dir), iterations)


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the partition into machine learning, web and unknown developers."""
    labels = load(spark, data_dir, "developer").select(
        "id", col("is_ml").alias("label")
    )
    return modularity.modularity(follows(spark, data_dir), labels).drop(
        "largest_community"
    )


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each majority-vote community's size, internal edges, degree and modularity term."""
    edges = follows(spark, data_dir)
    return modularity.community_stats(edges, propagation.label_propagation(edges))


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the social graph into a weighted graph of its majority-vote communities."""
    edges = follows(spark, data_dir)
    return modularity.community_graph(edges, propagation.label_propagation(edges))


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each majority-vote community by its members' labels and most common feature."""
    labels = propagation.label_propagation(follows(spark, data_dir))
    return modularity.community_profiles(labels, load(spark, data_dir, "developer"))


def compare_community_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both propagation methods on the same graph and compare community sizes and modularity."""
    edges = follows(spark, data_dir)
    scores = union_all(
        modularity.modularity(edges, labels).select(lit(method).alias("method"), "*")
        for method, labels in propagation.labelings(edges).items()
    )
    return scores.where(col("edges") > 0).drop("edges", "modularity_half_edges")


def optimize_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected communities that improve on the modularity of label propagation.

    The result is a local optimum: no further merge increases modularity.
    """
    edges = follows(spark, data_dir)
    labels = scratch.materialize(merging.optimize_modularity(edges), "labels")
    score = modularity.modularity(edges, labels).select("modularity")
    return labels.withColumn("modularity", score.scalar())


def social_graph_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D vertex coordinates, placing each community in a separate disc."""
    edges = follows(spark, data_dir)
    return community_layout(edges, merging.weighted_communities(edges))


def init_membership(
    spark: SparkSession,
    data_dir: str,
    communities: int = membership.COMMUNITIES,
    seed: int = membership.SEED,
) -> DataFrame:
    """Initialize every vertex with a seeded random membership vector."""
    vertices = vertices_from_edges(follows(spark, data_dir))
    initial = membership.init_membership(vertices, communities, seed)
    return membership.per_community(initial, "membership")


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each developer's affinity vector to sum to 1, if its sum is positive."""
    normalized = membership.normalize_vectors(
        load(spark, data_dir, "developer"), "affinity"
    )
    return normalized.select(
        "id", posexplode_outer("affinity").alias("pos", "value"), "normalized"
    )


def diffuse_membership(
    spark: SparkSession, data_dir: str, iterations: int = membership.ITERATIONS
) -> DataFrame:
    """Diffuse developer affinity vectors across neighbors to produce soft memberships."""
    return membership.per_community(
        _diffused_affinity(spark, data_dir, iterations), "membership"
    )


def diffuse_random_membership(
    spark: SparkSession, data_dir: str, seed: int = membership.SEED
) -> DataFrame:
    """Diffuse randomly initialized memberships, for graphs without vertex features."""
    edges = follows(spark, data_dir)
    initial = membership.init_membership(vertices_from_edges(edges), seed=seed)
    return membership.per_community(
        membership.diffuse_membership(edges, initial), "membership"
    )


def overlapping_communities(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.25,
    location: str | None = None,
) -> DataFrame:
    """Threshold diffused memberships, store the community assignments and count overlaps."""
    diffused = _diffused_affinity(spark, data_dir, membership.ITERATIONS)
    members = membership.assign_communities(diffused, threshold)
    store = scratch.new_store(spark, location, members=members)
    return membership.community_overlaps(store.read("members"))


def _diffused_affinity(
    spark: SparkSession, data_dir: str, iterations: int
) -> DataFrame:
    initial = load(spark, data_dir, "developer").select(
        "id", col("affinity").alias("membership")
    )
    return membership.diffuse_membership(follows(spark, data_dir), initial, iterations)
