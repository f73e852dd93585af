"""Queries for social graph ingestion, message passing and graph statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from nestweave.jobs.social import merge_edge_files, validate_edges
from nestweave.operators import components, graph, triangles
from nestweave.operators.reach import approx_reach
from nestweave.plans.inputs import edge_delivery, edge_lines, follows, simple_follows
from nestweave.sources import edge_files, scratch
from nestweave.sources.tables import load

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def read_edges_with_header(
    spark: SparkSession, data_dir: str, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Parse the data lines of edge files, locating the id columns from each file's header."""
    parsed = edge_files.parse_with_headers(
        edge_lines(spark, data_dir, has_header=True), src, dst
    )
    return parsed.select("file_name", "line_no", "valid", "src", "dst")


def read_edges_headerless(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the headerless files into edges of weight 1, quarantining invalid lines."""
    delivery = edge_delivery(spark, data_dir, has_header=False)
    parsed = edge_files.read_edges_headerless(spark, delivery)
    return validate_edges(parsed, delivery, scratch.new_store(spark), strict)


def merge_social_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edge files with and without headers into the stored main crawl and flag new edges."""
    before = scratch.new_store(
        spark, edges=graph.canonicalize_edges(follows(spark, data_dir))
    )
    after = merge_edge_files(
        before,
        with_headers=edge_delivery(spark, data_dir, has_header=True),
        headerless=edge_delivery(spark, data_dir, has_header=False),
    )
    existing = before.read("edges").withColumn("is_new", lit(False))
    return existing.unionByName(
        after.added_since(before, "edges").withColumn("is_new", lit(True))
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each vertex."""
    return graph.degrees(follows(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to both endpoints' handles and labels, excluding unknown developers."""
    developers = load(spark, data_dir, "developer").select("id", "handle", "is_ml")
    return graph.triplets(developers, follows(spark, data_dir))


def aggregate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's labelled neighbours and the share that work on machine learning."""
    return graph.aggregate_neighbors(
        load(spark, data_dir, "developer").select("id", "is_ml"),
        follows(spark, data_dir),
        to_src=col("dst_is_ml"),
        to_dst=col("src_is_ml"),
        aggregates=[
            count("*").alias("messages"),
            count_if("message").alias("ml_messages"),
        ],
    ).withColumn("ml_share", col("ml_messages") / col("messages"))


def update_vertices_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null labels by strict majority vote of the labelled neighbours."""
    developers = load(spark, data_dir, "developer").select("id", "is_ml")
    margin = 2 * col("ml_messages") - col("messages")
    majority = when(margin != 0, margin > 0)
    return graph.join_vertices(
        developers.withColumn("filled", lit(False)),
        aggregate_neighbors(spark, data_dir),
        {
            "is_ml": coalesce("is_ml", majority),
            "filled": isnull("is_ml") & (margin != 0),
        },
    )


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the subgraph induced by machine learning developers."""
    ml_developers = load(spark, data_dir, "developer").where("is_ml").select("id")
    return graph.induced_subgraph(follows(spark, data_dir), ml_developers)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with the minimum vertex id and the size of its connected component."""
    return components.connected_components(follows(spark, data_dir))


def social_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, density and exact transitivity of the graph."""
    return triangles.graph_profile(simple_follows(spark, data_dir))


def approx_transitivity(
    spark: SparkSession, data_dir: str, error: float = 0.002
) -> DataFrame:
    """Estimate the transitivity to within an absolute error, without counting every triangle."""
    return triangles.approx_transitivity(simple_follows(spark, data_dir), error)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles to check for skew before running graph jobs."""
    return triangles.approx_degree_quantiles(follows(spark, data_dir), QUANTILES)


def approx_reach_by_hops(
    spark: SparkSession, data_dir: str, hops: int = 5, error: float = 0.1
) -> DataFrame:
    """Estimate, within a relative error, how many vertices a label can reach in each iteration."""
    return approx_reach(follows(spark, data_dir), hops, error)
