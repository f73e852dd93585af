"""Queries that load the citation graph and represent it as adjacency lists and sparse matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from nestweave.jobs.citations import load_links
from nestweave.operators import graph, matrix
from nestweave.operators.nesting import CHUNK_COLUMN
from nestweave.plans.inputs import citations, merge_citation_lines
from nestweave.sources import scratch
from nestweave.sources.citations import parse_citations
from nestweave.sources.store import Store
from nestweave.sources.tables import load


def read_citation_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse and validate each citation line, returning its paper id and reference ids."""
    return parse_citations(load(spark, data_dir, "citation_lines"), strict).select(
        "line_id",
        "valid",
        "paper",
        array_size("reference").cast("long").alias("reference_count"),
        array_join(col("reference").cast("array<string>"), ",").alias("reference_ids"),
    )


def load_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load citation lines into a graph store; papers with no references get a null ``cited``."""
    store = merge_citation_lines(scratch.new_store(spark), data_dir)
    edges = store.read("edges").toDF("paper", "cited")
    citing_papers = edges.select("paper").distinct()
    sink_vertices = (
        store.read("vertices").toDF("paper").join(citing_papers, "paper", "left_anti")
    )
    return edges.unionByName(sink_vertices, allowMissingColumns=True)


def upsert_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert citation lines into the existing graph and report the changes per paper."""
    base_store = load_links(
        scratch.new_store(spark), load(spark, data_dir, "citation_links")
    )
    updated_store = merge_citation_lines(base_store, data_dir)
    old_counts = _citation_counts(base_store).select(
        "id", col("cites").alias("old_cites")
    )
    return (
        _citation_counts(updated_store)
        .join(old_counts, "id", "left")
        .select(
            "id",
            isnull("old_cites").alias("is_new"),
            "cites",
            "cited_by",
            (col("cites") - coalesce("old_cites", lit(0))).alias("new_cites"),
        )
    )


def citation_adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citing paper's references as comma-separated ids in ascending order."""
    chunks = graph.adjacency_list(citations(spark, data_dir))
    chunk_csv = array_join(col("neighbors").cast("array<string>"), ",").alias("text")
    # Each chunk is sorted and serialized separately, so only strings are collected per node.
    csv_parts = sort_array(collect_list(struct(CHUNK_COLUMN, chunk_csv))).text
    return chunks.groupBy("node").agg(
        F.sum(size("neighbors")).alias("out_degree"),
        array_join(csv_parts, ",").alias("neighbors"),
    )


def citation_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct papers that cite each paper."""
    return graph.in_degrees(citations(spark, data_dir)).withColumnRenamed(
        "dst", "paper"
    )


def citation_adjacency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the citations as adjacency matrix entries with contiguous paper indices."""
    entries, _ = graph.adjacency_matrix(citations(spark, data_dir))
    return entries


def citation_paper_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's index in the adjacency matrix."""
    return graph.vertex_index(citations(spark, data_dir))


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge weights normalized so that each paper's incoming weights sum to 1."""
    return graph.transition_weights(citations(spark, data_dir))


def cocitation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-citations per pair of papers as ``A.T @ A``, where ``A`` is the adjacency matrix."""
    adjacency = citations(spark, data_dir).toDF("i", "j").withColumn("value", lit(1))
    counts = matrix.matrix_multiply(matrix.matrix_transpose(adjacency), adjacency)
    return counts.withColumnRenamed("value", "citers")


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the weight matrix to get the weights of two-hop citation paths."""
    weights = scratch.materialize(_weight_matrix(spark, data_dir), "weights")
    return matrix.matrix_multiply(weights, weights)


def sparse_matrix_add_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum and difference of the weight matrix and its transpose."""
    weights = scratch.materialize(_weight_matrix(spark, data_dir), "weights")
    return matrix.align_matrices(weights, matrix.matrix_transpose(weights)).select(
        "i",
        "j",
        (col("left") + col("right")).alias("total"),
        (col("left") - col("right")).alias("difference"),
    )


def sparse_matrix_scale_diagonal(
    spark: SparkSession, data_dir: str, factor: float = 0.9
) -> DataFrame:
    """Scale the weight matrix by ``factor``, then set its diagonal to 1."""
    scaled = matrix.matrix_scale(_weight_matrix(spark, data_dir), factor)
    papers = graph.vertices_from_edges(citations(spark, data_dir))
    return matrix.matrix_unit_diagonal(scaled, papers)


def _weight_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return transition_weights(spark, data_dir).toDF("i", "j", "value")


def _citation_counts(store: Store) -> DataFrame:
    """Return each stored vertex's out-degree and in-degree as ``(id, cites, cited_by)``."""
    endpoints = store.read("edges").select(
        graph.explode_endpoints(
            id=graph.ENDPOINT_COLUMNS, citing=(lit(True), lit(False))
        )
    )
    return (
        endpoints.unionByName(store.read("vertices"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            count_if("citing").alias("cites"),
            count_if(~col("citing")).alias("cited_by"),
        )
    )
