"""Graph operators for ``vertices(id, ...)`` and ``edges(src, dst, ...)`` DataFrames.

Edge endpoints must be non-null; the first three functions clean raw edges. Ids may be of any
orderable type. Duplicate edges and self-loops are included unless documented otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from nestweave.operators.documents import distinct_keys
from nestweave.operators.nesting import CHUNK_COLUMN, get_max_entries
from nestweave.operators.ranking import number_rows, sort_positions
from nestweave.operators.skew import lookup_join

ENDPOINT_COLUMNS = ("src", "dst")


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for edges where both endpoints are non-null."""
    return edges.select(*ENDPOINT_COLUMNS).where(
        col("src").isNotNull() & col("dst").isNotNull()
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, using the smaller id as ``src``. Self-loops are kept."""
    ordered_endpoints = [
        least(*ENDPOINT_COLUMNS).alias("src"),
        greatest(*ENDPOINT_COLUMNS).alias("dst"),
    ]
    return drop_incomplete_edges(edges).select(ordered_endpoints).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, using the smaller id as ``src``."""
    return canonicalize_edges(edges.where(col("src") != col("dst")))


def explode_endpoints(**columns: tuple[Column | str, Column | str]) -> Column:
    """Build a generator that explodes a row into two, one per value in each named pair."""

    def to_column(column: Column | str) -> Column:
        return col(column) if isinstance(column, str) else column

    rows = [
        [to_column(pair[i]).alias(name) for name, pair in columns.items()]
        for i in (0, 1)
    ]
    return inline(array(*map(struct, rows)))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``(id, neighbor)``."""
    return edges.select(explode_endpoints(id=("src", "dst"), neighbor=("dst", "src")))


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null endpoints as ``id``."""
    return (
        edges.select(explode_endpoints(id=ENDPOINT_COLUMNS))
        .where(col("id").isNotNull())
        .distinct()
    )


def citation_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build distinct vertices and edges from ``(paper, reference)`` rows; ``src`` cites ``dst``."""
    vertices = records.select(
        explode(array_append("reference", col("paper"))).alias("id")
    )
    edges = records.select(col("paper").alias("src"), explode("reference").alias("dst"))
    return vertices.distinct(), edges.distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree)``, counting both incoming and outgoing edges."""
    return (
        edges.select(explode_endpoints(id=ENDPOINT_COLUMNS))
        .groupBy("id")
        .agg(count("*").alias("degree"))
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(dst, in_degree)`` for each vertex with an incoming edge."""
    return edges.groupBy("dst").agg(count("*").alias("in_degree"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` with uniform incoming weights that sum to 1 per vertex."""
    edges_with_degree = lookup_join(edges, in_degrees(edges), "dst")
    return edges_with_degree.select(
        *ENDPOINT_COLUMNS, (1.0 / col("in_degree")).alias("weight")
    )


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Return ``(node, piece, neighbors)`` with out-neighbors ascending within and across chunks.

    Edges are range-partitioned, so a long adjacency list is sorted and held across multiple tasks.
    """
    sorted_edges = sort_positions(edges, ENDPOINT_COLUMNS, "position")
    chunk_id = floor(col("position") / get_max_entries(edges))
    return sorted_edges.groupBy(
        col("src").alias("node"), chunk_id.alias(CHUNK_COLUMN)
    ).agg(sort_array(collect_list("dst")).alias("neighbors"))


def vertex_index(edges: DataFrame) -> DataFrame:
    """Return ``(id, number)`` with consecutive zero-based indices in ascending id order."""
    return number_rows(vertices_from_edges(edges), ["id"], "number")


def adjacency_matrix(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with their matrix entries ``(i, j, value)``, and the vertex index used."""
    index = vertex_index(edges)
    entries = triplets(index, edges).withColumnsRenamed(
        {"src_number": "i", "dst_number": "j"}
    )
    return entries.withColumn("value", lit(1.0)), index


def triplets(vertices: DataFrame, edges: DataFrame, how: str = "inner") -> DataFrame:
    """Join vertex attributes onto the edges as ``src_<name>`` and ``dst_<name>``.

    An edge with an unmatched endpoint is dropped. With ``how="left"``, it is kept with null
    attributes for that endpoint.
    """
    joined, columns = edges, list(edges.columns)
    for endpoint in ENDPOINT_COLUMNS:
        rename_map = {
            name: f"{endpoint}_{name}" for name in vertices.columns if name != "id"
        }
        attributes = vertices.withColumnsRenamed({"id": endpoint, **rename_map})
        joined = lookup_join(joined, attributes, endpoint, how, like=edges)
        columns += rename_map.values()
    return joined.select(columns)


def aggregate_neighbors(
    vertices: DataFrame,
    edges: DataFrame,
    to_src: Column,
    to_dst: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Send a message to both endpoints of every edge and aggregate the messages per vertex.

    ``to_src`` and ``to_dst`` are expressions over the triplet; null messages are dropped.
    ``aggregates`` operate on the ``message`` column. Vertices with no messages are omitted.
    """
    messages = triplets(vertices, edges, "left").select(
        explode_endpoints(id=ENDPOINT_COLUMNS, message=(to_src, to_dst))
    )
    return messages.where(col("message").isNotNull()).groupBy("id").agg(*aggregates)


def join_vertices(
    vertices: DataFrame, messages: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Update vertex attributes from aggregated messages; vertices with none are unchanged.

    ``updates`` maps attribute names to expressions over the existing attributes and the messages.
    """
    joined = vertices.join(messages.withColumn("_received", lit(True)), "id", "left")
    updated_columns = {
        name: when(col("_received"), expr).otherwise(col(name))
        for name, expr in updates.items()
    }
    return joined.withColumns(updated_columns).select(vertices.columns)


def induced_subgraph(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are both in the first column of ``vertex_ids``."""
    ids = distinct_keys(vertex_ids, "id")
    filtered_edges = edges
    for endpoint in ENDPOINT_COLUMNS:
        filtered_edges = lookup_join(
            filtered_edges, ids.toDF(endpoint), endpoint, "left_semi", like=edges
        )
    return filtered_edges.select(edges.columns)
