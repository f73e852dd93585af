"""Streaming jobs that maintain the social graph's degrees and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from nestweave.frames import prefilter_by_keys
from nestweave.operators.components import connected_components, relabel_edges
from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    drop_incomplete_edges,
    explode_endpoints,
    simple_edges,
)
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch
from nestweave.sources.edge_files import parse_headerless
from nestweave.sources.lines import clear_valid_line_text
from nestweave.sources.running import MAX_PARTS, BatchChanges, IncrementalAggregate
from nestweave.sources.store import Store
from nestweave.streaming.sink import write_stream_to_store

DEGREES = IncrementalAggregate(
    "degrees",
    "id BIGINT, degree BIGINT, last_fetched_at TIMESTAMP",
    {"degree": F.sum, "last_fetched_at": F.max},
    max_parts=MAX_PARTS,
)

# One row per vertex per batch it appears in; "edges" counts the batch's edges with that src.
_COMPONENTS_SCHEMA = "id BIGINT, component BIGINT, edges BIGINT"
# Maps each label merged since the components table was last compacted to its current label.
_MERGES_SCHEMA = "retired BIGINT, component BIGINT"


def track_degrees(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DEGREES`` from headerless CSV lines; rejected lines go to ``feed_quarantine``."""

    def compute_changes(store: Store, batch: DataFrame) -> BatchChanges:
        endpoints = batch.where("valid").select(
            explode_endpoints(id=ENDPOINT_COLUMNS),
            lit(1).alias("degree"),
            col("fetched_at").alias("last_fetched_at"),
        )
        rejected = batch.where(~col("valid")).select(lines.columns)
        return DEGREES.add(store, endpoints, feed_quarantine=rejected)

    parsed = clear_valid_line_text(parse_headerless(lines))
    return write_stream_to_store(parsed, location, "degrees", compute_changes, every)


def track_components(
    edges: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain components labeled by minimum vertex ID; read them with :func:`stored_components`.

    Earlier edges are never reprocessed: each batch runs on a contracted graph whose vertices are
    the existing components. Only the batch's vertices and the merged labels are written.
    """
    return write_stream_to_store(
        drop_incomplete_edges(edges),
        location,
        "components",
        _compute_component_changes,
        every,
    )


def stored_components(store: Store) -> DataFrame:
    """Return ``(id, component, edges)`` for each vertex processed by :func:`track_components`."""
    # Labels only decrease, and all of a vertex's past labels resolve to its current one.
    by_vertex = store.read("components", _COMPONENTS_SCHEMA).groupBy("id")
    latest = by_vertex.agg(
        F.min("component").alias("component"), F.sum("edges").alias("edges")
    )
    return _relabel_components(latest, store.read("component_merges", _MERGES_SCHEMA))


def summarize_components(store: Store) -> DataFrame:
    """Return the size of each stored component as ``(component, vertices, edges)``."""
    by_component = stored_components(store).groupBy("component")
    return by_component.agg(count("*").alias("vertices"), F.sum("edges").alias("edges"))


def _compute_component_changes(store: Store, batch: DataFrame) -> BatchChanges:
    """Compute the component updates for a batch of edges.

    Outside compaction, a small batch scans the stored vertices without shuffling or rewriting them.
    """
    endpoints = batch.select(
        explode_endpoints(id=ENDPOINT_COLUMNS, edges=(lit(1), lit(0)))
    )
    edge_counts = endpoints.groupBy("id").agg(F.sum("edges").alias("edges"))
    previous_merges = store.read("component_merges", _MERGES_SCHEMA)
    stored_vertices = prefilter_by_keys(
        store.read("components", _COMPONENTS_SCHEMA), edge_counts.select("id")
    )
    labels = stored_vertices.groupBy("id").agg(F.min("component").alias("component"))
    batch_vertices = edge_counts.join(labels, "id", "left").select(
        "id",
        coalesce("component", "id").alias("component"),
        "edges",
        isnotnull("component").alias("is_stored"),
    )
    relabeled = scratch.materialize(
        _relabel_components(batch_vertices, previous_merges), "touched"
    )
    contracted_edges = simple_edges(
        relabel_edges(batch, relabeled.select("id", col("component").alias("group")))
    )
    components = connected_components(scratch.materialize(contracted_edges, "bridges"))
    changed_labels = components.where(col("id") != col("component")).select(
        "id", "component"
    )
    merges = scratch.materialize(changed_labels.toDF("retired", "component"), "merges")

    new_rows = _relabel_components(relabeled.drop("is_stored"), merges)
    labels_in_use = (
        relabeled.where("is_stored")
        .select(col("component").alias("retired"))
        .distinct()
    )
    pending_merges = _relabel_components(previous_merges, merges).union(
        merges.join(labels_in_use, "retired", "left_semi")
    )
    if len(store.folders("components")) < MAX_PARTS:
        return BatchChanges(
            {"component_merges": pending_merges}, {"components": new_rows}
        )
    existing_rows = _relabel_components(
        store.read("components"), scratch.materialize(pending_merges, "merges")
    )
    compacted = (
        existing_rows.union(new_rows)
        .groupBy("id", "component")
        .agg(F.sum("edges").alias("edges"))
    )
    return BatchChanges(
        {"components": compacted, "component_merges": pending_merges.limit(0)}
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each retired ``component`` label with the label it was merged into."""
    joined = lookup_join(df, merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        df.columns
    )
