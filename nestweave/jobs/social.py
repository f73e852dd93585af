"""Jobs that detect communities and build a stored social graph from CSV edge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestweave.frames import union_all
from nestweave.operators import membership
from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    canonicalize_edges,
    vertices_from_edges,
)
from nestweave.operators.modularity import (
    community_sizes,
    intra_community_edges,
    modularity,
)
from nestweave.operators.propagation import (
    ITERATIONS,
    label_propagation,
    min_label_propagation,
)
from nestweave.sources import files
from nestweave.sources.edge_files import (
    read_edges_csv,
    read_edges_headerless,
    valid_edges,
)
from nestweave.sources.lines import Delivery, find_new_rejects, require_valid
from nestweave.sources.store import Store

LABELS_SCHEMA = "id BIGINT, label BIGINT"


def validate_edges(
    parsed: DataFrame, source: str | Delivery, store: Store, strict: bool = False
) -> DataFrame:
    """Return the valid edges. Invalid lines are quarantined, or fail the job if ``strict`` is set."""
    if strict:
        require_valid(parsed)
    else:
        store.commit(append={"quarantine": find_new_rejects(parsed, source, store)})
    return valid_edges(parsed)


def write_communities(labels: DataFrame, path: str) -> None:
    """Write ``(id, label)`` to a new directory as CSV files with headers."""
    writer = labels.select("id", "label").write.option("header", True)
    files.write_atomically(labels.sparkSession, path, writer.csv)


def detect_by_majority(
    spark: SparkSession,
    source: str | Delivery,
    output: str,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run majority-vote label propagation on edge files with headers.

    Writes ``<output>/labels`` as CSV, failing if a completed result exists, and quarantines
    rejected lines in the store at ``output``. Returns the written labels with the graph-wide
    ``intra_community_edges`` count on every row.
    """
    labels_path = f"{output}/labels"
    files.refuse_existing(spark, labels_path)
    edges = validate_edges(
        read_edges_csv(spark, source), source, Store.open(spark, output)
    )
    labels = label_propagation(edges, iterations)
    intra_edge_count = lit(intra_community_edges(edges, labels)).cast("long")
    write_communities(labels, labels_path)
    saved_labels = spark.read.csv(labels_path, LABELS_SCHEMA, header=True)
    return saved_labels.withColumn("intra_community_edges", intra_edge_count)


def detect_by_min_label(
    spark: SparkSession,
    source: str | Delivery,
    output: str,
    hops: int = ITERATIONS,
    strict: bool = False,
) -> DataFrame:
    """Group the vertices of headerless edge files by the smallest id reachable within ``hops``.

    Returns each community's size with both graph-wide modularity scores. Rejected lines are
    quarantined in the store at ``output``, or fail the job if ``strict`` is set.
    """
    parsed = read_edges_headerless(spark, source)
    edges = validate_edges(parsed, source, Store.open(spark, output), strict)
    labels = min_label_propagation(edges, hops)
    scores = (
        modularity(edges, labels).select("modularity", "modularity_half_edges").first()
    )
    score_columns = {
        name: lit(score).cast("double") for name, score in scores.asDict().items()
    }
    return community_sizes(labels).withColumns(score_columns)


def diffuse_from_files(
    spark: SparkSession,
    source: str | Delivery,
    output: str,
    num_communities: int = membership.COMMUNITIES,
    iterations: int = membership.ITERATIONS,
    seed: int = membership.SEED,
) -> DataFrame:
    """Run membership diffusion with random initialization on edge files with headers.

    Writes ``memberships(id, community, membership)`` to the store at ``output`` and returns it,
    failing if a completed result exists. Rejected lines are quarantined in the same store.
    """
    Store.open(spark, output).refuse_existing("memberships")
    edges = validate_edges(
        read_edges_csv(spark, source), source, Store.open(spark, output)
    )
    initial = membership.init_membership(
        vertices_from_edges(edges), num_communities, seed
    )
    diffused = membership.diffuse_membership(
        edges, initial, iterations, num_communities
    )
    memberships = membership.per_community(diffused, "membership")
    return Store.open(spark, output).create(memberships=memberships).read("memberships")


def merge_edge_files(
    store: Store,
    with_headers: str | Delivery | None = None,
    headerless: str | Delivery | None = None,
) -> Store:
    """Append new edges from CSV files, with or without headers, to the ``edges`` table.

    Each edge is stored once with the smaller id first, so the merge is idempotent.
    """
    readers = [(read_edges_csv, with_headers), (read_edges_headerless, headerless)]
    parsed_sources = [
        (read(store.spark, source), source) for read, source in readers if source
    ]
    if not parsed_sources:
        raise ValueError("name the files of at least one crawl")
    edges = canonicalize_edges(union_all(parsed for parsed, _ in parsed_sources))
    rejected = union_all(
        find_new_rejects(parsed, source, store) for parsed, source in parsed_sources
    )
    new_edges = store.missing("edges", edges, *ENDPOINT_COLUMNS)
    return store.commit(append={"edges": new_edges, "quarantine": rejected})
