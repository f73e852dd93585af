"""Queries that replay a table as a stream and return the stored result.

The table arrives in several batches, out of event-time order. The job is stopped after each batch
and restarted from its checkpoint to simulate scheduled runs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nestweave.jobs.academic import INSTRUCTOR_CHANGES, current_instructors
from nestweave.plans.inputs import edge_lines
from nestweave.sources import replay, scratch
from nestweave.sources.store import Store
from nestweave.sources.tables import load
from nestweave.streaming import academic, citations, social
from nestweave.streaming.sink import read_parquet_stream

DELIVERIES = 3


def stream_citation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert citations as lines arrive, tracking the earliest fetch time of each citation."""
    lines = load(spark, data_dir, "citation_lines")
    return citations.FIRST_SEEN_CITATIONS.read(
        _replay(lines, citations.upsert_citations)
    )


def stream_citation_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, invalid lines and cited ids of the citation feed by day."""
    lines = load(spark, data_dir, "citation_lines")
    return citations.FEED_HEALTH.read(_replay(lines, citations.monitor_feed))


def stream_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known course's enrollments per semester as registrations arrive."""
    job = partial(academic.count_enrollments, course=load(spark, data_dir, "course"))
    return academic.ENROLLMENT_COUNTS.read(
        _replay(load(spark, data_dir, "enrollment"), job)
    )


def stream_instructor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streaming updates to the stored instructors, handling late and duplicate events."""
    store = scratch.new_store(spark, instructors=load(spark, data_dir, "instructor"))
    updates = load(spark, data_dir, "instructor_updates")
    store = _replay(updates, academic.apply_instructor_updates, store)
    changes = INSTRUCTOR_CHANGES.read(store).select("id", "last_updated_at")
    return current_instructors(store).join(changes, "id", "left")


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update vertex degrees as the lines of headerless edge files arrive."""
    lines = edge_lines(spark, data_dir, has_header=False)
    return social.DEGREES.read(_replay(lines, social.track_degrees))


def stream_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update connected components, merging them as edges arrive."""
    edges = load(spark, data_dir, "social_edges")
    return social.summarize_components(_replay(edges, social.track_components))


def _replay(
    df: DataFrame,
    job: Callable[[DataFrame, str], StreamingQuery],
    store: Store | None = None,
) -> Store:
    spark = df.sparkSession
    location = (store or scratch.new_store(spark)).location
    for input_dir in replay.deliver_batches(df, DELIVERIES):
        job(
            read_parquet_stream(spark, input_dir, df.schema), location
        ).awaitTermination()
    return Store.open(spark, location)
