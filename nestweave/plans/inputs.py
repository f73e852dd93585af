"""Shared query inputs: collections and graphs derived from the source tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestweave.jobs.citations import load_citations
from nestweave.operators import records
from nestweave.operators.documents import find_by_key
from nestweave.operators.graph import drop_incomplete_edges, simple_edges
from nestweave.sources import replay, scratch
from nestweave.sources.store import Store
from nestweave.sources.tables import load


def course_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated courses without nested arrays, for reports that do not need them."""
    return records.distinct_courses(load(spark, data_dir, "course"))


def course_documents(
    spark: SparkSession, data_dir: str, codes: Any = None
) -> DataFrame:
    """Build course documents with embedded enrollments.

    ``codes`` is a single course code, a DataFrame of codes, or ``None`` for all courses.
    """
    enrollments = _filter_by_key(
        load(spark, data_dir, "enrollment"), "course_id", codes
    )
    courses = _filter_by_key(course_fields(spark, data_dir), "code", codes)
    return records.nest_enrollments(courses, enrollments)


def instructor_documents(
    spark: SparkSession, data_dir: str, ids: Any = None
) -> DataFrame:
    """Build instructor documents with embedded offerings.

    ``ids`` is a single instructor id, a DataFrame of ids, or ``None`` for all instructors.
    """
    offerings = _filter_by_key(load(spark, data_dir, "course"), "instructor_id", ids)
    return records.nest_offerings(
        _filter_by_key(load(spark, data_dir, "instructor"), "id", ids), offerings
    )


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct citation edges, including self-citations; ``src`` cites ``dst``."""
    return drop_incomplete_edges(load(spark, data_dir, "citation_links")).distinct()


def citation_delivery(spark: SparkSession, data_dir: str) -> replay.Replay:
    """Replay the archived citation lines as files, using ``line_id`` as the line number."""
    lines = load(spark, data_dir, "citation_lines").withColumnRenamed(
        "line_id", "line_no"
    )
    replay_lines = lines.withColumn("file_name", lit(None).cast("string"))
    return replay.as_line_files(replay_lines, "citation_lines")


def merge_citation_lines(store: Store, data_dir: str) -> Store:
    """Merge the replayed citation files into a graph store and return the updated store."""
    return load_citations(
        store.spark, citation_delivery(store.spark, data_dir), store.location
    )


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected social edges, including duplicates and self-loops."""
    return drop_incomplete_edges(load(spark, data_dir, "social_edges"))


def simple_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct social edges without self-loops, materialized for repeated scans."""
    return scratch.materialize(
        simple_edges(load(spark, data_dir, "social_edges")), "edges"
    )


def edge_lines(spark: SparkSession, data_dir: str, has_header: bool) -> DataFrame:
    """Return the archived edge file lines, filtered by ``has_header``."""
    lines = load(spark, data_dir, "edge_lines")
    return lines.where(lines.has_header == has_header)


def edge_delivery(
    spark: SparkSession, data_dir: str, has_header: bool
) -> replay.Replay:
    """Replay the archived edge lines that match ``has_header`` as files."""
    write_files = replay.as_headed_files if has_header else replay.as_line_files
    return write_files(edge_lines(spark, data_dir, has_header), "edge_lines")


def _filter_by_key(df: DataFrame, key: str, values: Any) -> DataFrame:
    """Filter ``df`` by ``key``, or return it unchanged if ``values`` is ``None``.

    Apply this before nesting, because Spark cannot push predicates down past the salting step.
    """
    return df if values is None else find_by_key(df, key, values)
