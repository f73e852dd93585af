"""Command-line interface, run with ``python -m nestweave <command>`` or ``spark-submit``.

Each command is a function below. Its parameters become the command's arguments: those without a
default are positional, and the others are options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from nestweave.jobs import academic as academic_jobs
from nestweave.jobs import citations as citation_jobs
from nestweave.jobs import social as social_jobs
from nestweave.jobs.academic import STORE_FORMAT
from nestweave.operators import academic, membership, simrank
from nestweave.plans.catalog import all_queries
from nestweave.schemas import TABLES
from nestweave.session import build_session
from nestweave.sources import files
from nestweave.sources.store import Store
from nestweave.sources.tables import Partitioning, TableSource
from nestweave.streaming import academic as academic_streams
from nestweave.streaming import citations as citation_streams
from nestweave.streaming import social as social_streams
from nestweave.streaming.sink import read_parquet_stream

# Maps each streaming job to its entry point and the table that defines its input schema.
_STREAMS = {
    "citations": (citation_streams.upsert_citations, "citation_lines"),
    "feed-health": (citation_streams.monitor_feed, "citation_lines"),
    "degrees": (social_streams.track_degrees, "edge_lines"),
    "components": (social_streams.track_components, "social_edges"),
    "enrollments": (academic_streams.count_enrollments, "enrollment"),
    "instructor-updates": (
        academic_streams.apply_instructor_updates,
        "instructor_updates",
    ),
}
# Readers that return the current state of tables stored as incremental changes.
_STATE_READERS = {
    "instructors": academic_jobs.current_instructors,
    "components": social_streams.stored_components,
    "degrees": social_streams.DEGREES.read,
    "first_sightings": citation_streams.FIRST_SEEN_CITATIONS.read,
}


def migrate(
    spark: SparkSession,
    source: str,
    target: str,
    format: str = "parquet",
    options: Sequence[str] = (),
    splits: Sequence[str] = (),
    stored_as: str = STORE_FORMAT,
) -> DataFrame:
    """Migrate the five academic tables from a directory or JDBC URL into four collections.

    Reader options are NAME=VALUE. JDBC reads are partitioned by their first integer column, or by
    TABLE:COLUMN:LOWER:UPPER:PARTITIONS if given. Collections are written to an updatable store by
    default; use --stored-as to write plain files such as json or parquet.
    """
    table_source = _build_table_source(source, format, options, splits)
    if stored_as == STORE_FORMAT:
        academic_jobs.migrate(spark, table_source, target)
    else:
        academic_jobs.migrate_to_files(spark, table_source, target, stored_as)
    return academic_jobs.build_migration_report(spark, target, stored_as)


def reconcile(
    spark: SparkSession,
    source: str,
    collections: str,
    format: str = "parquet",
    options: Sequence[str] = (),
    splits: Sequence[str] = (),
    stored_as: str = STORE_FORMAT,
) -> DataFrame:
    """List the migrated documents that are missing, extra or different from their source tables.

    Accepts the same source and collection options as migrate.
    """
    table_source = _build_table_source(source, format, options, splits)
    return academic_jobs.reconcile(spark, table_source, collections, stored_as)


def audit(
    spark: SparkSession,
    source: str,
    target: str,
    format: str = "parquet",
    options: Sequence[str] = (),
    splits: Sequence[str] = (),
) -> DataFrame:
    """Count and store foreign key violations in the academic tables.

    Accepts the same source options as migrate.
    """
    return academic_jobs.audit_foreign_keys(
        spark, _build_table_source(source, format, options, splits), target
    )


def roster(
    spark: SparkSession, collections: str, code: str, stored_as: str = STORE_FORMAT
) -> DataFrame:
    """List the students enrolled in a course."""
    return academic_jobs.read_course_roster(spark, collections, code, stored_as)


def class_size(
    spark: SparkSession,
    collections: str,
    instructor: int | None = None,
    stored_as: str = STORE_FORMAT,
) -> DataFrame:
    """Compute the average class size for one instructor or for all instructors."""
    collection_dfs = _read_collections(
        spark, collections, stored_as, "instructors", "courses"
    )
    return academic.average_class_size(*collection_dfs, instructor)


def department_courses(
    spark: SparkSession, collections: str, dept_id: int, stored_as: str = STORE_FORMAT
) -> DataFrame:
    """List the courses of a department."""
    return academic.department_courses(
        *_read_collections(spark, collections, stored_as, "courses"), dept_id
    )


def students_per_department(
    spark: SparkSession, collections: str, stored_as: str = STORE_FORMAT
) -> DataFrame:
    """Count the students in each department."""
    return academic.students_per_department(
        *_read_collections(spark, collections, stored_as, "students")
    )


def taught_all_core(
    spark: SparkSession,
    collections: str,
    department: str = "CSE",
    stored_as: str = STORE_FORMAT,
) -> DataFrame:
    """Find the instructors who have taught every core course of a department."""
    collection_dfs = _read_collections(
        spark, collections, stored_as, "instructors", "courses", "departments"
    )
    return academic.taught_all_core(*collection_dfs, department)


def top_courses(
    spark: SparkSession,
    collections: str,
    count: int = 10,
    stored_as: str = STORE_FORMAT,
) -> DataFrame:
    """List the courses with the most enrollments."""
    return academic.top_courses(
        *_read_collections(spark, collections, stored_as, "courses"), count
    )


def load_citations(
    spark: SparkSession, path: str, graph: str, strict: bool = False
) -> DataFrame:
    """Merge JSON Lines citation files into a stored graph."""
    return citation_jobs.load_citations(spark, path, graph, strict).sizes()


def similar_papers(
    spark: SparkSession,
    path: str,
    paper: int,
    count: int = 5,
    graph: str | None = None,
    error: float | None = None,
    decay: float = simrank.DECAY,
    tolerance: float = simrank.TOLERANCE,
    max_iterations: int = simrank.MAX_ITERATIONS,
) -> DataFrame:
    """Load JSON Lines citation files and rank the papers most similar to a given paper.

    Iterates until every score changes by less than the tolerance. With --error, scores are
    approximated to within that error bound instead.
    """
    return citation_jobs.similar_papers(
        spark, path, paper, count, graph, error, decay, tolerance, max_iterations
    )


def refresh_scores(spark: SparkSession, graph: str, error: float = 0.002) -> DataFrame:
    """Compute or refresh the similarity scores of a stored citation graph."""
    return citation_jobs.refresh_scores(Store.open(spark, graph), error).sizes()


def majority_communities(
    spark: SparkSession, path: str, output: str, iterations: int = 5
) -> DataFrame:
    """Run majority-vote label propagation on CSV edge files with headers and write the labels."""
    return social_jobs.detect_by_majority(spark, path, output, iterations)


def min_label_communities(
    spark: SparkSession, path: str, output: str, hops: int = 5, strict: bool = False
) -> DataFrame:
    """Detect communities in headerless CSV edge files using min-label propagation."""
    return social_jobs.detect_by_min_label(spark, path, output, hops, strict)


def diffuse_memberships(
    spark: SparkSession,
    path: str,
    output: str,
    communities: int = membership.COMMUNITIES,
    iterations: int = membership.ITERATIONS,
    seed: int = membership.SEED,
) -> DataFrame:
    """Run soft membership diffusion on CSV edge files with headers and store the result."""
    return social_jobs.diffuse_from_files(
        spark, path, output, communities, iterations, seed
    )


def merge_crawls(
    spark: SparkSession,
    graph: str,
    with_headers: str | None = None,
    headerless: str | None = None,
) -> DataFrame:
    """Merge CSV edge files into a stored social graph, deduplicating edges."""
    return social_jobs.merge_edge_files(
        Store.open(spark, graph), with_headers, headerless
    ).sizes()


def follow(
    spark: SparkSession, job: str, inbox: str, location: str, every: str | None = None
) -> DataFrame:
    """Stream Parquet files from an input directory into a store, once or on a trigger interval.

    The job is citations, feed-health, degrees, components, enrollments or instructor-updates. The
    last two require a location that contains the migrated collections.
    """
    start_stream, schema_name = _STREAMS[job]
    static_dfs = (
        _read_collections(spark, location, STORE_FORMAT, "courses")
        if job == "enrollments"
        else []
    )
    start_stream(
        read_parquet_stream(spark, inbox, TABLES[schema_name]),
        location,
        *static_dfs,
        every,
    ).awaitTermination()
    return Store.open(spark, location).sizes()


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from a store, such as the quarantine table."""
    store = Store.open(spark, location)
    return (
        _STATE_READERS[name](store)
        if name in _STATE_READERS and name in store
        else store.read(name)
    )


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of Parquet tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query {name!r}; choose from {', '.join(sorted(queries))}")
    return queries[name](spark, data_dir)


COMMANDS = (
    migrate,
    reconcile,
    audit,
    roster,
    class_size,
    department_courses,
    students_per_department,
    taught_all_core,
    top_courses,
    load_citations,
    similar_papers,
    refresh_scores,
    majority_communities,
    min_label_communities,
    diffuse_memberships,
    merge_crawls,
    follow,
    table,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    args = vars(_build_parser().parse_args(argv))
    command, save_path, num_rows = (
        args.pop(name) for name in ("command", "save", "show")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("nestweave").setLevel(logging.INFO)
    spark = build_session()
    result = command(spark, **args)
    if save_path:
        files.write_atomically(spark, save_path, result.write.parquet)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nestweave")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__.splitlines()[0]
        _add_command_arguments(subparsers.add_parser(name, help=summary), command)
    return parser


def _add_command_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        option = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif parameter.default == ():
            parser.add_argument(option, type=arg_type, nargs="+", default=())
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help="(%(default)s)"
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print (20)"
    )


def _build_table_source(
    location: str, format: str, options: Sequence[str], splits: Sequence[str]
) -> TableSource:
    partitioning = {
        name: Partitioning(column, *map(int, numeric_args))
        for name, column, *numeric_args in (spec.split(":") for spec in splits)
    }
    return TableSource(
        location, format, dict(pair.split("=", 1) for pair in options), partitioning
    )


def _read_collections(
    spark: SparkSession, location: str, format: str, *names: str
) -> list[DataFrame]:
    return [
        academic_jobs.open_collection(spark, location, name, format) for name in names
    ]
