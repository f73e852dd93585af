"""Jobs that migrate academic records into document collections and update them incrementally."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nestweave.frames import prefilter_by_keys, run_concurrently, union_all
from nestweave.operators import academic, nesting, records
from nestweave.operators.documents import versioned_value, update_documents
from nestweave.operators.reconciliation import diff_documents
from nestweave.operators.records import AcademicTables
from nestweave.schemas import COLLECTIONS
from nestweave.sources import files, scratch
from nestweave.sources.collections import read_collection, write_collection
from nestweave.sources.running import MAX_PARTS, BatchChanges, IncrementalAggregate
from nestweave.sources.store import Store
from nestweave.sources.tables import TableSource, read_table

# Format name for updatable collections in a store. Any other value is a plain file format.
STORE_FORMAT = "store"

_COLLECTION_KEYS = {
    "departments": "id",
    "students": "roll_no",
    "instructors": "id",
    "courses": "code",
}
_ARRAY_COLUMNS = {"instructors": "courses", "courses": "enrollments"}
_UPDATED_FIELDS = ("name", "dept_id")
_UPDATE_ORDER = ("updated_at", "update_id")
_UPDATE_ORDER_SCHEMA = "updated_at TIMESTAMP, update_id BIGINT"

# The latest value and update timestamp of each field, per updated instructor.
INSTRUCTOR_CHANGES = IncrementalAggregate(
    "instructor_changes",
    f"id BIGINT, name STRUCT<{_UPDATE_ORDER_SCHEMA}, value STRING>, dept_id STRUCT<{_UPDATE_ORDER_SCHEMA}, value BIGINT>, "
    "last_updated_at TIMESTAMP",
    dict.fromkeys([*_UPDATED_FIELDS, "last_updated_at"], F.max),
    MAX_PARTS,
)


def read_academic_tables(spark: SparkSession, source: TableSource) -> AcademicTables:
    """Read the five relational tables, mapping columns to the declared schemas by position."""
    return AcademicTables(
        *(read_table(spark, source, name) for name in AcademicTables._fields)
    )


def migrate(spark: SparkSession, source: TableSource, location: str) -> Store:
    """Migrate the five tables into four collections and commit them to a store atomically.

    Fails if ``location`` contains a completed migration. An interrupted run can be retried.
    """
    return Store.open(spark, location).create(
        **records.build_collections(read_academic_tables(spark, source))
    )


def migrate_to_files(
    spark: SparkSession, source: TableSource, location: str, format: str = "json"
) -> None:
    """Write the four collections to ``<location>/<collection>`` as plain files for other tools.

    The ``location`` directory is created atomically. Each document is one row without internal
    metadata, except that a course with a very large array spans several rows that repeat its fields.
    """
    files.refuse_existing(spark, location)
    collections = records.build_collections(read_academic_tables(spark, source))
    collections["instructors"] = nesting.reassemble_documents(
        collections["instructors"], "courses"
    )

    def write_all(output_dir: str) -> None:
        def write(name: str) -> None:
            write_collection(
                collections[name].drop(nesting.CHUNK_COLUMN),
                f"{output_dir}/{name}",
                format,
            )

        run_concurrently(spark, write, list(collections))

    files.write_atomically(spark, location, write_all)


def open_collection(
    spark: SparkSession, location: str, name: str, format: str = STORE_FORMAT
) -> DataFrame:
    """Read a collection from a store with all updates applied, or from files written by any tool."""
    if format != STORE_FORMAT:
        path = f"{location}/{name}"
        return read_collection(spark, path, format, COLLECTIONS[name], mode="FAILFAST")
    store = Store.open(spark, location)
    return current_instructors(store) if name == "instructors" else store.read(name)


def build_migration_report(
    spark: SparkSession, location: str, format: str = STORE_FORMAT
) -> DataFrame:
    """Report the document count, nested entry count and maximum array length per collection."""

    def summarize_collection(name: str) -> DataFrame:
        documents = open_collection(spark, location, name, format)
        if name in _ARRAY_COLUMNS:
            lengths = nesting.list_lengths(
                documents, _COLLECTION_KEYS[name], _ARRAY_COLUMNS[name], "length"
            )
        else:
            lengths = documents.select(lit(0).alias("length"))
        return lengths.select(
            lit(name).alias("collection"),
            count("*").alias("documents"),
            F.sum("length").alias("entries"),
            F.max("length").alias("longest_list"),
        )

    return union_all(map(summarize_collection, COLLECTIONS)).fillna(0)


def reconcile(
    spark: SparkSession, source: TableSource, location: str, format: str = STORE_FORMAT
) -> DataFrame:
    """Return the migrated documents that are missing, extra or different from the source tables.

    Neither side is modified. The source is compared as flat rows, without nesting it again.
    """
    tables = read_academic_tables(spark, source)
    expected = {
        "departments": (tables.department, None),
        "students": (tables.student, None),
        "instructors": (tables.instructor, records.offering_entries(tables.course)),
        "courses": (
            records.distinct_courses(tables.course),
            records.enrollment_entries(tables.enrollment),
        ),
    }

    def diff_collection(name: str) -> DataFrame:
        actual = open_collection(spark, location, name, format)
        differences = diff_documents(
            actual, _COLLECTION_KEYS[name], *expected[name], _ARRAY_COLUMNS.get(name)
        )
        return differences.select(lit(name).alias("collection"), "*")

    return union_all(map(diff_collection, COLLECTIONS))


def audit_foreign_keys(
    spark: SparkSession, source: TableSource, location: str
) -> DataFrame:
    """Write foreign key violations to ``broken_links`` for repair and count them per foreign key."""
    tables = read_academic_tables(spark, source)
    store = Store.open(spark, location).commit(
        {"broken_links": records.broken_links(tables)}
    )
    return records.build_foreign_key_report(tables, store.read("broken_links"))


def read_course_roster(
    spark: SparkSession, location: str, code: str, format: str = STORE_FORMAT
) -> DataFrame:
    """Read a course's roster from the collections stored in ``location``."""
    collection_dfs = (
        open_collection(spark, location, name, format)
        for name in ("courses", "students")
    )
    return academic.course_roster(*collection_dfs, code)


def export_rosters(
    spark: SparkSession, source: TableSource, location: str
) -> DataFrame:
    """Write all course rosters to ``rosters``, overwriting any previous export."""
    tables = [
        read_table(spark, source, name) for name in ("course", "enrollment", "student")
    ]
    store = Store.open(spark, location).commit(
        {"rosters": records.build_rosters(*tables)}
    )
    return store.read("rosters")


def export_transcripts(
    spark: SparkSession, source: TableSource, location: str
) -> DataFrame:
    """Write one document per student to ``transcripts``, listing the courses taken."""
    transcripts = records.nest_transcripts(
        read_table(spark, source, "student"),
        records.distinct_courses(read_table(spark, source, "course")),
        read_table(spark, source, "enrollment"),
    )
    return (
        Store.open(spark, location)
        .commit({"transcripts": transcripts})
        .read("transcripts")
    )


def append_offerings(store: Store, batch: str, course: DataFrame) -> Store:
    """Append offerings to the stored instructors, unless ``batch`` was already applied."""
    return _append_batch_once(
        store, "instructors", batch, records.offering_pieces, course
    )


def merge_courses(
    store: Store, batch: str, course: DataFrame, enrollment: DataFrame
) -> Store:
    """Merge courses and enrollments into the stored courses, unless ``batch`` was already applied."""
    return _append_batch_once(
        store, "courses", batch, records.course_pieces, course, enrollment
    )


def update_instructors(store: Store, updates: DataFrame) -> Store:
    """Apply updates to the stored instructors in a single commit."""
    with scratch.scope(store.spark):
        changes = instructor_changes(store, updates)
        return store.commit(changes.replace, changes.append)


def instructor_changes(store: Store, updates: DataFrame) -> BatchChanges:
    """Compute the changes that set each field to its latest non-null value across all updates.

    Handles duplicate and late-arriving updates, and drops those for unknown instructors. Updates
    are appended to ``INSTRUCTOR_CHANGES``; documents are rewritten only when it is compacted.
    """
    instructors = store.read("instructors")
    latest_updates = updates.groupBy("id").agg(
        *(
            F.max(versioned_value(field, _UPDATE_ORDER)).alias(field)
            for field in _UPDATED_FIELDS
        ),
        F.max("updated_at").alias("last_updated_at"),
    )
    existing_ids = prefilter_by_keys(
        instructors.select("id"), latest_updates.select("id")
    )
    changes = INSTRUCTOR_CHANGES.add(
        store, latest_updates.join(existing_ids, "id", "left_semi")
    )
    if changes.replace:
        compacted = changes.replace[INSTRUCTOR_CHANGES.name]
        changes.replace["instructors"] = _apply_instructor_changes(
            instructors, compacted
        )
    return changes


def current_instructors(store: Store) -> DataFrame:
    """Return the stored instructors with all updates applied."""
    instructors = store.read("instructors")
    if INSTRUCTOR_CHANGES.name not in store:
        return instructors
    return _apply_instructor_changes(instructors, INSTRUCTOR_CHANGES.read(store))


def _apply_instructor_changes(instructors: DataFrame, changes: DataFrame) -> DataFrame:
    values = changes.select(
        "id", *(col(field).value.alias(field) for field in _UPDATED_FIELDS)
    )
    return update_documents(instructors, values, "id")


def _append_batch_once(
    store: Store,
    collection: str,
    batch: str,
    build_chunks: Callable[..., DataFrame],
    *input_dfs: DataFrame,
) -> Store:
    """Append a batch's chunks idempotently, compacting at ``MAX_PARTS`` or on a schema mismatch."""
    metadata_key = f"batches in {collection}"
    applied_batches = store.notes.get(metadata_key, [])
    if batch in applied_batches:
        return store
    metadata = {metadata_key: [*applied_batches, batch]}
    key = _COLLECTION_KEYS[collection]
    array_column = _ARRAY_COLUMNS[collection]
    with scratch.scope(store.spark):
        existing = store.read(collection)
        new_chunks = build_chunks(existing, *input_dfs)
        schemas_match = dict(new_chunks.dtypes) == dict(existing.dtypes)
        if schemas_match and len(store.folders(collection)) < MAX_PARTS:
            return store.commit(append={collection: new_chunks}, notes=metadata)
        new_chunks = scratch.materialize(new_chunks, "pieces")
        all_chunks = nesting.ensure_chunk_columns(existing, array_column).unionByName(
            new_chunks
        )
        compacted = nesting.compact_chunks(all_chunks, key, array_column)
        return store.commit({collection: compacted}, notes=metadata)
