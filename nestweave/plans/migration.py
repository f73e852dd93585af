"""Queries that migrate the academic records into stored collections and update them.

Queries that take a ``location`` persist their collections there and fail if they already exist.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline_outer,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from nestweave.frames import union_all
from nestweave.jobs import academic as jobs
from nestweave.operators import academic, records
from nestweave.operators.documents import find_by_key
from nestweave.operators.nesting import (
    entry_count,
    flatten,
    list_lengths,
    reassemble_documents,
)
from nestweave.plans.inputs import course_documents, instructor_documents
from nestweave.schemas import COLLECTIONS
from nestweave.sources import scratch
from nestweave.sources.collections import read_collection, write_collection
from nestweave.sources.tables import TableSource, load, read_table

_COMBINED_REPORT_SCHEMA = """
    report STRING, id BIGINT, code STRING, name STRING, dept_id BIGINT, semester STRING, place INT,
    offerings BIGINT, total BIGINT, average_size DOUBLE
"""
_REPORT_COLUMN_MAPPING = {
    **dict.fromkeys(["roll_no", "instructor_id"], "id"),
    **dict.fromkeys(["enrollments", "students", "enrollment_count"], "total"),
}


def migrate_academic_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Migrate the five tables into four collections and report the stored record counts."""
    location = location or scratch.new_folder(spark, "collections")
    jobs.migrate(spark, TableSource(data_dir), location)
    return jobs.build_migration_report(spark, location)


def migrate_and_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    format: str = "json",
    code: str = "CSE101",
    dept_name: str = "CSE",
) -> DataFrame:
    """Migrate the tables into plain files and build the six reports from those files alone."""
    location = location or scratch.new_folder(spark, "collections")
    jobs.migrate_to_files(spark, TableSource(data_dir), location, format)
    departments, students, instructors, courses = (
        jobs.open_collection(spark, location, name, format) for name in COLLECTIONS
    )
    dept_id = academic.find_department_id(departments, dept_name)
    reports = {
        "course_roster": academic.course_roster(courses, students, code),
        "average_class_size": academic.average_class_size(instructors, courses),
        "department_courses": academic.department_courses(courses, dept_id),
        "students_per_department": academic.students_per_department(students),
        "taught_all_core": academic.taught_all_core(
            instructors, courses, departments, dept_name
        ),
        "top_courses": academic.top_courses(courses),
    }
    schema = StructType.fromDDL(_COMBINED_REPORT_SCHEMA)
    return union_all(
        df.withColumnsRenamed(_REPORT_COLUMN_MAPPING)
        .withColumn("report", lit(name))
        .to(schema)
        for name, df in reports.items()
    )


def migrate_course_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store each course with its enrollments embedded, and read back one row per enrollment."""
    store = scratch.new_store(
        spark, location, courses=course_documents(spark, data_dir)
    )
    return flatten(store.read("courses"), "code", "enrollments", "enrollment_count")


def migrate_instructor_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store each instructor with their offerings embedded, and read back one row per offering."""
    store = scratch.new_store(
        spark, location, instructors=instructor_documents(spark, data_dir)
    )
    return flatten(store.read("instructors"), "id", "courses", "course_count")


def migrate_student_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Copy the student table into a collection, mapping columns by position, and read it back."""
    students = read_table(spark, TableSource(data_dir), "student")
    return scratch.new_store(spark, location, students=students).read("students")


def migration_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null or orphaned foreign key for each table relationship."""
    return jobs.audit_foreign_keys(
        spark, TableSource(data_dir), scratch.new_folder(spark, "audit")
    )


def extract_course_enrollments(
    spark: SparkSession,
    data_dir: str,
    value: Any = "CSE101",
    column: str = "course_id",
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one course's enrollments, pushing the filter down to the source."""
    source = TableSource(data_dir, format, options or {})
    return read_table(spark, source, "enrollment", where={column: value})


def read_collection_inferred(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export instructors as sparse JSON documents and summarize them using schema inference."""
    location = location or scratch.new_folder(spark, "instructors")
    docs = reassemble_documents(instructor_documents(spark, data_dir), "courses")
    sparse_docs = docs.withColumn(
        "courses", when(entry_count("courses") > 0, col("courses"))
    )
    write_collection(sparse_docs, location)
    return read_collection(
        spark, location, expected=COLLECTIONS["instructors"].toDDL()
    ).select(
        "id",
        "name",
        "dept_id",
        entry_count("courses").alias("course_count"),
        array_max("courses.semester").alias("last_semester"),
    )


def find_documents_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the instructors referenced in the update feed, without applying the updates."""
    instructor_ids = load(spark, data_dir, "instructor_updates").select("id")
    return find_by_key(load(spark, data_dir, "instructor"), "id", instructor_ids)


def update_instructor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update feed to the stored instructors and count distinct updates per instructor."""
    updates = load(spark, data_dir, "instructor_updates")
    store = scratch.new_store(spark, instructors=load(spark, data_dir, "instructor"))
    updated_instructors = jobs.current_instructors(
        jobs.update_instructors(store, updates)
    )
    update_counts = updates.groupBy("id").agg(
        count_distinct("update_id").alias("updates")
    )
    return academic.with_counts(updated_instructors, update_counts, "id")


def append_semester_offerings(
    spark: SparkSession, data_dir: str, semester: str = "2024-2"
) -> DataFrame:
    """Append a held-out semester to the stored instructors and compare offering counts."""
    old_offerings, new_offerings = _split_by_semester(
        load(spark, data_dir, "course"), semester
    )
    base_store = scratch.new_store(
        spark,
        instructors=records.nest_offerings(
            load(spark, data_dir, "instructor"), old_offerings
        ),
    )
    updated_store = jobs.append_offerings(base_store, semester, new_offerings)
    code_count = count_distinct("entry.code").alias("distinct_codes")
    return list_lengths(
        base_store.read("instructors"), "id", "courses", "entries_before"
    ).join(
        _summarize_entries(
            updated_store.read("instructors"),
            "id",
            "courses",
            "entries_after",
            code_count,
        ),
        "id",
    )


def upsert_course_documents(
    spark: SparkSession, data_dir: str, semester: str = "2024-2"
) -> DataFrame:
    """Upsert a held-out semester into the stored courses and compare enrollment counts."""
    old_offerings, new_offerings = _split_by_semester(
        load(spark, data_dir, "course"), semester
    )
    old_enrollments, new_enrollments = _split_by_semester(
        load(spark, data_dir, "enrollment"), semester
    )
    old_courses = records.nest_enrollments(
        records.distinct_courses(old_offerings), old_enrollments
    )
    base_store = scratch.new_store(spark, courses=old_courses)
    updated_store = jobs.merge_courses(
        base_store, semester, new_offerings, new_enrollments
    )
    student_count = count_distinct("entry.roll_no").alias("students")
    old_sizes = list_lengths(
        base_store.read("courses"), "code", "enrollments", "entries_before"
    )
    new_sizes = _summarize_entries(
        updated_store.read("courses"),
        "code",
        "enrollments",
        "entries_after",
        student_count,
    )
    return new_sizes.join(old_sizes, "code", "left").select(
        "code",
        isnull("entries_before").alias("is_new"),
        coalesce("entries_before", lit(0)).alias("entries_before"),
        "entries_after",
        "students",
    )


def export_all_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all course rosters to a single table and read it back."""
    return jobs.export_rosters(
        spark, TableSource(data_dir), scratch.new_folder(spark, "rosters")
    )


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a transcript document per student and summarize each one."""
    location = scratch.new_folder(spark, "transcripts")
    transcripts = jobs.export_transcripts(spark, TableSource(data_dir), location)
    student_course_stats = (
        transcripts.select("roll_no", inline_outer("entries"))
        .groupBy("roll_no", "code", "is_core")
        .agg(
            count("code").alias("entries"),
            F.min("semester").alias("first_semester"),
            F.max("semester").alias("last_semester"),
        )
    )
    return student_course_stats.groupBy("roll_no").agg(
        F.sum("entries").alias("entries"),
        count("code").alias("courses"),
        count_if("is_core").alias("core_courses"),
        F.min("first_semester").alias("first_semester"),
        F.max("last_semester").alias("last_semester"),
    )


def _split_by_semester(df: DataFrame, semester: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows for all other semesters (including null) and rows for ``semester``."""
    in_semester = col("semester").eqNullSafe(semester)
    return df.where(~in_semester), df.where(in_semester)


def _summarize_entries(
    documents: DataFrame, key: str, name: str, length: str, agg_expr: Column
) -> DataFrame:
    """Compute each document's array length and ``agg_expr`` over its exploded ``entry`` values."""
    entries = documents.select(key, explode_outer(name).alias("entry"))
    return entries.groupBy(key).agg(count("entry").alias(length), agg_expr)
