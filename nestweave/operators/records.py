"""Denormalize the relational academic records into document collections."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from nestweave.frames import prefilter_by_keys, union_all
from nestweave.operators.documents import check_foreign_key, find_by_key, first_per_key
from nestweave.operators.nesting import (
    build_append_chunks,
    get_first_chunks,
    ensure_chunk_columns,
    nest,
)
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

COURSE_FIELDS = ["name", "dept_id", "is_core"]

# Foreign key relationships: (table, column) -> (referenced table, referenced column).
FOREIGN_KEYS = {
    ("student", "dept_id"): ("department", "id"),
    ("instructor", "dept_id"): ("department", "id"),
    ("course", "dept_id"): ("department", "id"),
    ("course", "instructor_id"): ("instructor", "id"),
    ("enrollment", "roll_no"): ("student", "roll_no"),
    ("enrollment", "course_id"): ("course", "code"),
}


class AcademicTables(NamedTuple):
    """The five relational tables. ``course`` has one row per offering, so codes are not unique."""

    department: DataFrame
    student: DataFrame
    instructor: DataFrame
    course: DataFrame
    enrollment: DataFrame


def distinct_courses(course: DataFrame) -> DataFrame:
    """Deduplicate by code, keeping the name, department and core flag of the earliest offering."""
    earliest_offerings = first_per_key(
        course, "code", ["semester", "instructor_id", *COURSE_FIELDS]
    )
    return earliest_offerings.select("code", *COURSE_FIELDS)


def course_catalog(course: DataFrame) -> DataFrame:
    """Return distinct courses with counts of their ``offerings`` and conflicting ``versions``."""
    counts = (
        course.groupBy("code", *COURSE_FIELDS)
        .count()
        .groupBy("code")
        .agg(F.sum("count").alias("offerings"), count("*").alias("versions"))
    )
    return distinct_courses(course).join(counts, "code")


def build_collections(tables: AcademicTables) -> dict[str, DataFrame]:
    """Build the four document collections from the tables, keyed by collection name."""
    return {
        "departments": tables.department,
        "students": tables.student,
        "instructors": nest_offerings(tables.instructor, tables.course),
        "courses": nest_enrollments(distinct_courses(tables.course), tables.enrollment),
    }


def nest_enrollments(courses: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Nest an ``enrollments`` array of ``(roll_no, semester)`` in each distinct course."""
    return nest(courses, enrollment_entries(enrollment), "code", "enrollments")


def nest_offerings(instructors: DataFrame, course: DataFrame) -> DataFrame:
    """Nest a ``courses`` array of ``(code, semester)`` in each instructor."""
    return nest(instructors, offering_entries(course), "id", "courses")


def nest_transcripts(
    students: DataFrame, courses: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Nest an ``entries`` array of ``(code, course_name, is_core, semester)`` in each student.

    Enrollments without a matching course are dropped.
    """
    course_details = get_first_chunks(courses).select(
        "code", col("name").alias("course_name"), "is_core"
    )
    entries = lookup_join(enrollment_entries(enrollment), course_details, "code")
    entries = entries.select("roll_no", *course_details.columns, "semester")
    return nest(students, entries, "roll_no", "entries", like=enrollment)


def offering_pieces(instructors: DataFrame, course: DataFrame) -> DataFrame:
    """Build the chunks that append new offerings to the instructors' ``courses`` arrays."""
    return build_append_chunks(instructors, offering_entries(course), "id", "courses")


def course_pieces(
    courses: DataFrame, course: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Build the chunks that insert new course codes and append new enrollments to ``courses``."""
    incoming_courses = scratch.materialize(distinct_courses(course), "courses")
    existing_courses = prefilter_by_keys(
        get_first_chunks(courses), incoming_courses.select("code")
    )
    new_courses = ensure_chunk_columns(
        incoming_courses.join(existing_courses, "code", "left_anti"), "enrollments"
    )
    documents = ensure_chunk_columns(courses, "enrollments").unionByName(
        new_courses, allowMissingColumns=True
    )
    new_chunks = build_append_chunks(
        documents, enrollment_entries(enrollment), "code", "enrollments"
    )
    return new_chunks.unionByName(new_courses, allowMissingColumns=True)


def build_rosters(
    course: DataFrame, enrollment: DataFrame, students: DataFrame
) -> DataFrame:
    """Join student fields onto enrollments, dropping those with no matching student or course."""
    entries = find_by_key(enrollment_entries(enrollment), "code", course.select("code"))
    rosters = lookup_join(entries, students, "roll_no", like=enrollment)
    return rosters.select("code", "semester", *students.columns)


def broken_links(tables: AcademicTables) -> DataFrame:
    """Return ``(link, problem, row)`` for each null or orphaned foreign key; ``row`` is JSON."""
    violations = []
    for (table, column), (ref_table, ref_column) in FOREIGN_KEYS.items():
        df = getattr(tables, table)
        checked = check_foreign_key(
            df, column, getattr(tables, ref_table).select(ref_column)
        )
        violations.append(
            checked.where(col("problem").isNotNull()).select(
                lit(f"{table}.{column}").alias("link"),
                "problem",
                to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                    "row"
                ),
            )
        )
    return union_all(violations)


def build_foreign_key_report(
    tables: AcademicTables, violations: DataFrame
) -> DataFrame:
    """Report ``rows_checked``, ``null_keys`` and ``unknown_keys`` counts for each foreign key."""
    row_counts = union_all(
        getattr(tables, table).select(
            lit(f"{table}.{column}").alias("link"), count("*").alias("rows_checked")
        )
        for table, column in FOREIGN_KEYS
    )
    violation_counts = violations.groupBy("link").agg(
        count_if(col("problem") == "null_key").alias("null_keys"),
        count_if(col("problem") == "unknown_key").alias("unknown_keys"),
    )
    return row_counts.join(violation_counts, "link", "left").fillna(0)


def enrollment_entries(enrollment: DataFrame) -> DataFrame:
    """Select the enrollment entries to nest in courses, keyed by course ``code``."""
    return enrollment.select(col("course_id").alias("code"), "roll_no", "semester")


def offering_entries(course: DataFrame) -> DataFrame:
    """Select the offering entries to nest in instructors, keyed by instructor ``id``."""
    return course.select(col("instructor_id").alias("id"), "code", "semester")
