"""Queries over the academic collections: rosters, class sizes and core course coverage.

Plural arguments (``courses``) are document collections, which may be chunked. Singular arguments
(``course``, ``enrollment``) are the relational tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from nestweave.operators.division import count_required_matches, relational_divide
from nestweave.operators.documents import find_by_key
from nestweave.operators.nesting import get_first_chunks, list_lengths, unnest
from nestweave.operators.ranking import top_k, top_k_per_group
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

# Theta sketches are exact up to 2^14 distinct roll numbers; above that the standard error is 0.8%.
_SKETCH_BITS = 14


def course_roster(courses: DataFrame, students: DataFrame, code: str) -> DataFrame:
    """Return the student and ``semester`` per enrollment in a course, dropping unknown students."""
    enrollments = unnest(find_by_key(courses, "code", code), "code", "enrollments")
    return lookup_join(enrollments, students, "roll_no").select(
        *students.columns, "semester"
    )


def semester_enrollments(courses: DataFrame, code: str, semester: str) -> DataFrame:
    """Return ``(code, roll_no, semester)`` for each enrollment in a course in one semester."""
    matching_enrollments = F.filter(
        "enrollments", lambda entry: entry.semester == lit(semester)
    )
    return find_by_key(courses, "code", code).select(
        "code", inline(matching_enrollments)
    )


def average_class_size(
    instructors: DataFrame, courses: DataFrame, instructor_id: int | None = None
) -> DataFrame:
    """Compute ``offerings``, ``enrollments`` and ``average_size`` for one or all instructors.

    Empty and duplicate offerings are included, and each co-instructor is credited with the full
    class. The average is null for an instructor with no offerings.
    """
    if instructor_id is not None:
        instructors = find_by_key(instructors, "id", instructor_id)
        courses = find_by_key(
            courses, "code", unnest(instructors, "id", "courses").select("code")
        )
    offering_counts = _count_by(
        unnest(instructors, "id", "courses"), "times", "id", "code", "semester"
    )
    sizes = _count_by(
        unnest(courses, "code", "enrollments"), "size", "code", "semester"
    )
    totals = (
        lookup_join(offering_counts, sizes, ["code", "semester"], "left")
        .groupBy("id")
        .agg(
            F.sum("times").alias("offerings"),
            F.sum(col("times") * col("size")).alias("enrollments"),
        )
    )
    return (
        with_counts(get_first_chunks(instructors).select("id"), totals, "id")
        .withColumn("average_size", try_divide("enrollments", "offerings"))
        .withColumnRenamed("id", "instructor_id")
    )


def find_department_id(departments: DataFrame, dept_name: str) -> Column:
    """Return a scalar subquery for the smallest id among departments with the given name."""
    return find_by_key(departments, "name", dept_name).agg(F.min("id")).scalar()


def department_courses(courses: DataFrame, dept_id: int | Column) -> DataFrame:
    """Return the code and name of each course in a department."""
    return find_by_key(get_first_chunks(courses), "dept_id", dept_id, ["code", "name"])


def students_per_department(students: DataFrame) -> DataFrame:
    """Count ``students`` for each ``dept_id`` in the input, including null."""
    return _count_by(students, "students", "dept_id")


def core_courses(
    courses: DataFrame, departments: DataFrame, dept_name: str
) -> DataFrame:
    """Return ``(code, dept_id)`` for the core courses of every department with the given name."""
    dept_ids = find_by_key(departments, "name", dept_name, ["id"])
    return find_by_key(_filter_core_courses(courses), "dept_id", dept_ids)


def taught_all_core(
    instructors: DataFrame,
    courses: DataFrame,
    departments: DataFrame,
    dept_name: str = "CSE",
) -> DataFrame:
    """Return instructors from any department who have taught every core course of ``dept_name``."""
    return relational_divide(
        get_first_chunks(instructors).select(col("id").alias("instructor_id")),
        _taught_courses(instructors),
        core_courses(courses, departments, dept_name).select("code"),
    )


def core_coverage(instructors: DataFrame, courses: DataFrame) -> DataFrame:
    """Count the core courses each instructor has taught per department, omitting zero counts."""
    core = scratch.materialize_if_large(_filter_core_courses(courses), "core")
    required_courses = lookup_join(core, _count_core_courses(core), "dept_id")
    return (
        count_required_matches(
            _taught_courses(instructors), required_courses, "code", "core_taught"
        )
        .select("dept_id", "instructor_id", "core_taught", "core_total")
        .withColumn("taught_all", col("core_taught") == col("core_total"))
    )


def completed_core(
    students: DataFrame, courses: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Flag whether each student has enrolled in all core courses of their own department."""
    core = scratch.materialize_if_large(_filter_core_courses(courses), "core")
    student_courses = enrollment.select("roll_no", col("course_id").alias("code"))
    taken_counts = count_required_matches(student_courses, core, "code", "core_taken")
    totals = _count_core_courses(core)
    return (
        lookup_join(students.select("roll_no", "dept_id"), totals, "dept_id", "left")
        .join(taken_counts, ["roll_no", "dept_id"], "left")
        .fillna(0, ["core_total", "core_taken"])
        .withColumn("completed", col("core_total") == col("core_taken"))
    )


def top_courses(courses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` courses by enrollments across all semesters, breaking ties by code."""
    # Counting a single nested field lets a columnar scan prune the others.
    counts = list_lengths(
        courses, ["code", "name"], "enrollments.semester", "enrollment_count"
    )
    return top_k(counts, [desc("enrollment_count"), "code"], k)


def top_courses_per_department(
    courses: DataFrame, enrollment: DataFrame, k: int = 10
) -> DataFrame:
    """Return each department's top ``k`` courses by enrollments, breaking ties by code."""
    course_counts = _with_enrollment_count(courses, enrollment)
    ranked = top_k_per_group(
        course_counts, ["dept_id"], [desc("enrollment_count"), "code"], k
    )
    return ranked.select("dept_id", "place", "code", "name", "enrollment_count")


def class_sizes(course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Count offerings, instructors, enrollments and students per course and semester offered."""
    offering_counts = (
        course.where(col("semester").isNotNull())
        .groupBy("code", "semester")
        .agg(
            count("*").alias("offerings"),
            count_distinct("instructor_id").alias("instructors"),
        )
    )
    sizes = enrollment.groupBy(col("course_id").alias("code"), "semester").agg(
        count("*").alias("enrollments"), count_distinct("roll_no").alias("students")
    )
    return with_counts(offering_counts, sizes, "code", "semester")


def department_summary(
    departments: DataFrame,
    students: DataFrame,
    instructors: DataFrame,
    courses: DataFrame,
    enrollment: DataFrame,
) -> DataFrame:
    """Count students, instructors, courses and enrollments per department."""
    courses_by_dept = _with_enrollment_count(courses, enrollment).groupBy("dept_id")
    summary = departments.select(
        col("id").alias("dept_id"), col("name").alias("dept_name")
    )
    for counts in (
        students_per_department(students),
        _count_by(get_first_chunks(instructors), "instructors", "dept_id"),
        courses_by_dept.agg(
            count("*").alias("courses"),
            count_if("is_core").alias("core_courses"),
            F.sum("enrollment_count").alias("enrollments"),
        ),
    ):
        summary = with_counts(summary, counts, "dept_id")
    return summary


def approx_students_per_course(course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Return exact ``enrollments`` and approximate distinct ``students`` per course.

    A final row with a null code holds the grand total. It is computed by merging the per-course
    sketches, so enrollments are scanned once. Estimates depend only on the set of roll numbers.
    """
    sketches = (
        enrollment.where(col("roll_no").isNotNull())
        .groupBy(col("course_id").alias("code"))
        .agg(
            count("*").alias("enrollments"),
            theta_sketch_agg("roll_no", _SKETCH_BITS).alias("sketch"),
        )
        .join(course.select("code").distinct(), "code")
    )
    total = sketches.agg(
        coalesce(F.sum("enrollments"), lit(0)).alias("enrollments"),
        theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    return sketches.unionByName(total, allowMissingColumns=True).select(
        "code", "enrollments", theta_sketch_estimate("sketch").alias("students")
    )


def with_counts(df: DataFrame, counts: DataFrame, *join_keys: str) -> DataFrame:
    """Left join ``counts`` on unique keys, filling missing counts with 0."""
    return df.join(counts, list(join_keys), "left").fillna(
        0, counts.drop(*join_keys).columns
    )


def _count_by(df: DataFrame, output_col: str, *group_keys: Column | str) -> DataFrame:
    return df.groupBy(*group_keys).agg(count("*").alias(output_col))


def _filter_core_courses(courses: DataFrame) -> DataFrame:
    is_dept_core = col("is_core") & col("dept_id").isNotNull()
    return get_first_chunks(courses).where(is_dept_core).select("code", "dept_id")


def _count_core_courses(core: DataFrame) -> DataFrame:
    return scratch.materialize_if_large(
        _count_by(core, "core_total", "dept_id"), "totals"
    )


def _taught_courses(instructors: DataFrame) -> DataFrame:
    return unnest(instructors, "id", "courses").select(
        col("id").alias("instructor_id"), "code"
    )


def _with_enrollment_count(courses: DataFrame, enrollment: DataFrame) -> DataFrame:
    counts = _count_by(enrollment, "enrollment_count", col("course_id").alias("code"))
    return with_counts(get_first_chunks(courses), counts, "code")
