"""Reporting queries over the academic records."""

from pyspark.sql import DataFrame, SparkSession

from nestweave.jobs.academic import read_course_roster
from nestweave.operators import academic, records
from nestweave.operators.documents import find_by_key
from nestweave.plans.inputs import course_documents, course_fields, instructor_documents
from nestweave.sources import scratch
from nestweave.sources.tables import load


def course_roster(
    spark: SparkSession, data_dir: str, code: str = "CSE101"
) -> DataFrame:
    """List the students enrolled in a course, reading from the stored collections."""
    store = scratch.new_store(
        spark,
        courses=course_documents(spark, data_dir),
        students=load(spark, data_dir, "student"),
    )
    return read_course_roster(spark, store.location, code)


def semester_enrollments(
    spark: SparkSession, data_dir: str, code: str = "CSE101", semester: str = "2024-1"
) -> DataFrame:
    """List a course's embedded enrollments for the given semester."""
    return academic.semester_enrollments(
        course_documents(spark, data_dir, code), code, semester
    )


def average_class_size(
    spark: SparkSession, data_dir: str, instructor_id: int | None = None
) -> DataFrame:
    """Compute each instructor's mean number of enrollments per offering."""
    course_codes = None
    if instructor_id is not None:
        offerings = load(spark, data_dir, "course")
        course_codes = find_by_key(offerings, "instructor_id", instructor_id, ["code"])
    instructors = instructor_documents(spark, data_dir, instructor_id)
    return academic.average_class_size(
        instructors, course_documents(spark, data_dir, course_codes)
    )


def department_courses(
    spark: SparkSession, data_dir: str, dept_name: str = "CSE"
) -> DataFrame:
    """List the courses of the first department with the given name."""
    dept_id = academic.find_department_id(
        load(spark, data_dir, "department"), dept_name
    )
    return academic.department_courses(course_fields(spark, data_dir), dept_id)


def students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each department."""
    return academic.students_per_department(load(spark, data_dir, "student"))


def core_courses(
    spark: SparkSession, data_dir: str, dept_name: str = "CSE"
) -> DataFrame:
    """List the core courses of the departments with the given name."""
    departments = load(spark, data_dir, "department")
    return academic.core_courses(course_fields(spark, data_dir), departments, dept_name)


def taught_all_core(
    spark: SparkSession, data_dir: str, dept_name: str = "CSE"
) -> DataFrame:
    """Find the instructors who have taught every core course of a department."""
    return academic.taught_all_core(
        instructor_documents(spark, data_dir),
        course_fields(spark, data_dir),
        load(spark, data_dir, "department"),
        dept_name,
    )


def top_courses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` courses by enrollment count across all semesters."""
    return academic.top_courses(course_documents(spark, data_dir), k)


def top_courses_per_department(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each department's top ``k`` courses by enrollment count."""
    enrollments = load(spark, data_dir, "enrollment")
    return academic.top_courses_per_department(
        course_fields(spark, data_dir), enrollments, k
    )


def course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offerings to one row per course and report attribute conflicts."""
    return records.course_catalog(load(spark, data_dir, "course"))


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instructor count and class size for each course and semester offered."""
    return academic.class_sizes(
        load(spark, data_dir, "course"), load(spark, data_dir, "enrollment")
    )


def core_coverage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core courses each instructor has taught, per department."""
    instructors = instructor_documents(spark, data_dir)
    return academic.core_coverage(instructors, course_fields(spark, data_dir))


def students_completed_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each student has enrolled in all core courses of their department."""
    return academic.completed_core(
        load(spark, data_dir, "student"),
        course_fields(spark, data_dir),
        load(spark, data_dir, "enrollment"),
    )


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's students, instructors, courses and enrollments."""
    return academic.department_summary(
        load(spark, data_dir, "department"),
        load(spark, data_dir, "student"),
        load(spark, data_dir, "instructor"),
        course_fields(spark, data_dir),
        load(spark, data_dir, "enrollment"),
    )


def approx_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct student count per course and overall."""
    return academic.approx_students_per_course(
        load(spark, data_dir, "course"), load(spark, data_dir, "enrollment")
    )
