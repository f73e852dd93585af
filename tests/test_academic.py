"""Tests for the academic migration, collection update jobs and report queries."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, size

from nestweave.frames import create_small_dataframe
from nestweave.jobs import academic as jobs
from nestweave.operators import academic
from nestweave.operators.documents import find_by_key
from nestweave.plans import academic as reports
from nestweave.plans import migration
from nestweave.plans.academic import approx_students_per_course
from nestweave.schemas import TABLES
from nestweave.sources.store import Store
from nestweave.sources.tables import TableSource
from tests.awkward_tables import make_timestamp
from tests.support import (
    SimulatedJobKill,
    assert_rows,
    physical_plan,
    rows,
    sql_rows,
    write_tables,
)

RECORDS = {
    "department": [(1, "CSE"), (2, "ECE"), (3, "MTH")],
    "student": [(1, "s1", 1), (2, "s2", 1), (3, "s3", 2), (4, "s4", None)],
    "instructor": [(10, "i10", 1), (11, "i11", 1), (12, "i12", 2)],
    "course": [
        ("CSE101", "Intro", 1, 10, "2023", True),
        ("CSE101", "Intro v2", 1, 11, "2024", True),
        ("CSE102", "Data", 1, 10, "2024", True),
        ("CSE102", "Data", 1, 10, "2024", True),
        ("CSE201", "Graphs", 1, 11, "2024", False),
        ("ECE101", "Circuits", 2, 99, "2023", False),
    ],
    "enrollment": [
        (1, "CSE101", "2023"),
        (2, "CSE101", "2023"),
        (3, "CSE102", "2024"),
        (1, "CSE101", "2024"),
        (7, "CSE101", "2024"),
        (9, "ECE101", "2023"),
        (2, "XXX999", "2023"),
    ],
}
EXPECTED_REPORT = [
    ("courses", 4, 6, 4),
    ("departments", 3, 0, 0),
    ("instructors", 3, 5, 3),
    ("students", 4, 0, 0),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return TableSource(write_tables(tmp_path_factory.mktemp("records"), **RECORDS))


@pytest.fixture(scope="module")
def migrated(spark, source, tmp_path_factory):
    store = jobs.migrate(spark, source, str(tmp_path_factory.mktemp("collections")))
    return {name: store.read(name) for name in jobs.COLLECTIONS}


@pytest.fixture
def store(spark, migrated, tmp_path):
    return Store.open(spark, str(tmp_path)).create(**migrated)


def test_migration_can_be_rerun_after_failure_but_not_after_success(
    spark, source, tmp_path, stop_at
):
    stop_at("_versions")
    with pytest.raises(SimulatedJobKill):
        jobs.migrate(spark, source, str(tmp_path))
    jobs.migrate(spark, source, str(tmp_path))
    assert rows(jobs.build_migration_report(spark, str(tmp_path))) == EXPECTED_REPORT
    with pytest.raises(FileExistsError):
        jobs.migrate(spark, source, str(tmp_path))


@pytest.mark.parametrize("format", ["parquet", "json", "csv"])
def test_migration_ignores_extra_source_column_in_each_format(
    spark, source, tmp_path, format
):
    for name, df in jobs.read_academic_tables(spark, source)._asdict().items():
        df.withColumn("added", lit("x")).write.save(
            f"{tmp_path}/{name}.{format}", format
        )
    jobs.migrate(spark, TableSource(str(tmp_path), format), f"{tmp_path}/out")
    assert (
        rows(jobs.build_migration_report(spark, f"{tmp_path}/out")) == EXPECTED_REPORT
    )
    assert rows(jobs.reconcile(spark, source, f"{tmp_path}/out")) == []


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for part_file in folder.glob("*.json")
        for line in part_file.open()
    ]


def test_json_export_omits_internal_fields_and_splits_only_large_courses(
    spark, awkward_dir, tmp_path, at_scale
):
    migration.read_collection_inferred(spark, awkward_dir, f"{tmp_path}/sparse")
    jobs.migrate_to_files(spark, TableSource(awkward_dir), f"{tmp_path}/all")
    for instructors in (
        read_json_lines(tmp_path / "sparse"),
        read_json_lines(tmp_path / "all/instructors"),
    ):
        course_counts = sorted(
            (instructor["id"], len(instructor.get("courses", [])))
            for instructor in instructors
        )
        assert course_counts == [(10, 9), (11, 3), (12, 0), (13, 1)]
        assert set().union(*instructors) == {"id", "name", "dept_id", "courses"}
    courses = read_json_lines(tmp_path / "all/courses")
    assert set().union(*courses) == {
        "code",
        "name",
        "dept_id",
        "is_core",
        "enrollments",
    }
    assert sum(course["code"] != "CSE101" for course in courses) == 5 < len(courses) - 1
    with pytest.raises(FileExistsError):
        jobs.migrate_to_files(spark, TableSource(awkward_dir), f"{tmp_path}/all")


def test_reconciliation_reports_all_differences_in_external_files(spark, tmp_path):
    tables = {
        "department": [(1, "CSE"), (2, None)],
        "instructor": [(10, "", 1)],
        "course": [("A", "a", 1, 10, "s", True), ("B", "b", 1, None, "s", None)],
        "enrollment": [
            *[(1, "A", "s")] * 2,
            (None, "A", None),
            (2, "B", "s"),
            (3, "C", "s"),
        ],
    }
    course = {"code": "A", "name": "a", "dept_id": 1, "is_core": True}
    target_collections = {
        "departments": [{"id": 1, "name": "cse"}, {"id": 2}],
        "students": [{"roll_no": 5}],
        "instructors": [{"id": 10}],
        "courses": [
            {**course, "enrollments": [{}, {"roll_no": 9}]},
            {**course, "enrollments": [{"roll_no": 1, "semester": "s"}]},
            {"code": "C", "enrollments": [{"roll_no": 3, "semester": "s"}]},
        ],
    }
    for name, documents in target_collections.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, documents)))
    source = TableSource(write_tables(tmp_path, **tables))
    assert rows(jobs.reconcile(spark, source, str(tmp_path), "json")) == [
        ("courses", "A", "changed", "", 1, 1),
        ("courses", "B", "missing", "", 1, 0),
        ("courses", "C", "extra", "", 0, 1),
        ("departments", "1", "changed", "name", 0, 0),
        ("instructors", "10", "changed", "dept_id,name", 1, 0),
        ("students", "5", "extra", "", 0, 0),
    ]


def test_single_collection_migrations_persist_and_never_overwrite(
    spark, source, tmp_path
):
    for entity in ("course", "instructor", "student"):
        query = getattr(migration, f"migrate_{entity}_documents")
        query(spark, source.location, str(tmp_path))
        with pytest.raises(FileExistsError):
            query(spark, source.location, str(tmp_path))
    collection_sizes = rows(Store.open(spark, str(tmp_path)).sizes())
    assert collection_sizes == [("courses", 4), ("instructors", 3), ("students", 4)]


def test_predicates_are_pushed_down_when_hot_keys_are_salted(
    spark, awkward_dir, at_scale
):
    plan = physical_plan(reports.semester_enrollments(spark, awkward_dir))
    assert "_salt" in plan and "EqualTo(course_id,CSE101)" in plan
    class_size_df = reports.average_class_size(spark, awkward_dir, 10)
    assert "EqualTo(instructor_id,10)" in physical_plan(class_size_df)
    assert_rows(class_size_df, [(10, 9, 18, 2.0)])


def test_documents_without_child_rows_store_empty_arrays(migrated):
    assert rows(
        find_by_key(migrated["courses"], "code", "CSE201", ["enrollments"])
    ) == [([],)]
    assert rows(find_by_key(migrated["instructors"], "id", 12, ["courses"])) == [([],)]


def test_roster_pushes_down_course_filter(migrated):
    roster_df = academic.course_roster(
        migrated["courses"], migrated["students"], "CSE101"
    )
    assert "EqualTo(code,CSE101)" in physical_plan(roster_df)
    assert rows(roster_df) == [
        (1, "s1", 1, "2023"),
        (1, "s1", 1, "2024"),
        (2, "s2", 1, "2023"),
    ]


@pytest.mark.parametrize(
    "instructor, expected",
    [(10, [(10, 3, 4, 4 / 3)]), (12, [(12, 0, 0, None)]), (99, [])],
)
def test_average_class_size_of_one_instructor(migrated, instructor, expected):
    class_size_df = academic.average_class_size(
        migrated["instructors"], migrated["courses"], instructor
    )
    assert_rows(class_size_df, expected)


@pytest.mark.parametrize("department, expected", [("CSE", [10]), ("ECE", [10, 11, 12])])
def test_all_instructors_qualify_only_if_department_has_no_core_courses(
    migrated, department, expected
):
    input_dfs = [
        migrated[name].drop("piece")
        for name in ("instructors", "courses", "departments")
    ]
    assert rows(academic.taught_all_core(*input_dfs, department)) == [
        (id,) for id in expected
    ]


def test_top_courses_are_ranked_by_enrollment_count_then_code(migrated):
    top_courses_df = academic.top_courses(migrated["courses"], 2)
    assert rows(top_courses_df) == [(1, "CSE101", "Intro", 4), (2, "CSE102", "Data", 1)]
    with pytest.raises(ValueError):
        academic.top_courses(migrated["courses"], 0)


def test_batch_is_applied_exactly_once_despite_failures_and_replays(
    spark, store, stop_at
):
    course_df = create_small_dataframe(
        spark, [("NEW1", "New", 3, 12, "2025", False)], TABLES["course"]
    )
    enrollment_rows = [(4, "NEW1", "2025"), (4, "CSE101", "2025")]
    enrollment_df = create_small_dataframe(spark, enrollment_rows, TABLES["enrollment"])
    stop_at("_versions")
    with pytest.raises(SimulatedJobKill):
        jobs.merge_courses(store, "2025", course_df, enrollment_df)
    for _ in range(2):
        store = jobs.merge_courses(
            Store.open(spark, store.location), "2025", course_df, enrollment_df
        )
        store = jobs.append_offerings(store, "2025", course_df)
    changed_rows = set(rows(jobs.build_migration_report(spark, store.location))) - set(
        EXPECTED_REPORT
    )
    assert changed_rows == {("courses", 5, 8, 5), ("instructors", 3, 6, 3)}
    initial_snapshot = Store.open(spark, store.location, version=1)
    assert {
        row.code for row in store.added_since(initial_snapshot, "courses").collect()
    } == {"NEW1", "CSE101"}
    assert rows(store.added_since(initial_snapshot, "instructors").select("id")) == [
        (12,)
    ]


def test_appended_chunks_and_updates_are_compacted_at_part_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_PARTS", 3)
    monkeypatch.setattr(
        jobs, "INSTRUCTOR_CHANGES", replace(jobs.INSTRUCTOR_CHANGES, max_parts=2)
    )
    for day, semester in enumerate("cab", 1):
        course_df = create_small_dataframe(
            spark, [("X", "X", 3, 12, semester, False)], TABLES["course"]
        )
        update_rows = [(day, 12, semester, None, make_timestamp(day))]
        updates_df = create_small_dataframe(
            spark, update_rows, TABLES["instructor_updates"]
        )
        store = jobs.update_instructors(
            jobs.append_offerings(store, semester, course_df), updates_df
        )
    assert (
        len(store.folders("instructors"))
        == len(store.folders("instructor_changes"))
        == 1
    )
    instructor_df = find_by_key(
        store.read("instructors"), "id", 12, ["name", "piece", "courses.semester"]
    )
    assert rows(instructor_df) == [("b", 0, ["c", "a", "b"])]


def test_duplicate_and_late_updates_preserve_newer_values_and_nested_arrays(
    spark, store
):
    newer_updates = create_small_dataframe(
        spark, [(2, 10, "newer", None, make_timestamp(5))], TABLES["instructor_updates"]
    )
    late_updates = [
        (1, 10, "older", 3, make_timestamp(1)),
        (3, 99, "unknown", 1, make_timestamp(1)),
    ]
    late_updates = create_small_dataframe(
        spark, late_updates, TABLES["instructor_updates"]
    )
    original_folders = store.folders("instructors")
    for updates_df in (newer_updates, late_updates, late_updates):
        store = jobs.update_instructors(store, updates_df)
    assert store.folders("instructors") == original_folders
    result_df = jobs.current_instructors(store).select(
        "id", "name", "dept_id", size("courses")
    )
    assert rows(result_df) == [
        (10, "newer", 3, 3),
        (11, "i11", 1, 2),
        (12, "i12", 2, 0),
    ]


def test_roster_export_is_idempotent(spark, source, tmp_path):
    first_export = rows(jobs.export_rosters(spark, source, str(tmp_path)))
    assert len(first_export) == 4
    assert rows(jobs.export_rosters(spark, source, str(tmp_path))) == first_export


def test_audit_stores_each_violating_row_with_its_foreign_key(spark, source, tmp_path):
    jobs.audit_foreign_keys(spark, source, str(tmp_path))
    violations = rows(Store.open(spark, str(tmp_path)).read("broken_links"))
    invalid_keys = [
        (foreign_key, reason, json.loads(row)[foreign_key.split(".")[1]])
        for foreign_key, reason, row in violations
    ]
    assert invalid_keys == [
        ("course.instructor_id", "unknown_key", 99),
        ("enrollment.course_id", "unknown_key", "XXX999"),
        ("enrollment.roll_no", "unknown_key", 7),
        ("enrollment.roll_no", "unknown_key", 9),
        ("student.dept_id", "null_key", None),
    ]


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_student_estimates_are_exact_for_small_courses(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT course_id, count(*), count(DISTINCT roll_no) FROM enrollment
        WHERE roll_no IS NOT NULL AND course_id IN (SELECT code FROM course)
        GROUP BY ROLLUP (course_id)
    """
    assert_rows(
        approx_students_per_course(spark, data_dir),
        sql_rows(data_dir, exact_counts_sql),
    )


def test_large_student_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    course_df = create_small_dataframe(spark, [("0",), ("1",)], "code STRING")
    enrollment_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS roll_no", "string(id % 2) course_id"
    )

    def collect_estimates(df):
        return rows(
            academic.approx_students_per_course(course_df, df).select(
                "code", "students"
            )
        )

    baseline = collect_estimates(enrollment_df)
    assert [student_count for _, student_count in baseline] == pytest.approx(
        [100_000] * 3, rel=0.05
    )
    assert (
        collect_estimates(enrollment_df.union(enrollment_df).repartition(3)) == baseline
    )
    assert collect_estimates(enrollment_df.coalesce(1)) == baseline
