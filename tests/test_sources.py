"""Tests for readers, stores and scratch storage. The malformed lines are synthetic test data."""

import gzip
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from nestweave.frames import create_small_dataframe
from nestweave.schemas import TABLES
from nestweave.sources import edge_files, replay, scratch
from nestweave.sources.citations import parse_citations
from nestweave.sources.collections import read_collection, write_collection
from nestweave.sources.lines import InvalidLineError
from nestweave.sources.store import Store
from nestweave.sources.tables import (
    Partitioning,
    SchemaMismatchError,
    TableSource,
    conform_to_schema,
    read_table,
)
from tests.awkward_tables import CITATION_LINES
from tests.support import SimulatedJobKill, physical_plan, rows, settings


def reference_parse_line(line):
    def is_valid_id(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        record = json.loads(line, parse_constant=int)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(record, dict):
        return None, None
    cited_ids = [] if record.get("reference") is None else record["reference"]
    if (
        is_valid_id(record.get("paper"))
        and isinstance(cited_ids, list)
        and all(map(is_valid_id, cited_ids))
    ):
        return record["paper"], cited_ids
    return None, None


def corrupt_line(line: str, rng: random.Random) -> str:
    position = rng.randrange(len(line) + 1)
    token = rng.choice([*"{}[],:\"'\\ \t.-+0e", "", "null", "NaN", "}]}", ',"paper":5'])
    return line[:position] + token + line[position + rng.choice([0, 0, 1, 2]) :]


def test_parse_citations_matches_standard_json_parser(spark):
    rng = random.Random(3)
    lines = CITATION_LINES + [
        corrupt_line(line or "", rng) for line in CITATION_LINES * 300
    ]
    parsed_df = parse_citations(
        create_small_dataframe(spark, [(line,) for line in lines], "line STRING")
    )
    for row in parsed_df.collect():
        assert (row.paper, row.reference) == reference_parse_line(row.line), row.line
        assert row.valid == (row.paper is not None)


def test_strict_mode_fails_on_invalid_line(spark, tmp_path):
    with pytest.raises(InvalidLineError, match="ibid"):
        parse_citations(
            create_small_dataframe(
                spark, [('{"paper": 1}',), ("ibid",)], "line STRING"
            ),
            True,
        )
    (tmp_path / "edges.csv").write_text("1,2\n3,4.5\n")
    with pytest.raises(InvalidLineError, match="4.5"):
        edge_files.read_edges_headerless(spark, str(tmp_path), strict=True)


def test_each_csv_file_uses_its_own_header_across_splits(spark, tmp_path):
    data = "".join(f"{i},{-i}\r\n" for i in range(1, 400))
    (tmp_path / "forward.csv").write_text("from,to\r\n" + data)
    (tmp_path / "backward.csv").write_text("to,from\r\n" + data + "to,from\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        parsed_df = edge_files.read_edges_csv(
            spark, str(tmp_path), src="from", dst="to"
        )
        edges = rows(edge_files.valid_edges(parsed_df))
        assert rows(parsed_df.where("NOT valid").select("line")) == [("to,from",)]
    assert edges == [(i, -i, 1.0) for i in range(-399, 400) if i]


def test_keeps_edge_identical_to_header(spark, tmp_path):
    (tmp_path / "numbered.csv").write_text("0,1\n0,1\n2,3\n0,1\n")
    parsed_df = edge_files.read_edges_csv(spark, str(tmp_path), src="0", dst="1")
    assert rows(parsed_df.select("src", "dst")) == [(0, 1), (0, 1), (2, 3)]


def test_files_with_headers_are_scanned_once_even_when_compressed(
    spark, tmp_path, saved_plans, at_scale
):
    (tmp_path / "one 100%.csv.gz").write_bytes(
        gzip.compress("\ufeffdst,src\n1,2\n".encode())
    )
    (tmp_path / "empty.csv").touch()
    parsed_df = edge_files.read_edges_csv(spark, str(tmp_path))
    assert rows(parsed_df.select("src", "dst")) == [(2, 1)]
    assert "".join([*saved_plans, physical_plan(parsed_df)]).count("FileScan text") == 1


def test_replay_splits_large_archived_file_into_chunks_with_header(spark):
    lines = [("big", 1, "dst,src"), *(("big", i, f"0,{i}") for i in range(2, 50))]
    archive_df = create_small_dataframe(
        spark, lines[::-1], "file_name STRING, line_no BIGINT, line STRING"
    )
    parsed_df = edge_files.read_edges_csv(
        spark, replay.as_headed_files(archive_df, "crawl", 10)
    )
    assert parsed_df.select("file_name").distinct().count() == 5
    assert rows(parsed_df.select("src", "dst")) == [(i, 0) for i in range(2, 50)]


def test_columns_are_mapped_by_position(spark):
    source_df = create_small_dataframe(
        spark, [(1, "Ada", 2, "x")], "`a.b` INT, dept_id STRING, c INT, d STRING"
    )
    conformed_df = conform_to_schema(source_df, TABLES["student"])
    assert conformed_df.dtypes == [
        ("roll_no", "bigint"),
        ("name", "string"),
        ("dept_id", "bigint"),
    ]
    assert rows(conformed_df) == [(1, "Ada", 2)]


@pytest.mark.parametrize("schema", ["a INT, b STRING", "a DOUBLE, b STRING, c INT"])
def test_rejects_incompatible_source_schema(spark, schema):
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(create_small_dataframe(spark, [], schema), TABLES["student"])


def test_filter_value_is_treated_as_literal_and_pushed_down(spark, awkward_dir):
    filtered_df = read_table(
        spark, TableSource(awkward_dir), "enrollment", where={"course_id": "NEW'1"}
    )
    assert "EqualTo(course_id,NEW'1)" in physical_plan(filtered_df)
    assert rows(filtered_df) == [(4, "NEW'1", "2024-1"), (4, "NEW'1", "2024-2")]


def test_tables_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "department.csv").write_text("number;title\n1;CSE\n")
    source = TableSource(str(tmp_path), "csv", {"header": "true", "sep": ";"})
    assert rows(read_table(spark, source, "department")) == [(1, "CSE")]


def test_json_reader_maps_fields_by_name_and_rejects_renamed_field(spark, tmp_path):
    (tmp_path / "student.json").write_text(
        '{"roll_no": 2021001, "name": "Ada", "dept_id": 7}'
    )
    (tmp_path / "instructor.json").write_text('{"id": 1}')
    (tmp_path / "department.json").write_text('{"id": 1, "title": "CSE"}')
    source = TableSource(str(tmp_path), "json")
    assert rows(read_table(spark, source, "student")) == [(2021001, "Ada", 7)]
    assert rows(read_table(spark, source, "instructor")) == [(1, None, None)]
    with pytest.raises(SchemaMismatchError, match="title"):
        read_table(spark, source, "department")


def test_jdbc_scan_infers_partition_bounds_and_sets_fetch_size(spark, monkeypatch):
    captured_options = []

    def fake_scan(source, spark, table):
        captured_options.append(source.reader_options(table))
        if table == "course":
            return create_small_dataframe(spark, [], TABLES["course"])
        return create_small_dataframe(spark, [(3, 90)], "low INT, high INT")

    monkeypatch.setattr(TableSource, "scan", fake_scan)
    read_table(spark, TableSource("jdbc:example:records", "jdbc"), "course")
    assert 'MIN("dept_id")' in captured_options[1]["dbtable"]
    partition_options = {
        "partitionColumn": "dept_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 32,
    }
    assert (
        captured_options[2].items() > {**partition_options, "fetchsize": 10_000}.items()
    )


def test_jdbc_scans_are_partitioned_by_range():
    partitioning = {"student": Partitioning("roll_no", 0, 1000, 16)}
    source = TableSource(
        "jdbc:example:records", "jdbc", {"fetchsize": "500"}, partitioning
    )
    assert source.reader_options("student") == {
        "url": "jdbc:example:records",
        "dbtable": "student",
        "fetchsize": "500",
        "partitionColumn": "roll_no",
        "lowerBound": 0,
        "upperBound": 1000,
        "numPartitions": 16,
    }
    assert "partitionColumn" not in source.reader_options("course")


def test_fields_missing_from_every_document_read_as_null(spark, tmp_path):
    schema = (
        "id BIGINT, dept_id BIGINT, courses ARRAY<STRUCT<code STRING, semester STRING>>"
    )
    documents_df = create_small_dataframe(
        spark, [(1, None, [{"code": "A"}]), (2, None, None)], schema
    )
    location = str(tmp_path / "instructors")
    write_collection(documents_df, location)
    assert read_collection(spark, location).columns == ["courses", "id"]
    assert rows(read_collection(spark, location, expected=schema)) == rows(documents_df)
    with pytest.raises(FileExistsError):
        write_collection(documents_df, location)


def test_interrupted_commit_preserves_previous_version(spark, tmp_path, stop_at):
    initial_store = Store.open(spark, str(tmp_path)).create(
        a=spark.range(2), b=spark.range(1)
    )
    stop_at("_versions")
    with pytest.raises(SimulatedJobKill):
        initial_store.commit({"a": spark.range(5)}, {"b": spark.range(1)})
    assert rows(Store.open(spark, str(tmp_path)).sizes()) == [("a", 2), ("b", 1)]
    initial_store.commit({"a": spark.range(5)}, {"b": spark.range(1)})
    assert rows(Store.open(spark, str(tmp_path)).sizes()) == [("a", 5), ("b", 2)]
    assert rows(initial_store.sizes()) == [("a", 2), ("b", 1)]


def test_store_opens_latest_version_and_rejects_stale_writers(spark, tmp_path):
    stale_store = store = Store.open(spark, str(tmp_path))
    for count in range(1, 10):
        store = store.commit(notes={"count": count})
        assert Store.open(spark, str(tmp_path)).notes == {"count": count}
    with pytest.raises(FileExistsError):
        stale_store.commit(notes={"count": 0})
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_finds_new_rows_in_small_batch_without_shuffling_stored_table(spark, tmp_path):
    store = Store.open(spark, str(tmp_path)).create(ids=spark.range(5, 20_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        new_rows_df = store.missing("ids", spark.range(3, 8), "id")
        assert "LeftSemi, BuildRight" in physical_plan(new_rows_df)
        assert rows(new_rows_df) == [(3,), (4,)]


def test_scratch_uses_checkpoint_dir_and_clears_only_its_own_tables(spark, tmp_path):
    (tmp_path / "other job").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            state_df = scratch.iterate_with_checkpoints(
                spark.range(1), lambda df: df.selectExpr("id + 1 id"), 12, "n"
            )
            assert rows(state_df) == [(12,)]
            with scratch.scope(spark):
                scratch.materialize(spark.range(1), "passing")
            assert len(list(Path(scratch.run_folder(spark)).iterdir())) == 1
            scratch.clear(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["other job"]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.run_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
