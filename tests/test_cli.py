"""End-to-end tests for each CLI command, from argument parsing to saved output."""

from itertools import count

import pytest

from nestweave.cli import main
from tests.support import assert_rows, rows


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_command(*args):
        output_path = str(tmp_path / f"result-{next(run_ids)}")
        main([*map(str, args), "--save", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_reports_run_on_migrated_json(run, awkward_dir, tmp_path):
    def run_on_json(command, *args):
        return run(command, *args, "--stored-as", "json")

    target = tmp_path / "collections"
    assert ("courses", 6, 19, 14) in rows(run_on_json("migrate", awkward_dir, target))
    assert rows(run_on_json("reconcile", awkward_dir, target)) == []
    assert rows(run_on_json("roster", target, "NEW'1").select("roll_no")) == [
        (4,),
        (4,),
    ]
    assert rows(run_on_json("class-size", target, "--instructor", 12)) == [
        (12, 0, 0, None)
    ]
    assert rows(run_on_json("department-courses", target, 3)) == [("cse101", "Lower")]
    assert run_on_json("students-per-department", target).count() == 5
    assert rows(run_on_json("taught-all-core", target, "--department", "cse")) == [
        (11,)
    ]
    assert rows(run_on_json("top-courses", target, "--count", 1)) == [
        (1, "CSE101", "Intro", 14)
    ]


def test_academic_commands(run, awkward_dir, tmp_path):
    target = tmp_path / "collections"
    assert run("audit", awkward_dir, target).count() == 6
    assert (
        run("migrate", awkward_dir, target, "--options", "mergeSchema=true").count()
        == 4
    )
    assert rows(run("roster", target, "NEW'1").select("roll_no")) == [(4,), (4,)]
    assert rows(run("class-size", target, "--instructor", 12)) == [(12, 0, 0, None)]
    assert rows(run("department-courses", target, 3)) == [("cse101", "Lower")]
    assert run("students-per-department", target).count() == 5
    assert rows(run("taught-all-core", target, "--department", "cse")) == [(11,)]
    assert rows(run("top-courses", target, "--count", 1)) == [
        (1, "CSE101", "Intro", 14)
    ]

    table_sizes_df = run("follow", "enrollments", f"{awkward_dir}/enrollment.*", target)
    assert {("enrollment_counts", 9), ("unmatched", 7)} < set(rows(table_sizes_df))


def test_citation_commands(run, tmp_path):
    input_path = tmp_path / "citations.json"
    graph_dir = tmp_path / "graph"
    input_path.write_text('{"paper": 1, "reference": [2, 3]}\n')
    table_sizes_df = run("load-citations", input_path, graph_dir, "--strict")
    assert rows(table_sizes_df) == [("edges", 2), ("quarantine", 0), ("vertices", 3)]
    assert_rows(
        run("similar-papers", input_path, 2, "--count", 1, "--graph", graph_dir),
        [(1, 3, 0.9)],
    )
    assert_rows(
        run("similar-papers", input_path, 2, "--count", 1, "--decay", 0.5),
        [(1, 3, 0.5)],
    )
    run("refresh-scores", graph_dir)
    assert_rows(run("table", graph_dir, "scores"), [(2, 3, 0.9)])


def test_social_commands(run, tmp_path):
    input_path = tmp_path / "edges.csv"
    input_path.write_text("src,dst\n1,2\n3,2\n")
    labels_df = run(
        "majority-communities", input_path, tmp_path / "majority", "--iterations", 1
    )
    assert rows(labels_df) == [(1, 2, 0), (2, 1, 0), (3, 2, 0)]
    community_sizes_df = run(
        "min-label-communities", input_path, tmp_path / "smallest", "--hops", 1
    )
    assert rows(community_sizes_df.select("label", "vertices")) == [(1, 2), (2, 1)]
    memberships_df = run(
        "diffuse-memberships", input_path, tmp_path / "majority", "--communities", 2
    )
    assert_rows(
        memberships_df.groupBy("id").sum("membership"), [(1, 1.0), (2, 1.0), (3, 1.0)]
    )
    table_sizes_df = run("merge-crawls", tmp_path / "graph", "--headerless", input_path)
    assert rows(table_sizes_df) == [("edges", 2), ("quarantine", 1)]


def test_query_command_prints_results(spark, awkward_dir, capsys):
    main(["query", "core_courses", awkward_dir])
    assert "CSE102" in capsys.readouterr().out
    with pytest.raises(ValueError, match="choose from"):
        main(["query", "unknown", awkward_dir])
