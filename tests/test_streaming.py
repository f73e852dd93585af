"""Tests for exactly-once stream processing across restarts. The malformed lines are synthetic test data."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nestweave.frames import create_small_dataframe
from nestweave.jobs.academic import current_instructors
from nestweave.schemas import TABLES
from nestweave.sources.running import IncrementalAggregate
from nestweave.sources.store import Store
from nestweave.streaming import academic, citations, sink, social
from nestweave.streaming.sink import read_parquet_stream
from tests import brute_force
from tests.awkward_tables import make_timestamp
from tests.support import rows, settings


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a streaming job on all available data and opens its store."""

    def run_job(job, table_name, new_rows, **kwargs):
        input_path = str(tmp_path / "inbox")
        store_path = str(tmp_path / "store")
        if new_rows:
            create_small_dataframe(spark, new_rows, TABLES[table_name]).write.mode(
                "append"
            ).parquet(input_path)
        job(
            read_parquet_stream(spark, input_path, TABLES[table_name]),
            store_path,
            **kwargs
        ).awaitTermination()
        return Store.open(spark, store_path)

    return run_job


def edge_lines(*lines):
    return [
        ("f", line_no, False, make_timestamp(1), line)
        for line_no, line in enumerate(lines, 1)
    ]


def degrees(store):
    return rows(social.DEGREES.read(store).select("id", "degree"))


def test_batch_interrupted_before_commit_is_applied_on_restart(deliver, stop_at):
    deliver(social.track_degrees, "edge_lines", edge_lines("1,2"))
    stop_at("_versions")
    with pytest.raises(StreamingQueryException):
        deliver(social.track_degrees, "edge_lines", edge_lines("1,1", "1;2"))
    store = deliver(social.track_degrees, "edge_lines", [])
    assert degrees(store) == [(1, 3), (2, 1)]
    assert rows(store.read("feed_quarantine").select("line_no", "line")) == [(2, "1;2")]


def test_batch_interrupted_after_commit_is_not_reapplied(deliver, monkeypatch):
    original_commit = Store.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_then_fail)
        deliver(social.track_degrees, "edge_lines", edge_lines("1,2"))
    store = deliver(social.track_degrees, "edge_lines", edge_lines("2,3"))
    assert degrees(store) == [(1, 1), (2, 2), (3, 1)]


@pytest.mark.parametrize("lost", ["_streams", "_versions"])
def test_stream_fails_on_checkpoint_store_mismatch(deliver, tmp_path, lost):
    deliver(social.track_degrees, "edge_lines", edge_lines("1,2"))
    (tmp_path / "store" / lost).rename(tmp_path / "set aside")
    with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
        deliver(social.track_degrees, "edge_lines", edge_lines("8,9"))


def test_incremental_aggregate_compacts_only_when_exceeding_max_parts(spark, tmp_path):
    aggregate = IncrementalAggregate(
        "totals", "id BIGINT, total BIGINT", {"total": F.sum}, max_parts=3
    )
    store = Store.open(spark, str(tmp_path))
    part_counts = []
    for count in range(1, 6):
        changes = aggregate.add(store, spark.range(2).withColumn("total", lit(1)))
        store = store.commit(changes.replace, changes.append)
        part_counts.append(len(store.folders("totals")))
        assert rows(aggregate.read(store)) == [(0, count), (1, count)]
    assert part_counts == [1, 2, 3, 1, 2]


def test_appended_tables_are_compacted_at_folder_limit(deliver, monkeypatch):
    monkeypatch.setattr(sink, "MAX_FOLDERS", 1)
    deliver(social.track_degrees, "edge_lines", edge_lines("first"))
    store = deliver(social.track_degrees, "edge_lines", edge_lines("second"))
    assert len(store.folders("feed_quarantine")) == 1
    assert rows(store.read("feed_quarantine").select("line")) == [
        ("first",),
        ("second",),
    ]


def test_late_record_updates_first_seen_time_without_duplicating_edge(deliver):
    line = '{"paper": 1, "reference": [2]}'
    deliver(
        citations.upsert_citations,
        "citation_lines",
        [(1, make_timestamp(9), line), (2, make_timestamp(9), "{")],
    )
    late_rows = [(3, make_timestamp(2), line), (4, make_timestamp(2), '{"paper": 7}')]
    store = deliver(citations.upsert_citations, "citation_lines", late_rows)
    assert rows(store.read("vertices")) == [(1,), (2,), (7,)]
    assert rows(store.read("edges")) == [(1, 2)]
    assert rows(store.read("feed_quarantine").select("line_id", "line")) == [(2, "{")]
    (first_seen_row,) = citations.FIRST_SEEN_CITATIONS.read(store).collect()
    assert first_seen_row.first_fetched_at.timestamp() == make_timestamp(2).timestamp()


def test_feed_dates_use_utc_regardless_of_session_time_zone(spark, deliver):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        store = deliver(
            citations.monitor_feed,
            "citation_lines",
            [(1, make_timestamp(3, hour=23), None)],
        )
    assert rows(store.read("feed_health")) == [(date(2024, 9, 3), 1, 1, 0)]


def test_enrollments_in_unknown_courses_are_quarantined(spark, deliver):
    course_df = create_small_dataframe(spark, [("A",), ("A",)], "code STRING")
    enrollments = [(1, "A", None), (2, "B", "2024-1"), (3, None, "2024-1")]
    store = deliver(
        academic.count_enrollments, "enrollment", enrollments, course=course_df
    )
    assert rows(store.read("enrollment_counts")) == [("A", None, 1)]
    unmatched_df = store.read("unmatched").select("roll_no", "problem")
    assert rows(unmatched_df) == [(2, "unknown_key"), (3, "null_key")]


def test_update_batch_does_not_rewrite_instructors_table(spark, deliver, tmp_path):
    instructors_df = create_small_dataframe(
        spark, [(id, "old", 1) for id in range(50)], TABLES["instructor"]
    )
    initial_store = Store.open(spark, str(tmp_path / "store")).create(
        instructors=instructors_df
    )
    updates = [
        (1, 7, "new", None, make_timestamp(1)),
        (2, 99, "unknown", None, make_timestamp(1)),
    ]
    store = deliver(academic.apply_instructor_updates, "instructor_updates", updates)
    assert store.folders("instructors") == initial_store.folders("instructors")
    assert store.read("instructor_changes").count() == 1
    assert rows(current_instructors(store).where("name != 'old'")) == [(7, "new", 1)]


def test_components_are_persisted_and_merged_across_batches(deliver):
    def get_component_labels(store):
        return dict(rows(social.stored_components(store).select("id", "component")))

    store = deliver(social.track_components, "social_edges", [(5, 6), (7, 8), (9, 9)])
    assert get_component_labels(store) == {5: 5, 6: 5, 7: 7, 8: 7, 9: 9}
    store = deliver(social.track_components, "social_edges", [(6, 1), (1, 8)])
    assert get_component_labels(store) == {1: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 9}


def test_edge_batches_write_only_deltas_until_compaction(deliver, monkeypatch):
    monkeypatch.setattr(social, "MAX_PARTS", 3)
    star_edges = [
        (centre, centre + leaf) for centre in (100, 200, 300) for leaf in range(1, 50)
    ]
    seen_edges, snapshots = [], []
    for batch in (star_edges, [(210, 310)], [(320, 120)], [(7, 330), (8, 8)]):
        seen_edges += batch
        snapshots.append(deliver(social.track_components, "social_edges", batch))
        component_rows = rows(social.stored_components(snapshots[-1]))
        assert {
            id: component for id, component, _ in component_rows
        } == brute_force.components(seen_edges)
        assert sum(edge_count for *_, edge_count in component_rows) == len(seen_edges)
    assert snapshots[2].added_since(snapshots[0], "components").count() == 4
    assert rows(snapshots[2].read("component_merges")) == [(200, 100), (300, 100)]
    assert len(snapshots[3].folders("components")) == 1 and not snapshots[3].folders(
        "component_merges"
    )
