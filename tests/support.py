"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from nestweave.frames import create_small_dataframe
from nestweave.operators.nesting import MAX_ENTRIES_SETTING
from nestweave.operators.skew import MIN_ROWS_SETTING
from nestweave.schemas import TABLES

# Force large-scale code paths on small inputs: no broadcast joins, salted keys, chunked arrays.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_ROWS_SETTING: 4,
    MAX_ENTRIES_SETTING: 3,
}


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def edge_table(spark, edges) -> DataFrame:
    return create_small_dataframe(spark, list(edges), "src BIGINT, dst BIGINT")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total number of shuffle records its jobs write."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has the expected rows, ignoring order and float rounding error."""
    _assert_rows_equal(rows(df), [tuple(row) for row in expected])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def read_non_null_edges(data_dir: str, table: str) -> list[tuple]:
    """Return the edges whose ``src`` and ``dst`` are both non-null."""
    return sql_rows(data_dir, f"FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL")


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def write_tables(folder, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot change row order."""
    values = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    exact_key = [
        (1, 0) if value is None or type(value) is float else (0, value)
        for value in values
    ]
    return exact_key, [
        f"{value:.6e}" if type(value) is float else "" for value in values
    ]


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
