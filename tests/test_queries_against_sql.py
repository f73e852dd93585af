"""Compare each query that can be expressed in SQL against its reference SQL run in DuckDB."""

from collections import ChainMap
from concurrent.futures import ThreadPoolExecutor

import pytest

from nestweave.plans import (
    academic_sql,
    citations_sql,
    communities_sql,
    migration_sql,
    similarity_sql,
    social_sql,
    streams_sql,
)
from nestweave.plans.catalog import all_queries
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, physical_plan

QUERIES = all_queries()
SQL = ChainMap(
    *map(vars, (academic_sql, migration_sql, citations_sql, similarity_sql)),
    *map(vars, (social_sql, communities_sql, streams_sql)),
)
QUERIES_WITH_SQL = [name for name in QUERIES if name.upper() in SQL]
QUERIES_REQUIRING_PAPER = ["similar_papers", "similar_papers_local"]


def check(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    for forbidden_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python"):
        assert forbidden_operator not in plan
    assert_matches_sql(result_df, data_dir, SQL[name.upper()])


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit the selected comparisons to a thread pool, as small queries leave most cores idle."""
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward_at_scale": (large_scale_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(check, name, *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [
        (name, tables)
        for name in QUERIES_WITH_SQL
        for tables in ("sample", "awkward_at_scale")
    ]
    + [
        (name, "empty")
        for name in QUERIES_WITH_SQL
        if name not in QUERIES_REQUIRING_PAPER
    ],
)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_PAPER)
def test_paper_query_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(ValueError, match="neither cites nor is cited"):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in QUERIES_WITH_SQL + QUERIES_REQUIRING_PAPER
    ],
)
def test_approximate_and_model_queries_handle_empty_tables(spark, empty_dir, name):
    expected = {
        "approx_students_per_course": [(None, 0, 0)],
        "approx_transitivity": [(0, None)],
    }
    assert QUERIES[name](spark, empty_dir).collect() == expected.get(name, [])
