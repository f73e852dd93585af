import os

import pytest

from nestweave.session import build_session
from nestweave.sources import files, scratch
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    LARGE_SCALE_CONF,
    SimulatedJobKill,
    physical_plan,
    settings,
    write_tables,
)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.clear(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the physical plan of every table saved during a test."""
    plans, original_write = [], files.write_parquet

    def write_spy(frame, path, **metrics):
        plans.append(physical_plan(frame))
        return original_write(frame, path, **metrics)

    monkeypatch.setattr(files, "write_parquet", write_spy)
    return plans


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate one job failure just before the first path containing a substring is published."""

    def inject_failure(path_substring: str) -> None:
        original_rename = files.rename
        pending_failures = [SimulatedJobKill(path_substring)]

        def failing_rename(spark, path, new_path):
            if path_substring in new_path and pending_failures:
                raise pending_failures.pop()
            original_rename(spark, path, new_path)

        monkeypatch.setattr(files, "rename", failing_rename)

    return inject_failure
