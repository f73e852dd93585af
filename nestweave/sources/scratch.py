"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These
tables survive executor loss and give Spark accurate sizes for choosing the next join strategy.
They are all stored in one per-process directory that is removed on exit.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from nestweave.frames import fits_broadcast
from nestweave.sources import files
from nestweave.sources.store import Store

STEPS_PER_SAVE = 5

_RUN = files.unique_name("nestweave")
_run_folders: dict[str, SparkSession] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="nestweave-")


def run_folder(spark: SparkSession) -> str:
    """Return the root directory for this process's scratch tables."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    run_dir = f"{root.rstrip('/')}/{_RUN}"
    _run_folders[run_dir] = spark
    return run_dir


@atexit.register
def _remove_run_folders() -> None:
    for run_dir, spark in _run_folders.items():
        with suppress(Py4JError, OSError):
            files.remove(spark, run_dir)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope_folder.get() or run_folder(spark)}/{files.unique_name(label)}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's scratch tables on exit. Intended for jobs that store their results."""
    scope_dir = new_folder(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        files.remove(spark, scope_dir)


def new_store(
    spark: SparkSession, location: str | None = None, **tables: DataFrame
) -> Store:
    """Create the given tables in a store at ``location``, defaulting to scratch space."""
    return Store.open(spark, location or new_folder(spark, "store")).create(**tables)


def clear(spark: SparkSession) -> None:
    """Remove this process's scratch tables now. DataFrames that depend on them become unusable."""
    files.remove(spark, run_folder(spark))


@dataclass(frozen=True)
class MaterializedTable:
    """A table in scratch space, with the metrics observed while it was written."""

    table: DataFrame
    rows: int
    metrics: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        files.remove(self.table.sparkSession, self._folder)


def save(
    frame: DataFrame,
    label: str,
    replaces: MaterializedTable | None = None,
    **metrics: Column,
) -> MaterializedTable:
    """Write ``frame`` to scratch space, computing the aggregate ``metrics`` during the write.

    The table passed as ``replaces`` is deleted once the write has succeeded.
    """
    spark = frame.sparkSession
    output_dir = new_folder(spark, label)
    observed_metrics = files.write_parquet(frame, output_dir, **metrics)
    if replaces:
        replaces.discard()
    table = spark.read.schema(frame.schema).parquet(output_dir)
    return MaterializedTable(
        table, observed_metrics.pop("rows"), observed_metrics, output_dir
    )


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to scratch space and read it back, so it is computed only once."""
    return save(frame, label).table


def materialize_if_large(frame: DataFrame, label: str) -> DataFrame:
    """Return ``frame``, materializing it if Spark estimates it is too large to broadcast.

    Spark assumes that a filter or an aggregation is about as large as its input. Materializing
    exposes the actual size, which often avoids shuffling the other side of a join.
    """
    return frame if fits_broadcast(frame) else materialize(frame, label)


@contextmanager
def temporary(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block."""
    materialized = save(frame, label)
    try:
        yield materialized.table
    finally:
        materialized.discard()


def iterate_with_checkpoints(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    iterations: int,
    label: str,
    on_reload: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``step_fn`` ``iterations`` times, checkpointing periodically and at the end.

    ``on_reload`` prepares checkpointed state for further steps, for example by repartitioning it.
    """
    checkpoint = None
    for completed in range(0, max(iterations, 1), STEPS_PER_SAVE):
        if checkpoint and on_reload:
            state = on_reload(state)
        for _ in range(min(STEPS_PER_SAVE, iterations - completed)):
            state = step_fn(state)
        checkpoint = save(state, label, replaces=checkpoint)
        state = checkpoint.table
    return state
