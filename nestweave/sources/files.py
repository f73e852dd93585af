"""File operations using the Hadoop FileSystem resolved from the path and session configuration."""

import codecs
import posixpath
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_PARALLEL_READS = 16


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(label: str) -> str:
    """Return a file name with a UUID suffix to avoid collisions between runs."""
    return f"{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve_path(spark, path)
    return fs.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, target = _resolve_path(spark, path)
    fs.mkdirs(target)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only on paths generated and written by the current run."""
    fs, target = _resolve_path(spark, path)
    fs.delete(target, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    refuse_existing(spark, new_path)
    fs, source = _resolve_path(spark, path)
    if not fs.rename(source, _resolve_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def refuse_existing(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _resolve_path(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None
) -> list[bytes]:
    """Read the first line of each file as Spark's text reader would, decompressing if needed."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    apache = spark._jvm.org.apache
    open_file = apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    new_path = apache.hadoop.fs.Path
    new_text = apache.hadoop.io.Text
    new_reader = apache.hadoop.util.LineReader

    def read_first_line(path: str) -> bytes:
        stream = open_file(hadoop_conf, new_path(path))
        line = new_text()
        try:
            new_reader(stream, hadoop_conf, line_end and line_end.encode()).readLine(
                line
            )
            return bytes(line.copyBytes()).removeprefix(codecs.BOM_UTF8)
        finally:
            stream.close()

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return list(pool.map(read_first_line, paths))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, including on object stores."""

    def write(staging_path: str) -> None:
        fs, target = _resolve_path(spark, staging_path)
        stream = fs.create(target, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def write_parquet(frame: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write a new Parquet directory; return the row count (``rows``) and observed ``metrics``."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    frame.observe(observation, count("*").alias("rows"), *metric_cols).write.parquet(
        path
    )
    return dict(observation.get)


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], Any]
) -> Any:
    """Create ``path`` atomically and return the result of ``write``.

    ``write`` writes to a hidden sibling staging path, which is then renamed. An interrupted run
    does not create ``path``, so it can be retried. An existing ``path`` is never overwritten.
    """
    refuse_existing(spark, path)
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), unique_name("_draft")
    )
    result = write(staging_path)
    rename(spark, staging_path, path)
    return result
