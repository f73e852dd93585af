"""Replay archived feeds by converting tables back into their original files or batches."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    nullif,
    pmod,
    regexp_extract,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
)

from nestweave.operators.skew import lookup_join
from nestweave.sources import files, scratch
from nestweave.sources.lines import Delivery

LINES_PER_FILE = 1_000_000

# An explicit line separator preserves carriage returns as part of the line.
_LINE_END = "\n"
# Prefix for escaped lines, which encode either null or hex-encoded text.
_ESCAPE = "\x1b"
_ESCAPED_NULL = f"{_ESCAPE}null"


@dataclass(frozen=True)
class Replay(Delivery):
    """Text files that reproduce an ``archive`` of ``(file_name, line_no, line)`` rows."""

    archive: DataFrame = field(kw_only=True)

    def decode(self, line: Column) -> Column:
        decoded = unhex(substr(nullif(line, lit(_ESCAPED_NULL)), lit(2)))
        return when(line.startswith(_ESCAPE), decoded.cast("string")).otherwise(line)

    def origins(self, lines: DataFrame) -> DataFrame:
        """Look up the archived rows for ``lines`` by text and, for files with headers, source file."""
        line_hash = md5(to_json(struct("line")))
        file_hash = regexp_extract("file_name", r"/file=(\w+)-\d+/[^/]*$", 1)
        lookup_keys = lines.select(concat(file_hash, line_hash).alias("key")).distinct()
        keyed_archive = self.archive.withColumn("key", concat("written_as", line_hash))
        matched = lookup_join(
            keyed_archive,
            scratch.materialize(lookup_keys, "rejected"),
            "key",
            "left_semi",
        )
        return matched.select("file_name", "line_no", "line")


def as_line_files(lines: DataFrame, name: str) -> Replay:
    """Write ``(file_name, line_no, line)`` rows as unordered text files in scratch space."""
    output_dir = scratch.new_folder(lines.sparkSession, "lines")
    lines.select(_escape_line()).write.text(output_dir, lineSep=_LINE_END)
    return Replay(
        output_dir, name, _LINE_END, archive=lines.withColumn("written_as", lit(""))
    )


def as_headed_files(
    lines: DataFrame, name: str, lines_per_file: int = LINES_PER_FILE
) -> Replay:
    """Write ``(file_name, line_no, line)`` rows as text files with line 1 as the header.

    Large files are split, repeating the header in each part, to spread the write across tasks.
    """
    is_header = col("line_no") == 1
    data_lines = lines.where(~is_header).select(
        "file_name",
        floor(col("line_no") / lines_per_file).alias("part"),
        "line_no",
        "line",
    )
    headers = (
        data_lines.select("file_name", "part")
        .distinct()
        .join(lines.where(is_header).select("file_name", "line"), "file_name", "left")
    )
    output_dir = scratch.new_folder(lines.sparkSession, "files")
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .select(
            concat_ws("-", md5("file_name"), "part").alias("file"), "line_no", "line"
        )
        .repartition("file")
        .sortWithinPartitions("file", asc_nulls_first("line_no"))
        .select("file", _escape_line())
        .write.partitionBy("file")
        .text(output_dir, lineSep=_LINE_END)
    )
    archive = data_lines.withColumn("written_as", md5("file_name"))
    return Replay(output_dir, name, _LINE_END, archive=archive)


def deliver_batches(df: DataFrame, count: int) -> Iterator[str]:
    """Deliver ``df`` to a new inbox directory in ``count`` hash-partitioned Parquet batches.

    Batches are not ordered by event time. Yields the inbox path after each batch.
    """
    spark = df.sparkSession
    staging_dir = scratch.new_folder(spark, "waiting")
    inbox = scratch.new_folder(spark, "inbox")
    batch_col = pmod(xxhash64(*df.columns), count)
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(staging_dir)
    files.make_folder(spark, inbox)
    for batch_id in range(count):
        if files.exists(spark, f"{staging_dir}/batch={batch_id}"):
            files.rename(
                spark, f"{staging_dir}/batch={batch_id}", f"{inbox}/delivery-{batch_id}"
            )
        yield inbox


def _escape_line() -> Column:
    """Escape lines that would not survive a round trip through a text file.

    A line feed would split the line, a leading BOM would be stripped, and null has no text form.
    """
    line = col("line")
    needs_escaping = (
        line.contains("\n") | line.startswith("\ufeff") | line.startswith(_ESCAPE)
    )
    escaped = when(needs_escaping, concat(lit(_ESCAPE), F.hex(line))).otherwise(line)
    return coalesce(escaped, lit(_ESCAPED_NULL))
