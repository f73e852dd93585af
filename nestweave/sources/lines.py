"""Raw text file ingestion and invalid line handling.

Parsers keep every input line and add a ``valid`` column, so that no line is silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from nestweave.frames import create_small_dataframe
from nestweave.sources import files
from nestweave.sources.store import Store


class InvalidLineError(ValueError):
    """A line could not be parsed in strict mode."""


@dataclass(frozen=True)
class Delivery:
    """A batch of text files under ``path``, delimited by ``line_end`` (default: LF, CR or CRLF).

    ``name`` identifies the delivery in the quarantine table regardless of file location, and
    defaults to the path. Every function that accepts a delivery also accepts a plain path.
    """

    path: str
    name: str | None = None
    line_end: str | None = None

    @staticmethod
    def of(source: str | Delivery) -> Delivery:
        return source if isinstance(source, Delivery) else Delivery(source)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``(file_name, line, split_start)`` for each line.

        Large files are read in splits; ``split_start`` is the byte offset of the line's split.
        """
        raw_df = spark.read.text(
            self.path, lineSep=self.line_end, recursiveFileLookup=True
        )
        return raw_df.select(
            col("_metadata.file_path").alias("file_name"),
            self.decode(col("value")).alias("line"),
            col("_metadata.file_block_start").alias("split_start"),
        )

    def first_lines(self, spark: SparkSession) -> DataFrame:
        """Read only the first line of each file that Spark lists, as ``(file_name, line)``."""
        files_df = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        paths = dict(files_df.select("_metadata.file_path", "path").collect())
        raw_lines = files.first_lines(spark, list(paths.values()), self.line_end)
        df = create_small_dataframe(
            spark, list(zip(paths, raw_lines)), "file_name STRING, line BINARY"
        )
        return df.withColumn("line", self.decode(col("line").cast("string")))

    def decode(self, line: Column) -> Column:
        """Decode a raw line. The default implementation returns it unchanged."""
        return line

    def origins(self, lines: DataFrame) -> DataFrame:
        """Return ``(file_name, line_no, line)``; ``line_no`` is null because split scans lack it."""
        basename = substring_index("file_name", "/", -1).alias("file_name")
        return lines.select(basename, lit(None).cast("long").alias("line_no"), "line")


def require_valid(parsed: DataFrame) -> DataFrame:
    """Return ``parsed`` if all lines are valid, otherwise raise ``InvalidLineError``."""
    invalid_row = parsed.where(~col("valid")).select("line").first()
    if invalid_row is not None:
        raise InvalidLineError(f"invalid line: {invalid_row.line!r}")
    return parsed


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows to reduce the cost of materializing the result."""
    return parsed.withColumn("line", when(~col("valid"), col("line")))


def find_new_rejects(
    parsed: DataFrame, source: str | Delivery, store: Store
) -> DataFrame:
    """Return a delivery's invalid lines that are not yet in the store's ``quarantine`` table.

    The columns are ``(delivery, file_name, line_no, line, copies, reject_id)``, where ``reject_id``
    is a hash of the first four.
    """
    delivery = Delivery.of(source)
    origins = delivery.origins(parsed.where(~col("valid")))
    tagged = origins.select(lit(delivery.name or delivery.path).alias("delivery"), "*")
    rejected = tagged.groupBy(tagged.columns).agg(count("*").alias("copies"))
    reject_id = sha2(to_json(struct(tagged.columns)), 256)
    return store.missing(
        "quarantine", rejected.withColumn("reject_id", reject_id), "reject_id"
    )
