"""Edge lists as CSV lines, with or without headers.

Fields are split on commas, without quoting or trimming. A line is a valid edge if both its ``src``
and ``dst`` fields are 64-bit integers. Spark's CSV reader is not used because it applies one header
to all files and skips empty lines silently.

The readers scan the files once and materialize the result, keeping raw text only for invalid lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    find_in_set,
    get,
    lit,
    split,
    when,
    xxhash64,
)

from nestweave.functions.parsing import parse_text_id
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch
from nestweave.sources.lines import Delivery, require_valid, clear_valid_line_text


def parse_headerless(lines: DataFrame) -> DataFrame:
    """Parse the first two fields of each ``line``, adding ``valid``, ``src`` and ``dst``."""
    return _parse_endpoints(lines, lit(1), lit(2))


def parse_with_headers(
    lines: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Add ``valid``, ``src`` and ``dst`` to the data lines in ``(file_name, line_no, line)``.

    Each file's header (line 1) gives the positions of the ``src`` and ``dst`` columns. If the
    header is missing or lacks either column, all lines of the file are invalid.
    """
    is_header = col("line_no") == 1
    layouts = lines.where(is_header).select(
        "file_name",
        _field_position(src).alias("_src_at"),
        _field_position(dst).alias("_dst_at"),
    )
    layouts = scratch.materialize_if_large(layouts, "layouts")
    return _parse_by_layout(
        lookup_join(lines.where(~is_header), layouts, "file_name", "left")
    )


def read_edges_headerless(
    spark: SparkSession, source: str | Delivery, strict: bool = False
) -> DataFrame:
    """Read and parse a delivery's headerless files. If ``strict``, raise on an invalid line."""
    parsed = parse_headerless(Delivery.of(source).lines(spark).drop("split_start"))
    materialized = scratch.materialize(clear_valid_line_text(parsed), "edges")
    return require_valid(materialized) if strict else materialized


def read_edges_csv(
    spark: SparkSession, source: str | Delivery, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Read and parse a delivery's CSV files, using each file's own header."""
    delivery = Delivery.of(source)
    layouts = delivery.first_lines(spark).select(
        "file_name",
        xxhash64("line").alias("_header"),
        _field_position(src).alias("_src_at"),
        _field_position(dst).alias("_dst_at"),
    )
    layouts = scratch.materialize_if_large(layouts, "layouts")
    parsed = _parse_by_layout(
        lookup_join(delivery.lines(spark), layouts, "file_name", "left")
    )
    matches_header = (col("split_start") == 0) & (xxhash64("line") == col("_header"))
    flagged = clear_valid_line_text(
        parsed.withColumn("_header", matches_header).drop("split_start")
    )
    return _drop_headers(scratch.materialize(flagged, "edges")).drop("_header")


def valid_edges(parsed: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` for each valid line, with a weight of 1."""
    return parsed.where("valid").select("src", "dst", lit(1.0).alias("weight"))


def _field_position(name: str) -> Column:
    """Return the 1-based position of the first header field called ``name``, or 0 if absent."""
    return find_in_set(lit(name), col("line"))


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop one occurrence of each file's header line, keeping any duplicates.

    Matching on text rather than row number makes the result independent of input splits.
    """
    counts = lines.where("_header").groupBy(lines.columns).count()
    duplicates = explode(array_repeat(lit(0), (col("count") - 1).cast("int")))
    return lines.where("NOT _header").union(
        counts.withColumn("copy", duplicates).select(lines.columns)
    )


def _parse_by_layout(lines: DataFrame) -> DataFrame:
    return _parse_endpoints(lines, col("_src_at"), col("_dst_at")).drop(
        "_src_at", "_dst_at"
    )


def _parse_endpoints(lines: DataFrame, src_pos: Column, dst_pos: Column) -> DataFrame:
    fields = split("line", ",")
    endpoints = lines.withColumns(
        {
            "src": parse_text_id(get(fields, src_pos - 1)),
            "dst": parse_text_id(get(fields, dst_pos - 1)),
        }
    )
    is_valid = col("src").isNotNull() & col("dst").isNotNull()
    return endpoints.select(
        *lines.columns,
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in ("src", "dst")),
    )
