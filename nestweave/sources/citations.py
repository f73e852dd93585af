"""Citation records as JSON lines: ``{"paper": 12, "reference": [7, 9]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nestweave.functions.parsing import parse_json_id, parse_json_ids, parse_json_object
from nestweave.sources.lines import Delivery, require_valid

# VARIANT preserves each value's JSON type, which distinguishes "12" and 12.0 from 12.
RECORD_SCHEMA = "paper VARIANT, reference VARIANT"


def parse_citations(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``line`` column, adding ``valid``, ``paper`` and ``reference`` columns.

    A valid line is a JSON object whose ``paper`` is a 64-bit integer and whose ``reference`` is
    absent, null or an array of such integers. Other keys are ignored, and duplicate keys use the
    last value. Invalid lines yield nulls, or raise ``InvalidLineError`` if ``strict`` is set.
    """
    record = col("_record")
    typed = lines.withColumn(
        "_record", parse_json_object(col("line"), RECORD_SCHEMA)
    ).withColumns(
        {
            "paper": parse_json_id(record.paper),
            "reference": parse_json_ids(record.reference),
        }
    )
    is_valid = col("paper").isNotNull() & col("reference").isNotNull()
    parsed = typed.select(
        *lines.columns,
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in ("paper", "reference")),
    )
    return require_valid(parsed) if strict else parsed


def read_citations(
    spark: SparkSession, source: str | Delivery, strict: bool = False
) -> DataFrame:
    """Read and parse a delivery's JSON-lines files."""
    return parse_citations(Delivery.of(source).lines(spark).drop("split_start"), strict)
