"""Column expressions and row helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words, preserving order."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element of an array function in ``body``.
    """
    return transform(array(value), body)[0]


def group_key(*columns: str) -> Column:
    """Serialize the column values into a single null-safe join key."""
    return to_json(array([col(column).cast("string") for column in columns]))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null key that identifies a row by its id and content hash."""
    hash_inputs = [
        expr for column in content_columns for expr in (isnull(column), col(column))
    ]
    return concat_ws(":", F.hex(xxhash64(*hash_inputs)), col(id_column).cast("string"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions, and add ``columns`` alongside it."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias(ROW_COLUMN), *aliased_columns)


def unwrap_rows(df: DataFrame, updates: dict[str, Column] | None = None) -> DataFrame:
    """Restore the rows wrapped by ``wrap_rows``, adding or replacing the columns in ``updates``."""
    row = col(ROW_COLUMN)
    for name, column in (updates or {}).items():
        row = row.withField(name, column)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")
