"""Strict parsing of ids in CSV and JSON text. Malformed input becomes null and is never coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_ID_PATTERN = r"\A[+-]?[0-9]+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_text_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, or return null if invalid or out of range."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("long"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` from ``text``, or return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and accepted only if the second and final element is a sentinel hashed from the text.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":'), sentinel, lit("}]}"))
    schema = f"items ARRAY<STRUCT<{fields}, _end STRING>>, corrupt STRING"

    def unwrap(parsed: Column) -> Column:
        has_sentinel = get(parsed["items"], 1)["_end"] == sentinel.cast("string")
        is_valid = (
            parsed["corrupt"].isNull() & (size(parsed["items"]) == 2) & has_sentinel
        )
        return when(is_valid, get(parsed["items"], 0))

    # Bind the parse result through a single-element array so the text is parsed only once.
    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def parse_json_id(value: Column) -> Column:
    """Cast a variant to a long, or return null unless it is an unquoted 64-bit integer."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def parse_json_ids(value: Column) -> Column:
    """Parse a variant as an array of ids. A missing or null value becomes an empty array."""
    variant_type = coalesce(schema_of_variant(value), lit("VOID"))
    ids = value.try_cast("array<long>")
    is_id_list = variant_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & ~exists(
        ids, isnull
    )
    return when(variant_type == "VOID", array()).when(is_id_list, ids)
