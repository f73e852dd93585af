"""Document collections in any format that Spark can read and write, such as JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from nestweave.sources import files


def write_collection(
    documents: DataFrame, location: str | None, format: str = "json", **options: str
) -> None:
    """Write a new collection, failing if it already exists. JSON output omits null fields.

    ``location`` is ``None`` for connectors that identify the collection through ``options``.
    """
    writer = documents.write.format(format).options(**options).mode("errorifexists")
    if location is None:
        writer.save()
    else:
        files.write_atomically(documents.sparkSession, location, writer.save)


def read_collection(
    spark: SparkSession,
    location: str | None,
    format: str = "json",
    schema: str | StructType | None = None,
    expected: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a collection. Without a ``schema``, the nested schema is inferred from all documents.

    Schema inference misses fields that are absent from every document. Any such fields in the
    ``expected`` DDL schema are added, at any nesting depth, and read as null.
    """
    reader = spark.read.format(format).options(**options)
    if schema is None and expected is not None:
        inferred = reader.option("dropFieldIfAllNull", True).load(location).schema
        schema = _add_missing_fields(inferred, StructType.fromDDL(expected))
    return reader.load(location, schema=schema)


def _add_missing_fields(inferred: DataType, expected: DataType | None) -> DataType:
    if isinstance(inferred, ArrayType) and isinstance(expected, ArrayType):
        return ArrayType(
            _add_missing_fields(inferred.elementType, expected.elementType)
        )
    if isinstance(inferred, StructType) and isinstance(expected, StructType):
        field_types = {field.name: field.dataType for field in expected}
        for field in inferred:
            field_types[field.name] = _add_missing_fields(
                field.dataType, field_types.get(field.name)
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    return inferred
