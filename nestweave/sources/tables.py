"""Read relational tables from files or over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StructType

from nestweave.schemas import TABLES

# Without a fetch size, some databases send the entire result set at once.
JDBC_FETCH_SIZE = 10_000
JDBC_CONNECTIONS = 32


class SchemaMismatchError(ValueError):
    """Raised when a source does not match its declared schema."""


@dataclass(frozen=True)
class Partitioning:
    """Splits a JDBC scan into parallel range queries. Rows outside the bounds are read too."""

    column: str
    lower: int
    upper: int
    partitions: int


@dataclass(frozen=True)
class TableSource:
    """A source of tables: a directory of ``<table>.<format>``, or a URL for the ``jdbc`` format.

    A JDBC table without ``partitioning`` is split into ``connections`` ranges on its first integer
    column, using the minimum and maximum queried from the database as bounds.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitioning: Mapping[str, Partitioning] = field(default_factory=dict)
    connections: int = JDBC_CONNECTIONS

    def reader_options(self, table: str) -> dict[str, Any]:
        """Return the Spark reader options for a table."""
        if self.format != "jdbc":
            return {**self.options, "path": f"{self.location}/{table}.{self.format}"}
        options = {"fetchsize": JDBC_FETCH_SIZE, **self.options}
        options.update(url=self.location, dbtable=table)
        if partition_spec := self.partitioning.get(table):
            options.update(
                partitionColumn=partition_spec.column,
                lowerBound=partition_spec.lower,
                upperBound=partition_spec.upper,
                numPartitions=partition_spec.partitions,
            )
        return options

    def scan(
        self, spark: SparkSession, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table with the source's schema, or in FAILFAST mode with the given ``schema``."""
        reader = spark.read.format(self.format).options(**self.reader_options(table))
        return reader.load(schema=schema, mode="FAILFAST") if schema else reader.load()


def read_table(
    spark: SparkSession,
    source: TableSource,
    table: str,
    schema: StructType | None = None,
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, applying any equality filters in ``where``.

    Columns are mapped by position, except for JSON fields, which are unordered and mapped by name.
    Extra columns are dropped. Filter values are pushed down as literals, not interpolated into SQL.
    """
    schema = schema or TABLES[table]
    if source.format == "json":
        df = _scan_json(spark, source, table, schema)
    elif source.format == "csv":
        df = _scan_csv(spark, source, table, schema)
    elif source.format == "jdbc" and table not in source.partitioning:
        df = _with_inferred_partitioning(spark, source, table).scan(spark, table)
    else:
        df = source.scan(spark, table)
    df = conform_to_schema(df, schema)
    for column, value in (where or {}).items():
        df = df.where(col(column) == lit(value))
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the leading columns to match ``schema`` by position, dropping the rest.

    Raises ``SchemaMismatchError`` if there are too few columns or one cannot be cast losslessly.
    """
    if len(df.columns) < len(schema):
        raise SchemaMismatchError(
            f"expected columns for {schema.names}, found only {df.columns}"
        )
    for actual, expected in zip(df.schema, schema):
        if not _can_widen_to(actual.dataType, expected.dataType):
            raise SchemaMismatchError(
                f"expected {expected.simpleString()}, not {actual.simpleString()}"
            )
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.select(
        [
            col(f"_{i}").cast(target.dataType).alias(target.name)
            for i, target in enumerate(schema)
        ]
    )


def _scan_json(
    spark: SparkSession, source: TableSource, table: str, schema: StructType
) -> DataFrame:
    """Read JSON. An entirely absent field is null, or an error if extra fields suggest a rename."""
    df = source.scan(spark, table, schema)
    if any(df.where(df[name].isNotNull()).isEmpty() for name in schema.names):
        actual = set(source.scan(spark, table).columns)
        expected = set(schema.names)
        if expected - actual and actual - expected:
            raise SchemaMismatchError(
                f"expected the fields {schema.names}, found {sorted(actual)}"
            )
    return df


def _scan_csv(
    spark: SparkSession, source: TableSource, table: str, schema: StructType
) -> DataFrame:
    """Read CSV, validating each row during parsing because the format has no type information."""
    padded_schema = StructType(list(schema))
    for i in range(len(schema), len(source.scan(spark, table).columns)):
        padded_schema.add(f"_further_{i}", "string")
    return source.scan(spark, table, padded_schema)


def _with_inferred_partitioning(
    spark: SparkSession, source: TableSource, table: str
) -> TableSource:
    """Return a source that partitions ``table`` on its first integer column, unless all null."""
    schema = source.scan(spark, table).schema
    partition_col = next(
        (
            column.name
            for column in schema
            if _can_widen_to(column.dataType, LongType())
        ),
        None,
    )
    if partition_col is None:
        raise ValueError(
            f"{table} has no integer column to split its scan by; give a Partitioning"
        )
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(source.location)
    quoted_col = dialect.quoteIdentifier(partition_col)
    bounds_query = f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}) bounds"
    lower, upper = source.scan(spark, bounds_query).first()
    if lower is None:
        return source
    partition_spec = Partitioning(
        partition_col, int(lower), int(upper), source.connections
    )
    return replace(source, partitioning={table: partition_spec})


def _can_widen_to(from_type: DataType, to_type: DataType) -> bool:
    if isinstance(to_type, LongType):
        decimal_fits_long = (
            isinstance(from_type, DecimalType)
            and not from_type.scale
            and from_type.precision < 19
        )
        return decimal_fits_long or isinstance(from_type, IntegralType)
    return from_type.simpleString() == to_type.simpleString()


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a Parquet table whose column names already match the declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")
