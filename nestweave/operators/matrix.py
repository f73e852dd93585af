"""Sparse matrices in COO format ``(i, j, value)``. Missing entries are 0; indices are any ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nestweave.operators.skew import balanced_join


def matrix_transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.select(col("j").alias("i"), col("i").alias("j"), "value")


def matrix_scale(matrix: DataFrame, factor: float) -> DataFrame:
    """Multiply every entry by a scalar."""
    return matrix.select("i", "j", (col("value") * factor).alias("value"))


def align_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Align entries from either matrix as ``(i, j, left, right)`` for element-wise arithmetic."""
    entries = left.select(
        "i", "j", col("value").alias("left"), lit(0).alias("right")
    ).union(right.select("i", "j", lit(0), "value"))
    return entries.groupBy("i", "j").agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )


def matrix_add(left: DataFrame, right: DataFrame, sign: int = 1) -> DataFrame:
    """Add two matrices, or subtract with ``sign=-1``. Zero results are kept as explicit entries."""
    value = col("left") + sign * col("right")
    return align_matrices(left, right).select("i", "j", value.alias("value"))


def matrix_multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices, splitting dense columns and rows across tasks to avoid skew."""
    terms = balanced_join(
        left.select("i", col("j").alias("k"), col("value").alias("left")),
        right.select(col("i").alias("k"), "j", col("value").alias("right")),
        "k",
    )
    return terms.groupBy("i", "j").agg(F.sum(col("left") * col("right")).alias("value"))


def matrix_unit_diagonal(matrix: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace the diagonal with a 1 for each id; an empty matrix gives the identity."""
    diagonal_ids = ids.select(ids[0].alias("i")).distinct()
    identity = diagonal_ids.select("i", col("i").alias("j"), lit(1.0).alias("value"))
    return (
        matrix.select("i", "j", "value")
        .where(col("i") != col("j"))
        .unionByName(identity)
    )


def max_abs_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the maximum absolute element-wise difference as a single ``max_change`` row.

    Input columns are read by position as (row, column, value).
    """
    diff = matrix_add(
        left.toDF("i", "j", "value"), right.toDF("i", "j", "value"), sign=-1
    )
    return diff.agg(coalesce(F.max(F.abs("value")), lit(0.0)).alias("max_change"))
