"""Numeric expressions that are deterministic regardless of row order, partitioning or retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    rint,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53
_FIXED_POINT_SCALE = 2.0**20
_COMPARISON_DECIMALS = 9
_ROUNDING_EPSILON = 1e-14


def hash_uniform(*keys: Column | str | int) -> Column:
    """Hash columns and integer seeds to a deterministic pseudorandom value in [0, 1)."""
    hashed = xxhash64(*(lit(key) if isinstance(key, int) else key for key in keys))
    return shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS


def stable_sum(value: Column) -> Column:
    """Compute an order-independent fixed-point sum with about six decimal places of precision."""
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE


def round_for_comparison(value: Column) -> Column:
    """Round a value between 0 and 1 to nine decimal places for ranking and threshold checks.

    A small epsilon is added first so that halfway cases round up regardless of summation order.
    """
    scale = 10.0**_COMPARISON_DECIMALS
    return floor((value + _ROUNDING_EPSILON) * scale + 0.5) / scale


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))
