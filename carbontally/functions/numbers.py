"""Numeric expressions that preserve precision and handle edge cases without raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and both infinities, null for null."""
    return F.abs(value) < float("inf")


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(when(is_finite(value), as_column(value))), lit(0.0))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fractional part of a double of any magnitude."""
    return value - value % 1


def as_int32(value: Column) -> Column:
    """Cast an integer-valued double to bigint, returning null outside the signed 32-bit range."""
    return when(value.between(INT32_MIN, INT32_MAX), value.try_cast("long"))


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rate_per_second(count: Column, elapsed_micros: Column) -> Column:
    """Return events per second using exact integer division, or null unless the elapsed time is positive."""
    scaled = count.cast("decimal(20,0)") * 1_000_000
    return when(
        elapsed_micros > 0,
        call_function("div", scaled, elapsed_micros.cast("decimal(20,0)")),
    )


def deterministic_randint(
    upper_bound: Column | int, seed: Column | int, salt: str, *key_columns: Column | str
) -> Column:
    """Return a uniform integer in ``[0, upper_bound)`` by hashing the seed, salt and key columns.

    Unlike ``rand``, the result is stable across partitioning changes and task retries.
    Different ``salt`` values produce independent results.
    """
    return pmod(xxhash64(lit(seed), lit(salt), *key_columns), lit(upper_bound))
