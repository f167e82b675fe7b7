"""Ratios, rounding and sums that do not raise errors and keep monetary amounts exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.schemas import MONEY_TOTAL, SCORE

# Floating-point results smaller than this are treated as rounding error.
NOISE_FLOOR = 1e-9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is 0 or null."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def round_to_scale(value: Column | str, decimal_type: str = SCORE) -> Column:
    """Cast to a decimal type, rounding half away from zero. Return null on overflow."""
    return as_column(value).try_cast(decimal_type)


def exact_ratio(
    dividend: Column | str, divisor: Column | str, decimal_type: str = SCORE
) -> Column:
    """Divide two integers as decimals and round the result. Doubles would round ties inconsistently."""
    dtype = "decimal(19,0)"
    return round_to_scale(
        F.try_divide(as_column(dividend).cast(dtype), as_column(divisor).cast(dtype)),
        decimal_type,
    )


def rate(count: Column, total: Column) -> Column:
    """Return ``count / total`` to 4 decimal places, or 0 if the total is 0 or either value is null."""
    return coalesce_zero(exact_ratio(count, total)).cast(SCORE)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def zero_below_noise_floor(value: Column) -> Column:
    """Return ``value``, or exactly 0 if it is null or its magnitude is below ``NOISE_FLOOR``."""
    return F.when(F.abs(value) >= NOISE_FLOOR, value).otherwise(0.0)


def min_max_scale(
    value: Column | str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale linearly so that ``min_value`` maps to 0 and ``max_value`` to 1. Return 0 if they are equal."""
    return (
        F.lit(0.0)
        if min_value == max_value
        else (as_column(value) - min_value) / (max_value - min_value)
    )
