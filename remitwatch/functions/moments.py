"""Mean and sample standard deviation of monetary amounts, computed from exact sums of cents.

Floating-point aggregates depend on the order in which partial results are merged. Exact sums do not, so
features and the models trained on them are reproducible, identical amounts have a standard deviation of
exactly 0, and the sums of two sets of payments can be added or subtracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_COLUMNS = ("amount_count", "cents_total", "cents_squares")

# Relative tolerance that keeps an amount exactly on a bound inside the range despite floating-point error.
_BOUNDARY_TOLERANCE = 1e-14
# Values are summed as limbs in this base. A 64-bit integer can accumulate 92 billion limbs without overflow.
_LIMB_BASE = 10**8


def to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("decimal(12,0)")


def amount_sums(cents: Column) -> list[Column]:
    """Return the ``SUM_COLUMNS`` aggregates: count, sum and sum of squares of the non-null amounts.

    High-precision decimals are slow to add, so rows are summed as bigint limbs and only the totals are cast to decimal.
    """
    high, low = _split_carry(cents.cast("bigint"))
    carry, square_low = _split_carry(low * low)
    carry, square_mid = _split_carry(carry + 2 * high * low)
    sums = (
        F.count(cents),
        _sum_limbs(high, low).cast("decimal(22,0)"),
        _sum_limbs(carry + high * high, square_mid, square_low).cast("decimal(35,0)"),
    )
    return [total.alias(name) for name, total in zip(SUM_COLUMNS, sums, strict=True)]


def _split_carry(value: Column) -> tuple[Column, Column]:
    return F.call_function("div", value, F.lit(_LIMB_BASE)), value % _LIMB_BASE


def _sum_limbs(*limbs: Column) -> Column:
    """Sum each limb across rows and combine the totals into one decimal. Limbs are given most significant first."""
    return reduce(
        lambda acc, total: acc * _LIMB_BASE + total,
        (F.sum(limb).cast("decimal(19,0)") for limb in limbs),
    )


def array_amount_sums(cents: Column) -> Column:
    """Return the count, sum and sum of squares of an array of cents as a struct."""

    def accumulate(acc: Column, value: Column) -> Column:
        terms = (F.lit(1), value, value.cast("decimal(12,0)") * value)
        return F.struct(
            *(
                (acc[name] + term).alias(name)
                for name, term in zip(SUM_COLUMNS, terms, strict=True)
            )
        )

    dtypes = ("bigint", "decimal(38,0)", "decimal(38,0)")
    zeros = F.struct(
        *(
            F.lit(0).cast(dtype).alias(name)
            for name, dtype in zip(SUM_COLUMNS, dtypes, strict=True)
        )
    )
    return F.aggregate(cents, zeros, accumulate)


def _mean_in_cents() -> tuple[Column, Column, Column]:
    """Return the rounded mean, the remainder ``total - rounded_mean * count``, and that remainder divided by count."""
    count = F.col("amount_count")
    total = F.col("cents_total")
    rounded_mean = F.rint(F.try_divide(total.cast("double"), count)).cast("bigint")
    remainder = total - rounded_mean.cast("decimal(13,0)") * count
    return rounded_mean, remainder, F.try_divide(remainder.cast("double"), count)


def _stddev_in_cents() -> Column:
    rounded_mean, remainder, fraction = _mean_in_cents()
    # Centre on the rounded mean while the arithmetic is still exact, to avoid catastrophic cancellation.
    centred_squares = F.col("cents_squares") - rounded_mean * (
        F.col("cents_total") + remainder
    )
    sum_sq_deviations = (
        centred_squares.cast("double") - remainder.cast("double") * fraction
    )
    return F.when(
        F.col("amount_count") > 1,
        F.sqrt(sum_sq_deviations / (F.col("amount_count") - 1)),
    ).otherwise(0.0)


def mean_amount() -> Column:
    """Compute the mean from a row's ``amount_sums`` columns, or null if there are no amounts."""
    rounded_mean, _, fraction = _mean_in_cents()
    return (rounded_mean + fraction) / 100


def amount_stddev() -> Column:
    """Compute the sample standard deviation from a row's ``amount_sums`` columns, or 0 with fewer than two amounts."""
    return _stddev_in_cents() / 100


def outlier_bounds(num_stddevs: float) -> tuple[Column, Column]:
    """Return inclusive bounds in cents, ``num_stddevs`` standard deviations around the mean, from ``amount_sums``."""
    rounded_mean, _, fraction = _mean_in_cents()
    margin = _stddev_in_cents() * (num_stddevs * (1 + _BOUNDARY_TOLERANCE))
    return rounded_mean + F.ceil(fraction - margin), rounded_mean + F.floor(
        fraction + margin
    )
