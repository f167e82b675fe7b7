"""Quantiles of large tables.

``percentile`` collects every value in one task, and ``percentile_approx`` collects a sketch from every partition.
Here each pass builds a histogram of the range containing the target rank and narrows the range to one bucket,
so only bucket totals are shuffled. This takes several scans, so the input should be materialized. Values must
be finite.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PASS = 4096


class _Bracket(NamedTuple):
    """A range of ``size`` values from ``lowest`` to ``highest`` that contains the target ``rank`` out of ``total``."""

    lowest: float
    highest: float
    size: int
    total: int
    rank: int
    count_below: int
    next_value: float


class Threshold(NamedTuple):
    """An approximate quantile of ``total`` values, with the exact count of values above it."""

    total: int
    value: float | None
    count_above: int


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the linearly interpolated quantile of a column, or ``None`` if it has no non-null values."""
    bracket = _narrow_brackets(df, [column], probability, rank_error=0.0)[column]
    if not bracket.total:
        return None
    upper = (
        bracket.highest
        if bracket.rank + 1 < bracket.count_below + bracket.size
        else bracket.next_value
    )
    return bracket.lowest + (upper - bracket.lowest) * (
        probability * (bracket.total - 1) - bracket.rank
    )


def approximate_thresholds(
    df: DataFrame, columns: Sequence[str], probability: float, rank_error: float
) -> dict[str, Threshold]:
    """Return an approximate quantile of each column, with a relative rank error of at most ``rank_error``."""

    def to_threshold(bracket: _Bracket) -> Threshold:
        # Unless many rows tie at the quantile, the midpoint to the next value is a safer cutoff than an observed value.
        use_midpoint = 0 < bracket.size <= max(rank_error * bracket.total, 1)
        candidate = (
            (bracket.highest + bracket.next_value) / 2
            if use_midpoint
            else bracket.highest
        )
        value = candidate if candidate != bracket.next_value else bracket.highest
        return Threshold(
            bracket.total, value, bracket.total - bracket.count_below - bracket.size
        )

    return {
        name: to_threshold(bracket)
        for name, bracket in _narrow_brackets(
            df, columns, probability, rank_error
        ).items()
    }


def _narrow_brackets(
    df: DataFrame, columns: Sequence[str], probability: float, rank_error: float
) -> dict[str, _Bracket]:
    """Narrow all columns' brackets in shared passes until each has one distinct value or is within ``rank_error``."""
    values_df = df.select(*(F.col(name).cast("double") for name in columns))
    column_stats = values_df.agg(
        *(F.struct(F.min(name), F.max(name), F.count(name)) for name in columns)
    ).first()
    brackets = {
        name: _Bracket(
            min_value,
            max_value,
            total,
            total,
            math.floor(probability * (total - 1)),
            0,
            max_value,
        )
        for name, (min_value, max_value, total) in zip(
            columns, column_stats, strict=True
        )
    }

    def is_too_wide(bracket: _Bracket) -> bool:
        return (
            bracket.lowest != bracket.highest
            and bracket.size > rank_error * bracket.total
        )

    while wide_brackets := {
        name: bracket for name, bracket in brackets.items() if is_too_wide(bracket)
    }:
        histograms = (
            values_df.select(
                F.inline(
                    F.array(
                        *(
                            _assign_bucket(name, bracket)
                            for name, bracket in wide_brackets.items()
                        )
                    )
                )
            )
            .dropna(subset="bucket")
            .groupBy("name", "bucket")
            .agg(
                F.struct(F.min("value"), F.max("value"), F.count("*")).alias("content")
            )
            .collect()
        )
        for name, bracket in wide_brackets.items():
            brackets[name] = _select_target_bucket(
                bracket, sorted(row.content for row in histograms if row.name == name)
            )
    return brackets


def _assign_bucket(column: str, bracket: _Bracket) -> Column:
    value = F.col(column)
    bucket = F.floor(
        (value - bracket.lowest) / (bracket.highest - bracket.lowest) * BUCKETS_PER_PASS
    )
    in_bracket = value.between(bracket.lowest, bracket.highest)
    return F.struct(
        F.lit(column).alias("name"),
        value.alias("value"),
        F.when(in_bracket, bucket).alias("bucket"),
    )


def _select_target_bucket(
    bracket: _Bracket, buckets: list[tuple[float, float, int]]
) -> _Bracket:
    """Return the bucket containing the target rank as a new bracket. ``buckets`` must be in ascending order."""
    next_values = [*(min_value for min_value, _, _ in buckets[1:]), bracket.next_value]
    count_below = bracket.count_below
    for (min_value, max_value, size), next_value in zip(
        buckets, next_values, strict=True
    ):
        if bracket.rank < count_below + size:
            return _Bracket(
                min_value,
                max_value,
                size,
                bracket.total,
                bracket.rank,
                count_below,
                next_value,
            )
        count_below += size
    raise RuntimeError("The rows changed between two passes")


def grouped_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    size_column: str,
) -> DataFrame:
    """Return each group's size and nearest-rank quantiles of a low-cardinality column, such as days.

    Pre-aggregating the count of each value makes this both exact and cheaper than a sketch.
    """
    group_window = Window.partitionBy(*group_columns)
    cumulative_share = F.sum("count").over(group_window.orderBy(column)) / F.sum(
        "count"
    ).over(group_window)
    quantiles = [
        F.min(F.when(F.col("_share") >= probability, F.col(column))).alias(name)
        for name, probability in probabilities.items()
    ]
    histogram_df = (
        df.groupBy(*group_columns, column)
        .count()
        .withColumn("_share", cumulative_share)
    )
    return histogram_df.groupBy(*group_columns).agg(
        F.sum("count").alias(size_column), *quantiles
    )
