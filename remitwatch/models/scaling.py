"""Feature standardization using the population standard deviation; MLlib's scaler uses the sample one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.numbers import coalesce_zero, zero_below_noise_floor
from remitwatch.session import create_local_df


class FeatureScale(NamedTuple):
    """The mean and population standard deviation of one feature."""

    feature: str
    mean: float
    deviation: float

    def applied(self) -> Column:
        """Return the standardized feature, or 0 if it was constant during fitting."""
        return (
            zero_below_noise_floor((F.col(self.feature) - self.mean) / self.deviation)
            if self.deviation
            else F.lit(0.0)
        )

    def rounded(self) -> FeatureScale:
        """Round off the least significant digits, which vary with partition merge order."""
        decimals = 9 - math.ceil(math.log10(self.deviation or abs(self.mean) or 1))
        return FeatureScale(
            self.feature,
            round(self.mean, decimals) + 0.0,
            round(self.deviation, decimals),
        )


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute the mean and standard deviation of every feature in a single pass."""

    def build_stats_struct(name: str) -> Column:
        # Merging partial aggregates introduces floating-point error, so even a constant column can get a nonzero stddev.
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        return F.struct(
            F.lit(name), coalesce_zero(F.avg(F.col(name).cast("double"))), stddev
        )

    return [
        FeatureScale(*stats)
        for stats in df.agg(*map(build_stats_struct, features)).first()
    ]


def standardize(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    return df.withColumns({scale.feature: scale.applied() for scale in scales})


def scales_to_table(spark: SparkSession, scales: Sequence[FeatureScale]) -> DataFrame:
    return create_local_df(
        spark, scales, "feature string, mean double, deviation double"
    )


def scales_from_table(scales_df: DataFrame) -> list[FeatureScale]:
    return [FeatureScale(*row) for row in scales_df.collect()]
