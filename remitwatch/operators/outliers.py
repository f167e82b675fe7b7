"""Detect outliers in payment amounts using per-vendor z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.numbers import coalesce_zero, min_max_scale
from remitwatch.operators.features import (
    amount_zscore,
    attach_vendor_moments,
    vendor_amount_moments,
)
from remitwatch.operators.quantiles import approximate_thresholds, exact_quantile
from remitwatch.policy import CONTAMINATION
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize

# Maximum rank error of an approximate cutoff, as a fraction of the row count.
RANK_ERROR = 0.001


def with_outlier_score(payments: DataFrame) -> DataFrame:
    """Add ``outlier_score``: the absolute per-vendor z-score of the amount, rounded to 6 decimal places."""
    with_moments = attach_vendor_moments(payments, vendor_amount_moments(payments))
    return with_moments.select(
        *payments.columns, F.round(F.abs(amount_zscore()), 6).alias("outlier_score")
    )


def compute_contamination_cutoff(
    scored_df: DataFrame, score_col: str, contamination: float = CONTAMINATION
) -> float | None:
    """Return the exact ``1 - contamination`` quantile of the scores. Scores strictly above it are anomalies."""
    return exact_quantile(scored_df, score_col, 1 - contamination)


def find_amount_outliers(
    payments: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return the payments that score strictly above the exact contamination cutoff."""
    scored_df = materialize(
        with_outlier_score(payments.select("payment_id", "vendor_id", "amount"))
    )
    cutoff = F.lit(
        compute_contamination_cutoff(scored_df, "outlier_score", contamination)
    ).cast("double")
    return scored_df.filter(F.col("outlier_score") > cutoff).withColumn(
        "cutoff", cutoff
    )


def get_top_outlier_per_vendor(payments: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each registered vendor's highest-scoring payment, with its score min-max scaled over all payments."""
    score = F.col("outlier_score")
    vendor_score_stats = materialize(
        with_outlier_score(payments)
        .groupBy("vendor_id")
        .agg(
            F.min(score).alias("lowest"),
            F.max(score).alias("highest"),
            F.min(F.struct(-score, "payment_id"))["payment_id"].alias(
                "worst_payment_id"
            ),
        )
    )
    min_score, max_score = vendor_score_stats.agg(
        F.min("lowest"), F.max("highest")
    ).first()
    worst_score = coalesce_zero(min_max_scale("highest", min_score, max_score)).alias(
        "worst_score"
    )
    return vendors.join(vendor_score_stats, "vendor_id", "left").select(
        "vendor_id", worst_score, "worst_payment_id"
    )


def estimate_cutoffs(
    df: DataFrame, feature_cols: Sequence[str], contamination: float = CONTAMINATION
) -> DataFrame:
    """Return each feature's approximate contamination cutoff and the exact number of rows above it."""
    cutoffs = approximate_thresholds(
        materialize(df.select(*feature_cols)),
        feature_cols,
        1 - contamination,
        RANK_ERROR,
    )
    schema = "feature string, payment_count bigint, cutoff double, above_count bigint"
    return create_local_df(
        df.sparkSession, [(name, *cutoff) for name, cutoff in cutoffs.items()], schema
    )
