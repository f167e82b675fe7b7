"""Convert the outlier model's raw scores into anomaly flags and vendor-level scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.dates import timestamp_ntz_literal
from remitwatch.functions.numbers import (
    coalesce_zero,
    round_to_scale,
    safe_ratio,
    min_max_scale,
)
from remitwatch.functions.rules import anomaly_type
from remitwatch.operators.joins import balanced_lookup
from remitwatch.sources.scratch import materialize

# Payment columns shown on a flag, which must be passed through alongside the features.
FLAG_DISPLAY_COLUMNS = ("vendor_id", "payment_date", "paid_amount")
# Needed only for flagged payments; for the rest, only the vendor and the score are read downstream.
FLAG_DETAIL_COLUMNS = (
    "payment_id",
    "payment_date",
    "paid_amount",
    "daily_payment_count",
)


def normalize_anomaly_score(scored_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, min-max scaled from 0 (least anomalous) to 1 (most). Expects materialized input."""
    min_score, max_score = scored_df.agg(F.min("raw_score"), F.max("raw_score")).first()
    return scored_df.withColumn(
        "anomaly_score", min_max_scale("raw_score", min_score, max_score)
    )


def normalize_score_per_batch(scored_df: DataFrame, batch_column: str) -> DataFrame:
    """Add ``anomaly_score`` as in ``normalize_anomaly_score``, scaling each batch independently."""
    bounds_df = scored_df.groupBy(batch_column).agg(
        F.min("raw_score").alias("_lowest"), F.max("raw_score").alias("_highest")
    )
    scaled_score = coalesce_zero(
        safe_ratio(
            F.col("raw_score") - F.col("_lowest"), F.col("_highest") - F.col("_lowest")
        )
    )
    joined_df = balanced_lookup(
        scored_df, materialize(bounds_df), [batch_column], "payment_id"
    )
    return joined_df.select(*scored_df.columns, scaled_score.alias("anomaly_score"))


def build_anomaly_flags(scored_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build flag table rows from the model's outliers. Rules only set the anomaly type and never trigger a flag."""
    return scored_df.filter("is_outlier").select(
        "payment_id",
        "vendor_id",
        "payment_date",
        F.col("paid_amount").alias("amount"),
        round_to_scale("anomaly_score").alias("anomaly_score"),
        anomaly_type(F.col("daily_payment_count"), F.col("paid_amount")).alias(
            "anomaly_type"
        ),
        timestamp_ntz_literal(run_time).alias("flagged_at"),
    )


def compute_vendor_max_anomaly(scored_df: DataFrame) -> DataFrame:
    """Return the maximum anomaly score across each vendor's payments, flagged or not."""
    return scored_df.groupBy("vendor_id").agg(
        round_to_scale(F.max("anomaly_score")).alias("anomaly_score")
    )


def build_vendor_score_updates(
    predictions_df: DataFrame, max_anomaly_df: DataFrame | None, run_time: datetime
) -> DataFrame:
    """Build the updates to the summary's score columns for each vendor with a risk prediction."""
    label = F.col("predicted_label").alias("risk_label")
    scored_at = timestamp_ntz_literal(run_time).alias("scored_at")
    updates_df = predictions_df.select("vendor_id", "risk_score", label, scored_at)
    if max_anomaly_df is None:
        return updates_df
    joined_df = updates_df.join(max_anomaly_df, "vendor_id", "left")
    return joined_df.withColumn(
        "anomaly_score", round_to_scale(coalesce_zero("anomaly_score"))
    )
