"""Entry points that detect suspicious payments with rules and basic statistics, without a trained model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.operators import flag_reports, outliers, patterns, trimming
from remitwatch.policy import DORMANT_BURST, ROUND_NUMBER
from remitwatch.queries.common import (
    read_enriched,
    read_payment_features,
    read_rule_flags,
)
from remitwatch.schemas import PAYMENT_FEATURES
from remitwatch.sources.tables import read_table, read_tables


def payment_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments flagged for a same-day velocity spike, a large round amount or a burst after dormancy."""
    return read_rule_flags(spark, data_dir)


def velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a vendor received eight or more payments, with its baseline payment rate."""
    return patterns.find_velocity_spikes(read_table(spark, data_dir, "payments"))


def round_amount_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors that receive large round payments, and how much those exceed the invoiced amounts."""
    return patterns.find_round_amount_vendors(read_enriched(spark, data_dir))


def dormant_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of bursts in which a vendor dormant for 60 days got five payments within three days."""
    return patterns.find_dormant_bursts(read_table(spark, data_dir, "payments"))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with the same invoice and amount as an earlier payment. These may be recoverable."""
    return patterns.find_duplicate_payments(read_table(spark, data_dir, "payments"))


def flag_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule flag counts, amounts and rates, overall and per pattern."""
    return flag_reports.compute_flag_type_totals(
        patterns.with_rule_anomaly_type(read_table(spark, data_dir, "payments"))
    )


def flags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule flags per date and pattern, along with each date's total payment count."""
    classified_payments = patterns.with_rule_anomaly_type(
        read_table(spark, data_dir, "payments")
    )
    return flag_reports.flags_per_day(
        classified_payments, F.count("*").alias("payment_count")
    )


def vendor_flag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered vendor's rule flag counts by pattern, and its most frequent pattern."""
    return flag_reports.compute_vendor_flag_mix(
        read_table(spark, data_dir, "vendor_master"), read_rule_flags(spark, data_dir)
    )


def flag_review_queue(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = (ROUND_NUMBER, DORMANT_BURST),
) -> DataFrame:
    """Build a review queue of rule flags of the given ``types``, ranked by descending amount."""
    vendors = read_table(spark, data_dir, "vendor_master")
    return flag_reports.build_review_queue(
        read_rule_flags(spark, data_dir), vendors, types
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5% of payments that deviate most from their vendor's baseline amount, using an exact cutoff."""
    return outliers.find_amount_outliers(read_table(spark, data_dir, "payments"))


def vendor_worst_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered vendor's top amount outlier, with its score normalized to [0, 1] across all payments."""
    return outliers.get_top_outlier_per_vendor(
        *read_tables(spark, data_dir, "payments", "vendor_master")
    )


def trimmed_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor baseline amounts, trimming outliers iteratively so one extreme payment cannot mask others."""
    return trimming.compute_trimmed_baselines(read_table(spark, data_dir, "payments"))


def approx_outlier_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment feature's approximate 95th percentile and the exact count of payments above it."""
    return outliers.estimate_cutoffs(
        read_payment_features(spark, data_dir), PAYMENT_FEATURES
    )
