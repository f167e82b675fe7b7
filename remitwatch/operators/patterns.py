"""Rule-based fraud detection: velocity spikes, round amounts, bursts after dormancy and duplicate payments.

Time-based rules operate on one row per vendor and date. A vendor's window partition is therefore bounded by
the number of calendar days, regardless of how many payments the vendor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.functions.numbers import money_sum, safe_ratio
from remitwatch.functions.rules import anomaly_type, is_round_amount
from remitwatch.operators.joins import balanced_lookup, lookup_join
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.policy import (
    BURST_WINDOW_DAYS,
    BURST_MIN_PAYMENTS,
    DORMANCY_DAYS,
    SPIKE_MIN_PAYMENTS,
)
from remitwatch.schemas import MONEY_TOTAL

VENDOR_DAY_KEYS = ["vendor_id", "payment_date"]


def aggregate_vendor_days(payments: DataFrame) -> DataFrame:
    """Count and sum payments per vendor and date, excluding rows where either key is null."""
    return (
        payments.dropna(subset=VENDOR_DAY_KEYS)
        .groupBy(*VENDOR_DAY_KEYS)
        .agg(
            F.count("*").alias("payment_count"),
            money_sum("amount").alias("amount_total"),
        )
    )


def _with_burst_starts(
    vendor_days: DataFrame, dormancy_days: int, min_payments: int, window_days: int
) -> DataFrame:
    vendor_window = Window.partitionBy("vendor_id").orderBy("day_number")
    burst_window = vendor_window.rangeBetween(0, window_days - 1)
    burst_stats = vendor_days.withColumn(
        "day_number", F.unix_date("payment_date")
    ).withColumns(
        {
            "gap_days": F.col("day_number") - F.lag("day_number").over(vendor_window),
            "burst_count": F.sum("payment_count").over(burst_window),
            "burst_total": F.sum("amount_total").over(burst_window).cast(MONEY_TOTAL),
        }
    )
    starts_burst = (F.col("gap_days") >= dormancy_days) & (
        F.col("burst_count") >= min_payments
    )
    return burst_stats.withColumn("starts_burst", starts_burst)


def find_dormant_bursts(
    payments: DataFrame,
    dormancy_days: int = DORMANCY_DAYS,
    min_payments: int = BURST_MIN_PAYMENTS,
    window_days: int = BURST_WINDOW_DAYS,
) -> DataFrame:
    """Find the start dates of bursts in which a dormant vendor receives at least ``min_payments`` within ``window_days``."""
    vendor_days = _with_burst_starts(
        aggregate_vendor_days(payments), dormancy_days, min_payments, window_days
    )
    return vendor_days.filter("starts_burst").select(
        "vendor_id",
        F.col("payment_date").alias("burst_date"),
        "gap_days",
        F.col("burst_count").alias("payment_count"),
        F.col("burst_total").alias("amount_total"),
    )


def with_rule_anomaly_type(payments: DataFrame) -> DataFrame:
    """Add ``anomaly_type``, the first rule that a payment matches, or null. Only suspicious days are joined back."""
    vendor_days = _with_burst_starts(
        aggregate_vendor_days(payments),
        DORMANCY_DAYS,
        BURST_MIN_PAYMENTS,
        BURST_WINDOW_DAYS,
    )
    day_offsets = F.sequence(
        F.lit(0), F.when(F.col("starts_burst"), BURST_WINDOW_DAYS - 1).otherwise(0)
    )
    suspicious_days = (
        vendor_days.filter(
            (F.col("payment_count") >= SPIKE_MIN_PAYMENTS) | F.col("starts_burst")
        )
        .withColumn("days_on", F.explode(day_offsets))
        .groupBy(
            "vendor_id", F.date_add("payment_date", "days_on").alias("payment_date")
        )
        .agg(
            F.max(F.when(F.col("days_on") == 0, F.col("payment_count"))).alias(
                "_day_count"
            ),
            F.bool_or("starts_burst").alias("_in_burst"),
        )
    )
    return (
        balanced_lookup(payments, suspicious_days, VENDOR_DAY_KEYS, "payment_id")
        .withColumn(
            "anomaly_type",
            anomaly_type(F.col("_day_count"), F.col("amount"), F.col("_in_burst")),
        )
        .drop("_day_count", "_in_burst")
    )


def rule_flags(payments: DataFrame) -> DataFrame:
    """Return the payments that match an anomaly rule."""
    flagged_payments = with_rule_anomaly_type(payments).filter(
        F.col("anomaly_type").isNotNull()
    )
    return flagged_payments.select(
        "payment_id", "vendor_id", "payment_date", "amount", "anomaly_type"
    )


def find_velocity_spikes(
    payments: DataFrame, min_payments: int = SPIKE_MIN_PAYMENTS
) -> DataFrame:
    """Find days with at least ``min_payments`` to one vendor, along with the vendor's mean count per active day."""
    vendor_days = (
        payments.dropna(subset=VENDOR_DAY_KEYS)
        .groupBy(*VENDOR_DAY_KEYS)
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("invoice_id").alias("invoice_count"),
            money_sum("amount").alias("amount_total"),
        )
    )
    with_baseline = vendor_days.withColumn(
        "usual_daily_count",
        F.avg("payment_count").over(Window.partitionBy("vendor_id")),
    )
    return with_baseline.filter(F.col("payment_count") >= min_payments)


def find_round_amount_vendors(enriched_payments: DataFrame) -> DataFrame:
    """Find vendors that receive large round payments, with the total paid in excess of the invoice amounts."""
    amount = F.col("amount")
    invoice_amount = F.col("invoice_amount")
    is_round = is_round_amount(amount)
    return (
        enriched_payments.dropna(subset="vendor_id")
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_round).alias("round_count"),
            money_sum(F.when(is_round, amount)).alias("round_total"),
            safe_ratio(F.count_if(is_round), F.count("*")).alias("round_share"),
            F.count_if(is_round & invoice_amount.isNull()).alias("unbilled_count"),
            money_sum(
                F.when(is_round & (amount > invoice_amount), amount - invoice_amount)
            ).alias("excess_total"),
        )
        .filter(F.col("round_count") > 0)
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find payments with the same invoice and positive amount as an earlier one, each linked to the first occurrence."""
    key_cols = ["invoice_id", "amount"]
    candidates = payments.filter(
        F.col("invoice_id").isNotNull() & (F.col("amount") > 0)
    )
    duplicate_keys = (
        candidates.groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*key_cols)
    )
    duplicates = lookup_join(candidates, duplicate_keys, key_cols, "left_semi").select(
        "payment_id", "vendor_id", "payment_date", *key_cols
    )

    numbered_df = add_global_row_number(
        duplicates,
        [*key_cols, F.asc_nulls_last("payment_date"), "payment_id"],
        "number",
    )
    first_payments = numbered_df.groupBy(*key_cols).agg(
        F.min(F.struct("number", "payment_id", "payment_date")).alias("first")
    )
    return (
        lookup_join(numbered_df, first_payments, key_cols)
        .filter(F.col("number") > F.col("first.number"))
        .select(
            "payment_id",
            "invoice_id",
            "vendor_id",
            "amount",
            F.col("first.payment_id").alias("first_payment_id"),
            (F.col("number") - F.col("first.number") + 1).alias("copy_no"),
            F.datediff("payment_date", "first.payment_date").alias("days_after"),
        )
    )


def merge_activity_intervals(
    intervals: DataFrame, dormancy_days: int = DORMANCY_DAYS
) -> DataFrame:
    """Merge each vendor's activity intervals (single days or previously merged ranges) less than ``dormancy_days`` apart."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("first_date", "last_date")
    previous_end_date = F.max("last_date").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_dormancy = F.datediff("first_date", previous_end_date) >= dormancy_days
    merged_intervals = (
        intervals.withColumn("after_silence", follows_dormancy)
        .withColumn("spell", F.count_if("after_silence").over(vendor_window))
        .groupBy("vendor_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("payment_count").alias("payment_count"),
            money_sum("amount_total").alias("amount_total"),
        )
    )
    return merged_intervals.withColumn(
        "silent_days", F.datediff("first_date", F.lag("last_date").over(vendor_window))
    ).drop("spell")
