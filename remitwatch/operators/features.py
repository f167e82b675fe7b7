"""Feature engineering shared by training, scoring, explanation and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.dates import days_late
from remitwatch.functions.moments import (
    amount_stddev,
    amount_sums,
    to_cents,
    mean_amount,
)
from remitwatch.functions.numbers import coalesce_zero, zero_below_noise_floor
from remitwatch.functions.rules import encode_credit_tier
from remitwatch.operators.joins import balanced_lookup, lookup_join
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.operators.patterns import VENDOR_DAY_KEYS
from remitwatch.schemas import PAYMENT_FEATURES

# Passthrough columns that ``extract_recorded_payments`` requires alongside the features.
RECORDED_COLUMNS = ("vendor_id", "payment_date", "paid_amount", "due_date")


def vendor_amount_moments(payments: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of amounts per vendor, ignoring null vendor IDs and amounts."""
    sums = (
        payments.dropna(subset=["vendor_id", "amount"])
        .groupBy("vendor_id")
        .agg(*amount_sums(to_cents("amount")))
    )
    return sums.select(
        "vendor_id",
        mean_amount().alias("vendor_mean"),
        amount_stddev().alias("vendor_deviation"),
    )


def attach_vendor_moments(payments: DataFrame, moments: DataFrame) -> DataFrame:
    return balanced_lookup(payments, moments, ["vendor_id"], "payment_id")


def amount_zscore() -> Column:
    """Return the amount's z-score within its vendor. A standard deviation of 0 is treated as 1; a null mean gives 0."""
    stddev = F.when(F.col("vendor_deviation") > 0, F.col("vendor_deviation")).otherwise(
        1.0
    )
    return zero_below_noise_floor(
        (F.col("amount").cast("double") - F.col("vendor_mean")) / stddev
    )


def aggregate_vendor_payments(payments: DataFrame) -> DataFrame:
    """Return at most one row per non-null vendor ID, with its moments and a ``busy_days`` map of date to payment count.

    The map omits dates with a single payment, which is most of them, and its size is bounded by the number of dates.
    """
    daily_counts = (
        payments.dropna(subset=VENDOR_DAY_KEYS).groupBy(*VENDOR_DAY_KEYS).count()
    )
    multi_payment_days = daily_counts.filter(F.col("count") > 1).select(
        "vendor_id", F.struct("payment_date", "count").alias("busy_day")
    )
    moments = vendor_amount_moments(payments)
    return (
        moments.unionByName(multi_payment_days, allowMissingColumns=True)
        .groupBy("vendor_id")
        .agg(
            *(F.max(name).alias(name) for name in moments.columns[1:]),
            F.map_from_entries(F.collect_list("busy_day")).alias("busy_days"),
        )
    )


def impute_payment_features(rows: DataFrame) -> DataFrame:
    """Compute non-null features for enriched payments that already have their vendor's moments.

    The ``amount`` feature is a double, so the exact amount is preserved in ``paid_amount``.
    """
    return rows.withColumns(
        {
            "paid_amount": F.col("amount"),
            "amount": coalesce_zero(F.col("amount").cast("double")),
            "days_late": coalesce_zero("days_late"),
            "is_disputed_int": coalesce_zero(F.col("is_disputed").cast("int")),
            "payment_to_invoice_ratio": F.coalesce(
                "payment_to_invoice_ratio", F.lit(1.0)
            ),
            "amount_zscore": amount_zscore(),
            "daily_payment_count": coalesce_zero("daily_payment_count"),
        }
    )


def payment_features(
    enriched: DataFrame, payments: DataFrame, *carried: str
) -> DataFrame:
    """Return each enriched payment's ID, the ``carried`` passthrough columns and the six outlier model features.

    ``payments`` holds the same payments in whichever form is cheapest to scan, with or without invoice columns.
    """
    return derive_payment_features(with_vendor_aggregates(enriched, payments), *carried)


def with_vendor_aggregates(enriched: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the vendor's moments and ``daily_payment_count``. This is the step of ``payment_features`` that shuffles."""
    vendor_aggs = aggregate_vendor_payments(payments)
    joined = balanced_lookup(
        enriched,
        vendor_aggs,
        ["vendor_id"],
        "payment_id",
        keys_from=payments,
        text_id="vendor_id",
    )
    vendor_id = F.col("vendor_id")
    payment_date = F.col("payment_date")
    daily_count = F.when(
        vendor_id.isNotNull() & payment_date.isNotNull(),
        F.coalesce(F.try_element_at("busy_days", payment_date), F.lit(1)),
    )
    return joined.withColumn("daily_payment_count", daily_count).drop("busy_days")


def derive_payment_features(df: DataFrame, *carried: str) -> DataFrame:
    """Derive features from the output of ``with_vendor_aggregates``. This is the row-wise step of ``payment_features``."""
    return impute_payment_features(df).select("payment_id", *carried, *PAYMENT_FEATURES)


def extract_recorded_payments(features: DataFrame) -> DataFrame:
    """Recover the unimputed payment columns that the vendor statistics need from the feature table.

    Stored features are already joined to invoices and clustered by vendor, so aggregating them shuffles very little.
    """
    return features.select(
        "vendor_id",
        "payment_date",
        F.col("paid_amount").alias("amount"),
        (F.col("is_disputed_int") == 1).alias("is_disputed"),
        days_late("payment_date", "due_date").alias("days_late"),
    )


def build_category_codes(profiles: DataFrame) -> DataFrame:
    """Label-encode categories from 0 in code point order. They are free text, so the mapping stays a DataFrame."""
    numbered = add_global_row_number(
        profiles.select("category").dropna().distinct(), ["category"], "number"
    )
    return numbered.select(
        "category", (F.col("number") - 1).cast("int").alias("category_encoded")
    )


def build_vendor_features(profiles: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Add the encoded columns that complete the eight risk model features. Null or unseen categories encode to 0."""
    return lookup_join(profiles, category_codes, ["category"]).withColumns(
        {
            "credit_tier_encoded": encode_credit_tier(F.col("credit_tier")),
            "category_encoded": coalesce_zero("category_encoded"),
        }
    )
