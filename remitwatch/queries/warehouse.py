"""Warehouse layers, from staging to the vendor summary, and the model features derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.models.scaling import fit_scales, scales_to_table, standardize
from remitwatch.operators import features
from remitwatch.operators.sampling import assign_sequential_ids
from remitwatch.operators.staging import stage_table
from remitwatch.operators.warehouse import build_enriched_view, compute_vendor_stats
from remitwatch.plans import warehouse
from remitwatch.plans.names import SUMMARY
from remitwatch.plans.training import materialize_vendor_profiles
from remitwatch.queries.common import (
    AS_OF,
    create_output_store,
    read_enriched,
    read_payment_features,
)
from remitwatch.schemas import (
    INVOICES,
    PAYMENT_FEATURES,
    PAYMENTS,
    PURCHASE_ORDERS,
    VENDOR_FEATURES,
    VENDORS,
)
from remitwatch.sources.scratch import materialize
from remitwatch.sources.tables import read_ledger, read_table

FEATURE_SCALES = "feature_scales"


def stage_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed staging view of vendors."""
    return stage_table(read_table(spark, data_dir, VENDORS.name), VENDORS)


def stage_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed staging view of purchase orders."""
    return stage_table(
        read_table(spark, data_dir, PURCHASE_ORDERS.name), PURCHASE_ORDERS
    )


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed staging view of invoices."""
    return stage_table(read_table(spark, data_dir, INVOICES.name), INVOICES)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed staging view of payments."""
    return stage_table(read_table(spark, data_dir, PAYMENTS.name), PAYMENTS)


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its invoice's dates and status, days late and the payment-to-invoice ratio."""
    return build_enriched_view(read_enriched(spark, data_dir))


def vendor_payment_stats(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate lateness, dispute, amount, recency and purchase order metrics for each vendor with payments."""
    return compute_vendor_stats(
        read_enriched(spark, data_dir),
        read_table(spark, data_dir, "purchase_orders"),
        as_of,
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the views, the empty flag table and the unscored vendor summary, and return the summary."""
    return warehouse.build_warehouse(
        read_ledger(spark, data_dir), create_output_store(spark, output_dir), as_of
    ).read(SUMMARY)


def assign_sequential_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gap-free IDs such as ``PAY-000001`` to all payments in date order, as a payment journal requires."""
    payments = read_table(spark, data_dir, "payments").select(
        "payment_id", "payment_date"
    )
    return assign_sequential_ids(
        payments, [F.asc_nulls_last("payment_date"), "payment_id"], "PAY-"
    )


def vendor_amount_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each vendor's payment amounts, used for payment z-scores."""
    return features.vendor_amount_moments(read_table(spark, data_dir, "payments"))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly detector's six input features for each payment."""
    return read_payment_features(spark, data_dir)


def standardize_payment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale payment features to zero mean and unit variance, saving the scaling parameters for later batches."""
    features_df = materialize(payment_features(spark, data_dir))
    scales = fit_scales(features_df, PAYMENT_FEATURES)
    create_output_store(spark, output_dir).publish(
        replace={FEATURE_SCALES: scales_to_table(spark, scales)}
    )
    return standardize(features_df, scales)


def vendor_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the risk model's eight input features for each vendor."""
    profiles = materialize_vendor_profiles(read_ledger(spark, data_dir), as_of)
    return features.build_vendor_features(
        profiles, features.build_category_codes(profiles)
    ).select("vendor_id", *VENDOR_FEATURES)
