"""Accounts-payable reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitwatch.operators import linking, payables
from remitwatch.queries.common import AS_OF, HISTORY_START
from remitwatch.sources.tables import read_table, read_tables


def payable_invoice_balances(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the outstanding balance and days overdue for each paid or overdue invoice."""
    return payables.compute_invoice_balances(
        *read_tables(spark, data_dir, "invoices", "payments"), as_of
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way match orders, invoices and payments to flag overbilling, overpayment and vendor mismatches."""
    return payables.reconcile_orders(
        *read_tables(spark, data_dir, "purchase_orders", "invoices", "payments")
    )


def category_dispute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendor categories by number of disputed payments."""
    return payables.rank_categories_by_disputes(
        *read_tables(spark, data_dir, "payments", "vendor_master")
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of days late per vendor category and month."""
    return payables.compute_lateness_quantiles(
        *read_tables(spark, data_dir, "payments", "invoices", "vendor_master")
    )


def approx_active_vendors(
    spark: SparkSession, data_dir: str, since: date = HISTORY_START, as_of: date = AS_OF
) -> DataFrame:
    """Return the approximate distinct count of vendors paid in the trailing 90-day window for each day."""
    return payables.active_vendors(
        read_table(spark, data_dir, "payments"), since, as_of
    )


def linked_vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendors into connected components by shared name or email address, with payment totals per group."""
    return linking.find_linked_vendor_groups(
        *read_tables(spark, data_dir, "vendor_master", "payments")
    )
