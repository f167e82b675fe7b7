"""Accounts-payable reports: balances, order matching, disputes, exposure and activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.functions.dates import days_since, due_date, month_start
from remitwatch.functions.numbers import (
    exact_ratio,
    money_sum,
    coalesce_zero,
    safe_ratio,
)
from remitwatch.operators.joins import find_hot_keys, lookup_join, salted_join
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.operators.quantiles import grouped_quantiles
from remitwatch.operators.staging import fill_defaults, filter_payable_invoices
from remitwatch.operators.warehouse import enrich_payments
from remitwatch.policy import RECENCY_THRESHOLD_DAYS, UNGRADED
from remitwatch.schemas import MONEY_TOTAL

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_invoice_balances(
    invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the outstanding balance and days overdue for each payable invoice."""
    payment_totals = payments.groupBy("invoice_id").agg(
        F.count("*").alias("payment_count"), money_sum("amount").alias("paid_total")
    )
    effective_due_date = F.coalesce("due_date", due_date("invoice_date"))
    balance = (F.col("amount") - coalesce_zero("paid_total")).cast(MONEY_TOTAL)
    return (
        filter_payable_invoices(invoices)
        .join(payment_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "vendor_id",
            "status",
            "amount",
            effective_due_date.alias("due_date"),
            coalesce_zero("payment_count").alias("payment_count"),
            coalesce_zero("paid_total").alias("paid_total"),
            balance.alias("balance"),
            F.greatest(
                F.when(balance > 0, days_since(effective_due_date, as_of)), F.lit(0)
            ).alias("days_overdue"),
        )
    )


def reconcile_orders(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order against its invoices and their payments.

    Payments are aggregated per invoice and invoices per order to avoid join fan-out. The minimum and maximum
    vendor IDs across an order's invoices and payments are enough to detect a mismatch with the order's vendor.
    """
    per_invoice = payments.groupBy("invoice_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("amount").alias("paid_total"),
        F.min("vendor_id").alias("first_payee"),
        F.max("vendor_id").alias("last_payee"),
    )
    per_order = (
        invoices.join(per_invoice, "invoice_id", "left")
        .groupBy("po_id")
        .agg(
            F.count("*").alias("invoice_count"),
            money_sum("amount").alias("invoiced_total"),
            F.sum("payment_count").alias("payment_count"),
            money_sum("paid_total").alias("paid_total"),
            F.min(F.least("vendor_id", "first_payee")).alias("first_party"),
            F.max(F.greatest("vendor_id", "last_payee")).alias("last_party"),
        )
    )
    metric_cols = ["invoice_count", "invoiced_total", "payment_count", "paid_total"]
    vendor_id = F.col("vendor_id")
    discrepancy_checks = {
        "over_invoiced": F.col("invoiced_total") > F.col("total_amount"),
        "over_paid": F.col("paid_total") > F.col("invoiced_total"),
        "vendor_mismatch": (F.col("first_party") != vendor_id)
        | (F.col("last_party") != vendor_id),
    }
    return fill_defaults(
        orders.join(per_order, "po_id", "left"), dict.fromkeys(metric_cols, 0)
    ).select(
        "po_id",
        "vendor_id",
        "total_amount",
        *metric_cols,
        *(
            F.coalesce(condition, F.lit(False)).alias(name)
            for name, condition in discrepancy_checks.items()
        ),
    )


def rank_categories_by_disputes(payments: DataFrame, vendors: DataFrame) -> DataFrame:
    """Rank vendor categories by disputed payment count. Unknown vendors are grouped under the null category."""
    per_vendor = payments.groupBy("vendor_id").agg(
        F.count("*").alias("payment_count"),
        F.count_if("is_disputed").alias("disputed_count"),
        F.sum(F.when(F.col("is_disputed"), F.col("amount"))).alias("disputed_total"),
    )
    per_category = (
        per_vendor.join(vendors.select("vendor_id", "category"), "vendor_id", "left")
        .groupBy("category")
        .agg(
            F.count("vendor_id").alias("vendor_count"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("disputed_count").alias("disputed_count"),
            money_sum("disputed_total").alias("disputed_total"),
        )
        .withColumn("dispute_rate", exact_ratio("disputed_count", "payment_count"))
    )
    ranked_categories = add_global_row_number(
        per_category,
        [F.desc("disputed_count"), F.asc_nulls_last("category")],
        "position",
    )
    return ranked_categories.withColumn("position", F.col("position").cast("int"))


def compute_department_risk_exposure(
    orders: DataFrame, risk_grades: DataFrame
) -> DataFrame:
    """Break down each department's open order value by vendor risk grade."""
    per_vendor = (
        orders.filter(F.col("status") == "open")
        .groupBy("department", "vendor_id")
        .agg(
            F.count("*").alias("order_count"), F.sum("total_amount").alias("open_total")
        )
    )
    exposure = (
        lookup_join(
            per_vendor, risk_grades.select("vendor_id", "risk_label"), ["vendor_id"]
        )
        .groupBy(
            "department", F.coalesce("risk_label", F.lit(UNGRADED)).alias("risk_label")
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("vendor_id").alias("vendor_count"),
            money_sum("open_total").alias("open_total"),
        )
    )
    department_total = F.sum("open_total").over(Window.partitionBy("department"))
    return exposure.withColumn(
        "department_share", safe_ratio("open_total", department_total)
    )


def compute_lateness_quantiles(
    payments: DataFrame, invoices: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute the p50, p90 and p99 of days late per vendor category and payment month."""
    with_lateness = (
        enrich_payments(payments, invoices)
        .dropna(subset="days_late")
        .withColumn("month", month_start("payment_date"))
    )
    (hot_vendors,) = find_hot_keys(payments, ["vendor_id"])
    with_category = salted_join(
        with_lateness,
        vendors.select("vendor_id", "category"),
        hot_vendors,
        "payment_id",
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return grouped_quantiles(
        with_category, ["category", "month"], "days_late", quantiles, "payment_count"
    )


def active_vendors(
    payments: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = RECENCY_THRESHOLD_DAYS,
) -> DataFrame:
    """Compute the rolling payment count and approximate distinct vendor count over each day and the ``lookback_days`` before it.

    Payments are pre-aggregated into one fixed-size HyperLogLog sketch per date. Only the sketches are replicated
    across the rolling windows, so overlapping windows add no per-payment cost.
    """
    daily_sketches = (
        payments.dropna(subset="vendor_id")
        .filter(
            F.col("payment_date").between(
                start_date - timedelta(lookback_days), end_date
            )
        )
        .groupBy("payment_date")
        .agg(
            F.count("*").alias("payment_count"),
            F.hll_sketch_agg(F.xxhash64("vendor_id"), SKETCH_PRECISION).alias("paid"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "day",
            F.explode(
                F.sequence("payment_date", F.date_add("payment_date", lookback_days))
            ),
        )
        .groupBy("day")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("paid")).alias("active_vendors"),
        )
    )
    day_offsets = payments.sparkSession.range((end_date - start_date).days + 1)
    date_spine = day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return fill_defaults(
        date_spine.join(rolling_counts, "day", "left"),
        {"payment_count": 0, "active_vendors": 0},
    )
