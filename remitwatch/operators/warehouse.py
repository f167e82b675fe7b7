"""Enriched payments, vendor statistics and the vendor summary.

``scope`` lists extra join and grouping keys, such as ``drop_id``, within which ids are unique. It lets one plan
process many independent ledgers at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.dates import days_late, days_since
from remitwatch.functions.moments import (
    amount_stddev,
    amount_sums,
    to_cents,
    mean_amount,
)
from remitwatch.functions.numbers import exact_ratio, coalesce_zero, safe_ratio
from remitwatch.operators.joins import balanced_lookup, pruned_semi_join
from remitwatch.operators.staging import fill_defaults
from remitwatch.policy import NEVER_PAID_DAYS
from remitwatch.schemas import FLAG_SCHEMA, SCORE, Ledger
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize

# Default values for vendors with no payments.
UNPAID_DEFAULTS = {
    "payment_count": 0,
    "avg_days_late": 0,
    "dispute_rate": 0,
    "days_since_last_payment": NEVER_PAID_DAYS,
    "po_to_payment_ratio": 0,
    "stddev_payment_amount": 0,
}
# Summary columns that stay null until the models populate them.
MODEL_COLUMNS = {
    "risk_score": SCORE,
    "risk_label": "string",
    "anomaly_score": SCORE,
    "shap_values": "string",
    "scored_at": "timestamp_ntz",
}
ENRICHED_COLUMNS = (
    *("payment_id", "vendor_id", "invoice_id", "payment_date", "amount", "is_disputed"),
    *(
        "due_date",
        "invoice_date",
        "invoice_status",
        "days_late",
        "payment_to_invoice_ratio",
    ),
)


def enrich_payments(
    payments: DataFrame, invoices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the invoice dates, status and amount, days late and the payment-to-invoice ratio to each payment.

    To avoid join skew, payments with a hot or null invoice id are spread across all tasks.
    """
    invoice_lookup = invoices.select(
        *scope,
        "invoice_id",
        "due_date",
        "invoice_date",
        F.col("status").alias("invoice_status"),
        F.col("amount").alias("invoice_amount"),
    )
    return balanced_lookup(
        payments,
        invoice_lookup,
        [*scope, "invoice_id"],
        "payment_id",
        text_id="invoice_id",
    ).withColumns(
        {
            "days_late": days_late("payment_date", "due_date"),
            "payment_to_invoice_ratio": safe_ratio("amount", "invoice_amount"),
        }
    )


def enrich_payment_microbatch(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Enrich a streaming micro-batch, first pruning invoices to those it references to minimize the files scanned."""
    return enrich_payments(
        payments,
        pruned_semi_join(invoices, payments.select("invoice_id").dropna().distinct()),
    )


def build_enriched_view(enriched: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the enriched payment columns exposed to analysts."""
    return enriched.select(*scope, *ENRICHED_COLUMNS)


def payment_partial_aggs(condition: Column | bool = True) -> list[Column]:
    """Return the partial aggregates needed for risk grading, over enriched payments matching ``condition``."""
    condition = F.lit(condition)
    lateness = F.when(condition, F.col("days_late"))
    return [
        F.count_if(condition).alias("payment_count"),
        F.sum(lateness).alias("lateness_total"),
        F.count(lateness).alias("lateness_count"),
        F.count_if(condition & F.col("is_disputed")).alias("disputed_count"),
        F.max(F.when(condition, F.col("payment_date"))).alias("last_payment_date"),
    ]


def payment_merge_aggs() -> dict[str, Column]:
    """Return the aggregates that merge ``payment_partial_aggs`` results across months or batches."""
    additive_columns = (
        "payment_count",
        "lateness_total",
        "lateness_count",
        "disputed_count",
    )
    return {
        **{name: F.sum(name) for name in additive_columns},
        "last_payment_date": F.max("last_payment_date"),
    }


def with_behaviour_metrics(partial_aggs: DataFrame, as_of: Column | date) -> DataFrame:
    """Derive average days late, dispute rate and days since the last payment from ``payment_partial_aggs`` results."""
    mean_lateness = coalesce_zero(
        exact_ratio("lateness_total", "lateness_count", "decimal(14,2)")
    )
    # Clamp the mean: placeholder due dates such as 9999-12-31 can overflow its decimal type.
    max_value = F.lit("999999.99").cast("decimal(8,2)")
    return partial_aggs.withColumns(
        {
            "avg_days_late": F.greatest(
                F.least(mean_lateness, max_value), -max_value
            ).cast("decimal(8,2)"),
            "dispute_rate": exact_ratio("disputed_count", "payment_count"),
            "days_since_last_payment": F.coalesce(
                days_since("last_payment_date", as_of), F.lit(NEVER_PAID_DAYS)
            ),
        }
    )


def aggregate_vendor_payments(
    enriched: DataFrame, as_of: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate payment count, lateness, disputes, recency and amounts per vendor. Null vendor ids form one group."""
    partial_aggs = enriched.groupBy(*scope, "vendor_id").agg(
        *payment_partial_aggs(), *amount_sums(to_cents("amount"))
    )
    amount_metrics = {
        "avg_payment_amount": coalesce_zero(mean_amount()),
        "stddev_payment_amount": amount_stddev(),
    }
    return with_behaviour_metrics(partial_aggs, as_of).withColumns(amount_metrics)


def count_vendor_orders(orders: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count purchase orders per vendor, regardless of status."""
    return orders.groupBy(*scope, "vendor_id").agg(F.count("*").alias("po_count"))


def compute_vendor_stats(
    enriched: DataFrame, orders: DataFrame, as_of: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute payment and order statistics per paid vendor. Both sides are aggregated by vendor before the join."""
    joined = aggregate_vendor_payments(enriched, as_of, scope).join(
        count_vendor_orders(orders, scope), [*scope, "vendor_id"], "left"
    )
    return joined.select(
        *scope,
        "vendor_id",
        "payment_count",
        "avg_days_late",
        "dispute_rate",
        "avg_payment_amount",
        "stddev_payment_amount",
        "last_payment_date",
        "days_since_last_payment",
        coalesce_zero("po_count").alias("po_count"),
        safe_ratio(coalesce_zero("po_count"), "payment_count").alias(
            "po_to_payment_ratio"
        ),
    )


def build_vendor_summary(
    vendors: DataFrame, stats: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build one unscored row per vendor in the vendor master, including vendors with no payments."""
    joined = fill_defaults(
        vendors.join(stats, [*scope, "vendor_id"], "left"), UNPAID_DEFAULTS
    )
    order_ratio = exact_ratio(
        coalesce_zero("po_count"), F.greatest("payment_count", F.lit(1)), "decimal(8,4)"
    )
    return joined.select(
        *scope,
        "vendor_id",
        "vendor_name",
        "category",
        "credit_tier",
        "avg_days_late",
        "payment_count",
        "dispute_rate",
        "days_since_last_payment",
        order_ratio.alias("po_to_payment_ratio"),
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in MODEL_COLUMNS.items()
        ),
    )


def build_vendor_profiles(stats: DataFrame, vendors: DataFrame) -> DataFrame:
    """Left join credit tier and category onto the vendor statistics, excluding null vendor ids."""
    vendor_attributes = vendors.select("vendor_id", "credit_tier", "category")
    return stats.filter(F.col("vendor_id").isNotNull()).join(
        vendor_attributes, "vendor_id", "left"
    )


def build_profiles_from_ledger(ledger: Ledger, as_of: date) -> DataFrame:
    """Build vendor profiles directly from the ledger tables."""
    stats = compute_vendor_stats(
        enrich_payments(ledger.payments, ledger.invoices), ledger.purchase_orders, as_of
    )
    return build_vendor_profiles(stats, ledger.vendor_master)


def build_derived_relations(
    ledger: Ledger,
    as_of: date,
    scope: Sequence[str] = (),
    enriched: DataFrame | None = None,
    store_stats: bool = False,
    stats_from: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the three relations derived from the ledger tables, keyed by the names that the quality checks use.

    Pass ``enriched`` if it is already stored. ``store_stats`` materializes the statistics eagerly, so payments are
    aggregated only once. ``stats_from`` holds the same enriched payments in a form that is cheaper to aggregate.
    """
    if enriched is None:
        enriched = enrich_payments(ledger.payments, ledger.invoices, scope)
    stats = compute_vendor_stats(
        enriched if stats_from is None else stats_from,
        ledger.purchase_orders,
        as_of,
        scope,
    )
    if store_stats:
        stats = materialize(stats)
    summary = build_vendor_summary(ledger.vendor_master, stats, scope)
    return {
        "enriched": build_enriched_view(enriched, scope),
        "stats": stats,
        "summary": summary,
    }


def create_empty_flags(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], FLAG_SCHEMA)
