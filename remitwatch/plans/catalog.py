"""Registers the daily job's views and scored tables under stable names, for any session on the same catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.numbers import money_sum
from remitwatch.operators.staging import fill_defaults
from remitwatch.operators.warehouse import ENRICHED_COLUMNS
from remitwatch.plans.names import ENRICHED, FLAGS, STATS, SUMMARY
from remitwatch.schemas import INVOICES, PAYMENTS, PURCHASE_ORDERS, VENDORS
from remitwatch.sources.files import qualify_path
from remitwatch.sources.store import Snapshot

# Maps each view name to its underlying table in the run's working store.
VIEWS = {
    "stg_vendors": VENDORS.name,
    "stg_purchase_orders": PURCHASE_ORDERS.name,
    "stg_invoices": INVOICES.name,
    "stg_payments": PAYMENTS.name,
    "int_vendor_payment_joined": ENRICHED,
    "int_vendor_payment_stats": STATS,
}


def register_catalog_tables(
    namespace: str, work: Snapshot, published: Snapshot
) -> None:
    """Point six views and two external tables at a completed run. No data is copied, and each switches atomically."""
    spark = published.store.spark

    def get_table_location(snapshot: Snapshot, table: str) -> str:
        (path,) = snapshot.folders(table)
        return qualify_path(spark, path)

    namespace_location = qualify_path(spark, f"{published.store.root}/_catalog")
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": namespace, "folder": namespace_location},
    )
    for view, table in VIEWS.items():
        escaped_path = get_table_location(work, table).replace("`", "``")
        select_list = ", ".join(ENRICHED_COLUMNS) if table == ENRICHED else "*"
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{view} AS SELECT {select_list} FROM parquet.`{escaped_path}`"
        )
    for table in (SUMMARY, FLAGS):
        name = f"{namespace}.{table}"
        location = get_table_location(published, table)
        if spark.catalog.tableExists(name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {"name": name, "folder": location},
            )
        else:
            spark.catalog.createTable(
                name, location, "parquet", published.read(table).schema
            )


def read_vendor_overview(spark: SparkSession, namespace: str) -> DataFrame:
    """Summarize each vendor's orders, invoices, payments, risk label and flags using only catalog tables and views."""

    def read_relation(relation: str) -> DataFrame:
        return spark.table(f"{namespace}.{relation}")

    def aggregate_by_vendor(relation: str, **aggs) -> DataFrame:
        return (
            read_relation(relation)
            .groupBy("vendor_id")
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
        )

    overview = read_relation("stg_vendors").select("vendor_id", "vendor_name")
    for vendor_metrics in (
        aggregate_by_vendor("stg_purchase_orders", order_count=F.count("*")),
        aggregate_by_vendor("stg_invoices", invoice_count=F.count("*")),
        aggregate_by_vendor("stg_payments", paid_total=money_sum("amount")),
        aggregate_by_vendor(
            "int_vendor_payment_joined", max_days_late=F.max("days_late")
        ),
        read_relation("int_vendor_payment_stats").select(
            "vendor_id", "last_payment_date"
        ),
        read_relation(SUMMARY).select("vendor_id", "risk_label"),
        aggregate_by_vendor(
            FLAGS, flag_count=F.count("*"), flagged_total=money_sum("amount")
        ),
    ):
        overview = overview.join(vendor_metrics, "vendor_id", "left")
    zero_fill_columns = (
        "order_count",
        "invoice_count",
        "paid_total",
        "flag_count",
        "flagged_total",
    )
    return fill_defaults(overview, dict.fromkeys(zero_fill_columns, 0))
