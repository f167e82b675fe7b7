"""Entry points that apply the change feed of new and corrected payments in batch mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitwatch.operators.feed import compare_flags, compare_totals, vendor_totals
from remitwatch.operators.patterns import rule_flags
from remitwatch.plans import feed as jobs
from remitwatch.queries.common import create_output_store
from remitwatch.schemas import PAYMENTS
from remitwatch.sources.tables import read_tables


def merge_payment_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the payments; return the merged table with each row's merge action."""
    payments, feed = read_tables(spark, data_dir, "payments", "payment_feed")
    snapshot = jobs.merge_payment_feed(
        payments, feed, create_output_store(spark, output_dir)
    )
    merged = snapshot.read(PAYMENTS.name).select(*PAYMENTS.columns)
    return merged.join(snapshot.read(jobs.MERGE_ACTIONS), "payment_id", "left").fillna(
        {"action": "unchanged"}
    )


def incremental_vendor_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish vendor payment totals, update only those affected by the feed, and return the totals with deltas."""
    payments, feed = read_tables(spark, data_dir, "payments", "payment_feed")
    store = create_output_store(spark, output_dir)
    before = store.publish(replace={jobs.VENDOR_TOTALS: vendor_totals(payments)})
    after = jobs.update_vendor_totals(payments, feed, store)
    return compare_totals(
        before.read(jobs.VENDOR_TOTALS), after.read(jobs.VENDOR_TOTALS)
    )


def flag_changes_after_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rule flags, update them from the feed, and return those raised, cleared or reclassified."""
    payments, feed = read_tables(spark, data_dir, "payments", "payment_feed")
    store = create_output_store(spark, output_dir)
    before = store.publish(replace={jobs.RULE_FLAGS: rule_flags(payments)})
    after = jobs.update_rule_flags(payments, feed, store)
    return compare_flags(before.read(jobs.RULE_FLAGS), after.read(jobs.RULE_FLAGS))
