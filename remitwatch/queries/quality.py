"""The data quality gate and drill-down queries for each type of check."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from remitwatch.operators import feed, quality
from remitwatch.operators.warehouse import build_derived_relations, build_enriched_view
from remitwatch.plans.names import QUALITY_REPORT
from remitwatch.plans.warehouse import run_quality_gate
from remitwatch.policy import VALID_LATENESS_RANGE
from remitwatch.queries.common import (
    AS_OF,
    RUN_TIME,
    create_output_store,
    read_enriched,
)
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.tables import read_ledger, read_table


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 23 warehouse checks. Scoring into ``output_dir`` is blocked while the stored report contains an error."""
    ledger = read_ledger(spark, data_dir)
    store = create_output_store(spark, output_dir)
    with scratch_scope():
        enriched_df = materialize(build_enriched_view(read_enriched(spark, data_dir)))
        derived_relations = build_derived_relations(ledger, AS_OF, enriched=enriched_df)
        return run_quality_gate(ledger, derived_relations, store).read(QUALITY_REPORT)


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the time since each table was last loaded and whether it breaches the warning or error threshold."""
    return quality.check_source_freshness(read_ledger(spark, data_dir), run_time)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each business table, for reconciliation with the source systems."""
    return quality.count_table_rows(read_ledger(spark, data_dir).by_name())


def duplicate_payment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate payment IDs in the feed, distinguishing redeliveries from corrections."""
    return feed.find_duplicate_payment_keys(read_table(spark, data_dir, "payment_feed"))


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors missing a category, and orders, invoices and payments missing a vendor ID."""
    return quality.find_missing_required_values(read_ledger(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose foreign key references a nonexistent vendor, order or invoice."""
    return quality.find_orphan_references(read_ledger(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit tiers and statuses outside the accepted values, with a row count for each."""
    return quality.find_invalid_values(
        {
            table_name: read_table(spark, data_dir, table_name)
            for table_name, _ in quality.ACCEPTED_VALUES
        }
    )


def lateness_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with ``days_late`` outside the valid range, which usually indicates an incorrect date."""
    out_of_range_df = quality.check_range(
        read_enriched(spark, data_dir), "days_late", *VALID_LATENESS_RANGE
    )
    return out_of_range_df.select("payment_id", "vendor_id", "invoice_id", "days_late")


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the daily run would quarantine to pass the quality gate, with the reason for each."""
    return quality.get_quarantined_rows(
        quality.add_quarantine_reasons(read_ledger(spark, data_dir))
    ).drop("content")
