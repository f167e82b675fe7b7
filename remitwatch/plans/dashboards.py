"""Publishes the tables behind the two dashboard pages. Each page's tables are committed atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from remitwatch.operators import flag_reports, vendor_reports
from remitwatch.sources.scratch import scratch_scope
from remitwatch.sources.store import Snapshot, TableStore


@scratch_scope()
def publish_risk_page(summary: DataFrame, store: TableStore) -> Snapshot:
    return store.publish(
        replace={
            "risk_ranking": vendor_reports.risk_ranking(summary),
            "risk_headline": vendor_reports.compute_risk_kpis(summary),
            "risk_label_counts": vendor_reports.risk_label_counts(summary),
            "risk_against_lateness": vendor_reports.get_risk_vs_lateness(summary),
            "high_risk_vendors": vendor_reports.filter_vendors_by_label(summary),
        }
    )


@scratch_scope()
def publish_anomaly_page(
    flags: DataFrame, vendors: DataFrame, store: TableStore
) -> Snapshot:
    return store.publish(
        replace={
            "flag_ranking": flag_reports.flag_ranking(flags, vendors),
            "flag_headline": flag_reports.compute_anomaly_kpis(flags),
            "flag_type_counts": flag_reports.count_anomaly_types(flags),
            "flags_per_day": flag_reports.flags_per_day(flags).orderBy("payment_date"),
            "flag_types": flag_reports.get_distinct_values(flags, "anomaly_type"),
        }
    )
