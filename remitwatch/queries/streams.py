"""Streaming jobs that process all available input and stop. Reruns with the same ``output_dir`` read only new files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitwatch.models.registry import ANOMALY_DETECTOR
from remitwatch.plans.training import train_anomaly_detector
from remitwatch.queries.common import AS_OF, create_output_store
from remitwatch.queries.workspace import Workspace
from remitwatch.sources.scratch import scratch_scope
from remitwatch.sources.tables import read_table, read_tables, stream_table
from remitwatch.streaming import feed, payments


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated feed messages, adding days past the invoice due date and a flag for messages sent late."""
    store = create_output_store(spark, output_dir)
    messages = stream_table(spark, data_dir, "payment_feed")
    feed.ingest_feed(
        messages, read_table(spark, data_dir, "invoices"), store
    ).awaitTermination()
    return feed.LANDED_MESSAGES.read(store.latest())


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain payment counts, dispute counts and total amounts per date, handling out-of-order corrections."""
    store = create_output_store(spark, output_dir)
    feed.maintain_daily_totals(
        stream_table(spark, data_dir, "payment_feed"), store
    ).awaitTermination()
    return feed.DAILY_TOTALS.read(store.latest())


def stream_anomaly_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score feed messages between daily runs with the production anomaly detector, training one if none exists."""
    workspace = Workspace(spark, data_dir, output_dir)
    if ANOMALY_DETECTOR not in workspace.registry:
        with scratch_scope():
            train_anomaly_detector(
                workspace.payment_features(carried=()), workspace.registry
            )
    detector = workspace.registry.load(ANOMALY_DETECTOR)
    messages = stream_table(spark, data_dir, "payment_feed")
    history_tables = read_tables(spark, data_dir, "payments", "invoices")
    feed.score_feed(
        messages, *history_tables, detector, workspace.store
    ).awaitTermination()
    return feed.SCORED_MESSAGES.read(workspace.store.latest())


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per vendor and date that reaches eight payments, recording the eighth as the trigger."""
    store = create_output_store(spark, output_dir)
    payments.raise_velocity_alerts(
        stream_table(spark, data_dir, "payments"), store
    ).awaitTermination()
    return payments.VELOCITY_ALERTS.read(store.latest())


def stream_vendor_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update each vendor's rule-based risk grade as its payments arrive."""
    store = create_output_store(spark, output_dir)
    static_tables = read_tables(spark, data_dir, "invoices", "vendor_master")
    payments.maintain_vendor_grades(
        stream_table(spark, data_dir, "payments"), *static_tables, as_of, store
    ).awaitTermination()
    return payments.VENDOR_GRADES.read(store.latest())


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each vendor's payments with a 60-day inactivity gap to detect reactivated dormant vendors."""
    store = create_output_store(spark, output_dir)
    payments.track_activity_spells(
        stream_table(spark, data_dir, "payments"), store
    ).awaitTermination()
    return payments.ACTIVITY_SESSIONS.read(store.latest())
