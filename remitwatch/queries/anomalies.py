"""Entry points for the payment anomaly detector.

Each entry point first trains on its input tables, unless it is given a ``models_dir`` with production models or
the ``published_dir`` of a daily run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.dates import month_start
from remitwatch.models.evaluation import flag_rate
from remitwatch.models.registry import ANOMALY_DETECTOR
from remitwatch.operators import planting
from remitwatch.plans import dashboards, training
from remitwatch.plans.names import FLAGS
from remitwatch.plans.serving import PublishedRun
from remitwatch.queries.common import (
    LAST_YEAR_END,
    RUN_TIME,
    compute_features_from_scan,
)
from remitwatch.queries.workspace import Workspace
from remitwatch.schemas import SCORE
from remitwatch.sources.scratch import materialize
from remitwatch.sources.tables import read_table, read_tables

LABELLED_PAYMENTS = "labelled_payments"


def train_anomaly_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and promote the isolation forest; return its version, cutoff and flag rate from the run log."""
    workspace = Workspace(spark, data_dir, output_dir)
    version = training.train_anomaly_detector(
        workspace.payment_features(), workspace.registry
    )
    metric_types = {
        "n_samples": "bigint",
        "cutoff": "double",
        "n_flagged": "bigint",
        "flag_rate": SCORE,
    }
    return workspace.registry.training_metrics(ANOMALY_DETECTOR, version, metric_types)


def score_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each payment's raw score, distance from the cutoff and score normalized to [0, 1] within the batch."""
    scored = Workspace(
        spark, data_dir, output_dir, models_dir=models_dir
    ).score_payments()
    return scored.select(
        "payment_id",
        "vendor_id",
        "raw_score",
        "decision_value",
        "anomaly_score",
        "is_outlier",
    )


def flag_anomalous_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    models_dir: str | None = None,
) -> DataFrame:
    """Overwrite the flag table with the model's outliers, each labelled with the fraud pattern it resembles."""
    return (
        Workspace(spark, data_dir, output_dir, run_time, models_dir)
        .flag_payments()
        .read(FLAGS)
    )


def anomaly_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    published_dir: str | None = None,
) -> DataFrame:
    """Publish the tables for the payment anomaly dashboard and return its ranked flags."""
    workspace = Workspace(spark, data_dir, output_dir, run_time)
    if published_dir:
        run = PublishedRun.open(spark, published_dir)
        flags, vendors = run.flags, run.summary
    else:
        flags = workspace.flag_payments().read(FLAGS)
        vendors = read_table(spark, data_dir, "vendor_master")
    return dashboards.publish_anomaly_page(flags, vendors, workspace.store).read(
        "flag_ranking"
    )


def score_later_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = LAST_YEAR_END,
) -> DataFrame:
    """Return the monthly flag rate of a model trained only on payments through ``trained_until``.

    Drift in the rate indicates that the model needs retraining.
    """
    payments, invoices = read_tables(spark, data_dir, "payments", "invoices")
    train_payments = payments.filter(F.col("payment_date") <= F.lit(trained_until))
    detector = Workspace(spark, data_dir, output_dir).detector(
        materialize(compute_features_from_scan(train_payments, invoices))
    )

    month = month_start("payment_date")
    in_training = F.coalesce(month <= F.lit(trained_until), F.lit(False))
    return flag_rate(
        detector.transform(
            compute_features_from_scan(payments, invoices, "payment_date")
        ),
        [month.alias("month"), in_training.alias("in_training")],
        F.avg("raw_score").alias("mean_raw_score"),
        F.lit(detector.getCutoff()).alias("cutoff"),
    )


def detector_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject labelled synthetic fraud into the payments, train without the labels, and report recall per pattern."""
    workspace = Workspace(spark, data_dir, output_dir)
    payments, invoices = read_tables(spark, data_dir, "payments", "invoices")
    injectors = (
        planting.inject_velocity_spikes,
        planting.inject_round_amounts,
        planting.inject_bursts,
    )
    combined = planting.union_payments(
        payments, *(inject(invoices) for inject in injectors)
    )
    labelled = workspace.store.publish(replace={LABELLED_PAYMENTS: combined}).read(
        LABELLED_PAYMENTS
    )

    features = materialize(
        compute_features_from_scan(labelled, invoices, "injected_type")
    )
    return flag_rate(
        workspace.detector(features).transform(features), ["injected_type"]
    )
