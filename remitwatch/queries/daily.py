"""Entry points for the end-to-end daily job and for serving its results.

Each entry point first trains both models, unless it is given a ``models_dir`` with production models or the
``published_dir`` of a daily run.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.attributions import format_drivers
from remitwatch.models.registry import ModelRegistry
from remitwatch.models.text import (
    ECHO_MODEL,
    QUOTING_MODEL,
    TextModel,
    choose_text_model,
)
from remitwatch.operators.briefs import SNAPSHOT_SIZES, with_briefs, with_fact_sheets
from remitwatch.operators.chat import answer_questions
from remitwatch.operators.flag_reports import add_vendor_flag_counts
from remitwatch.operators.grading import METRIC_COLUMNS, apply_rules
from remitwatch.plans.catalog import read_vendor_overview
from remitwatch.plans.daily import FLAGS_WRITTEN_CHECKPOINT, DailyRun
from remitwatch.plans.digest import append_digest
from remitwatch.plans.drop_runs import run_drops
from remitwatch.plans.loading import join_vendors_to_outcomes
from remitwatch.plans.names import DIGEST_LOG, FLAGS, SUMMARY
from remitwatch.plans.serving import PublishedRun
from remitwatch.plans.training import train_on_ledger
from remitwatch.policy import HIGH
from remitwatch.queries.common import RUN_TIME, resolve_output_dir
from remitwatch.queries.workspace import Workspace
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.scratch import materialize
from remitwatch.sources.tables import read_ledger, read_table

ANSWERS = "chat_answers"


class _SimulatedFailureError(Exception):
    """Raised to abort the first attempt when simulating failure recovery."""


def _create_initial_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    models_dir: str | None = None,
) -> DailyRun:
    """Create a daily run that uses the models in ``models_dir``, or else trains new ones on the run's valid rows."""
    root = resolve_output_dir(spark, output_dir)
    run = DailyRun(spark, data_dir, root, models_dir or f"{root}/models", run_time)
    if not models_dir:
        run.train_models(evaluate=False)
    return run


def _get_scored_run(workspace: Workspace, published_dir: str | None) -> PublishedRun:
    return (
        PublishedRun.open(workspace.spark, published_dir)
        if published_dir
        else workspace.score_everything()
    )


def daily_risk_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    models_dir: str | None = None,
) -> DataFrame:
    """Process the raw tables into published scores, flags and a digest; return the summary with flag counts."""
    snapshot = _create_initial_run(
        spark, data_dir, output_dir, run_time, models_dir
    ).run()
    score_columns = ["risk_score", "risk_label", "anomaly_score", "scored_at"]
    summary = add_vendor_flag_counts(snapshot.read(SUMMARY), snapshot.read(FLAGS))
    return summary.select(
        "vendor_id", *METRIC_COLUMNS, *score_columns, "flag_count", "shap_values"
    )


def resume_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a failure partway through scoring, resume the daily job, and return the per-stage report."""

    def fail_after_flags(checkpoint: str) -> None:
        if checkpoint == FLAGS_WRITTEN_CHECKPOINT:
            raise _SimulatedFailureError

    run = _create_initial_run(spark, data_dir, output_dir, run_time)
    with suppress(_SimulatedFailureError):
        replace(run, on_progress=fail_after_flags).run()
    run.run()
    return run.stage_report()


def daily_run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    models_dir: str | None = None,
) -> DataFrame:
    """Process each CSV file drop into published scores, flags and a digest; return its vendors or failure status."""
    workspace = Workspace(spark, data_dir, output_dir, run_time, models_dir)
    if not models_dir:
        train_on_ledger(
            read_ledger(spark, data_dir), workspace.registry, run_time.date()
        )
    snapshot = run_drops(
        read_table(spark, data_dir, "drop_lines"),
        workspace.store,
        workspace.registry,
        run_time,
    )

    summary = add_vendor_flag_counts(
        snapshot.read(SUMMARY), snapshot.read(FLAGS), scope=["drop_id"]
    )
    graded = apply_rules(
        summary.withColumnRenamed("risk_label", "model_label")
    ).withColumns(
        {
            "rule_label": F.when(F.col("payment_count") > 0, F.col("risk_label")),
            "risk_label": F.col("model_label"),
        }
    )
    return join_vendors_to_outcomes(snapshot, graded).select(
        *(
            "drop_id",
            "vendor_id",
            "status",
            "payment_count",
            "avg_days_late",
            "dispute_rate",
            "rule_label",
        ),
        *("risk_score", "risk_label", "anomaly_score", "flag_count", "shap_values"),
    )


def serve_published_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    published_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return all items on the risk, anomaly and digest pages, built only from a daily run's published output."""
    if not published_dir:
        run = _create_initial_run(spark, data_dir, output_dir, run_time, models_dir)
        published_dir = run.run().store.root
        models_dir = run.models_dir
    elif not models_dir:
        raise ValueError(
            "The pages count the models' versions, so a published_dir needs its models_dir"
        )
    return PublishedRun.open(spark, published_dir).pages(
        ModelRegistry(spark, models_dir)
    )


def query_warehouse_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    namespace: str = "vendor_risk",
    models_dir: str | None = None,
) -> DataFrame:
    """Publish a daily run to the catalog, then query the vendor overview by name from a new session."""
    replace(
        _create_initial_run(spark, data_dir, output_dir, run_time, models_dir),
        namespace=namespace,
    ).run()
    query_session = spark.newSession()
    query_session.conf.set(
        "spark.sql.shuffle.partitions", get_shuffle_partitions(spark)
    )
    return materialize(read_vendor_overview(query_session, namespace), reader=spark)


def scored_vendor_briefs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    published_dir: str | None = None,
) -> DataFrame:
    """Build each vendor's one-line brief and full fact sheet from the model scores, flags and attributions."""
    vendors = _get_scored_run(
        Workspace(spark, data_dir, output_dir, run_time), published_dir
    ).portfolio.vendors
    return with_fact_sheets(with_briefs(vendors)).select(
        *("vendor_id", "payment_count", "risk_score", "risk_label", "flag_count"),
        *("dispute_text", "late_text", "score_text"),
        F.coalesce(format_drivers(F.col("drivers")), F.array()).alias("drivers"),
        "brief",
        F.col("deep_dive").alias("fact_sheet"),
    )


def write_daily_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    provider: str = ECHO_MODEL.provider,
    text_models: Sequence[TextModel] = (ECHO_MODEL,),
    published_dir: str | None = None,
) -> DataFrame:
    """Summarize the day's scores, flags and drivers with a text model; append to the digest log and return the log."""
    model = choose_text_model(provider, text_models)
    workspace = Workspace(spark, data_dir, output_dir, run_time)
    portfolio = _get_scored_run(workspace, published_dir).portfolio
    digest_log = read_table(spark, data_dir, DIGEST_LOG)
    return append_digest(portfolio, model, digest_log, workspace.store, run_time).read(
        DIGEST_LOG
    )


def answer_chat_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    model: TextModel = QUOTING_MODEL,
    published_dir: str | None = None,
    skip_answered: bool = False,
    listed_high_risk: int = SNAPSHOT_SIZES[HIGH],
) -> DataFrame:
    """Answer each chat's latest question with a chat model, using the scores, flags and full chat history.

    The context lists the first ``listed_high_risk`` high-risk vendors and their total count. With ``skip_answered``,
    the model is not called for questions that already have an answer.
    """
    workspace = Workspace(spark, data_dir, output_dir, run_time)
    turns = read_table(spark, data_dir, "chat_turns")
    portfolio = _get_scored_run(workspace, published_dir).portfolio
    vendor_limits = SNAPSHOT_SIZES | {HIGH: listed_high_risk}
    answers = answer_questions(
        turns, portfolio.stored(), model, skip_answered, vendor_limits
    )
    return workspace.store.publish(replace={ANSWERS: answers}).read(ANSWERS)
