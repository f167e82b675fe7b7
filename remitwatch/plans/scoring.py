"""Score with trained models and write the results to the warehouse. A failed quality gate blocks every write."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.attributions import attributions_to_json
from remitwatch.models.explaining import (
    explain_risk,
    explode_attributions,
    high_risk_profiles,
)
from remitwatch.models.isolation_forest import IsolationForestModel
from remitwatch.models.registry import RISK_SCORER, ModelRegistry
from remitwatch.models.risk_forest import VendorRiskModel
from remitwatch.operators.joins import update_by_key
from remitwatch.operators.scores import (
    build_anomaly_flags,
    normalize_anomaly_score,
    build_vendor_score_updates,
    compute_vendor_max_anomaly,
)
from remitwatch.operators.vendor_reports import mean_abs_attribution
from remitwatch.plans.names import FLAGS, SUMMARY, MAX_ANOMALY_SCORES
from remitwatch.plans.warehouse import enforce_quality_gate
from remitwatch.schemas import PAYMENT_FEATURES
from remitwatch.sources.scratch import materialize
from remitwatch.sources.store import Snapshot, TableStore


def score_payments(
    features: DataFrame, detector: IsolationForestModel, if_outlier: Sequence[str] = ()
) -> DataFrame:
    """Compute each payment's raw and batch-normalized score, materializing the model output so inference runs once.

    The columns in ``if_outlier`` are populated only for outliers and are null for all other payments.
    """
    outlier_columns = {
        name: F.when(F.col("is_outlier"), F.col(name)) for name in if_outlier
    }
    predictions = detector.transform(features).withColumns(outlier_columns)
    scored = materialize(
        predictions.select(*get_passthrough_columns(features), "raw_score")
    )
    return normalize_anomaly_score(detector.apply_cutoff(scored))


def get_passthrough_columns(features: DataFrame) -> list[str]:
    """Return the columns needed after inference. The daily count is the only feature used to classify a flag."""
    return [
        name
        for name in features.columns
        if name not in PAYMENT_FEATURES or name == "daily_payment_count"
    ]


def replace_flags(scored: DataFrame, store: TableStore, run_time: datetime) -> Snapshot:
    """Overwrite the flags with the outliers from ``score_payments`` and store each vendor's maximum anomaly score."""
    enforce_quality_gate(store.latest())
    tables = {
        FLAGS: build_anomaly_flags(scored, run_time),
        MAX_ANOMALY_SCORES: compute_vendor_max_anomaly(scored),
    }
    return store.publish(replace=tables)


def with_scores(
    summary: DataFrame,
    profiles: DataFrame,
    model: VendorRiskModel,
    max_anomalies: DataFrame | None,
    run_time: datetime,
) -> DataFrame:
    """Update the summary's paid vendors with risk score, label, timestamp and, if provided, maximum anomaly score."""
    return update_by_key(
        summary,
        build_vendor_score_updates(model.score(profiles), max_anomalies, run_time),
        "vendor_id",
    )


def with_explanations(
    summary: DataFrame, profiles: DataFrame, model: VendorRiskModel
) -> tuple[DataFrame, DataFrame]:
    """Set attributions on a materialized summary's high-risk vendors and clear them on all others.

    Returns the updated summary and the exploded attributions.
    """
    summary = summary.withColumn("shap_values", F.lit(None).cast("string"))
    explained = explain_risk(model, high_risk_profiles(profiles, summary))
    updates = explained.select(
        "vendor_id", attributions_to_json(F.col("attributions")).alias("shap_values")
    )
    return update_by_key(summary, updates, "vendor_id"), explode_attributions(explained)


def score_vendors(
    profiles: DataFrame, model: VendorRiskModel, store: TableStore, run_time: datetime
) -> Snapshot:
    """Score the stored summary, including anomaly scores if ``replace_flags`` has run on this store."""
    snapshot = store.latest()
    enforce_quality_gate(snapshot)
    max_anomalies = (
        snapshot.read(MAX_ANOMALY_SCORES) if MAX_ANOMALY_SCORES in snapshot else None
    )
    scored = with_scores(
        snapshot.read(SUMMARY), profiles, model, max_anomalies, run_time
    )
    return store.publish(replace={SUMMARY: scored})


def explain_high_risk(
    profiles: DataFrame, model: VendorRiskModel, store: TableStore
) -> DataFrame:
    """Publish the summary with attributions for high-risk vendors only, and return the exploded attributions."""
    snapshot = store.latest()
    enforce_quality_gate(snapshot)
    summary, explanations = with_explanations(snapshot.read(SUMMARY), profiles, model)
    store.publish(replace={SUMMARY: summary})
    return explanations


def log_attributions(
    explanations: DataFrame, registry: ModelRegistry, version: int
) -> None:
    """Add each feature's mean absolute attribution to the risk model's run log."""
    feature_rows = mean_abs_attribution(explanations).collect()
    metrics = {
        f"mean_abs_{row.feature}": row.mean_abs_attribution for row in feature_rows
    }
    registry.log_run(RISK_SCORER, version, "explanation", metrics)


def score_and_explain(
    profiles: DataFrame, registry: ModelRegistry, store: TableStore, run_time: datetime
) -> DataFrame:
    """Atomically replace the stored summary's scores and attributions using the production risk model.

    No model is trained or promoted, so this also applies a model rollback. Returns the exploded attributions.
    """
    snapshot = store.latest()
    version = registry.production_version(RISK_SCORER)
    enforce_quality_gate(snapshot)
    model = registry.load(RISK_SCORER, version)
    scored = materialize(
        with_scores(snapshot.read(SUMMARY), profiles, model, None, run_time)
    )
    summary, explanations = with_explanations(scored, profiles, model)
    store.publish(replace={SUMMARY: summary})
    log_attributions(explanations, registry, version)
    return explanations
