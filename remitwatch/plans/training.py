"""Train, evaluate and promote the anomaly detector and the vendor risk classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from remitwatch.models.evaluation import (
    classification_report,
    confusion_matrix,
    cross_validate,
    macro_f1,
)
from remitwatch.models.isolation_forest import IsolationForest
from remitwatch.models.registry import (
    ANOMALY_DETECTOR,
    RISK_SCORER,
    ModelRegistry,
    TrainingRun,
)
from remitwatch.models.risk_forest import FOREST_PARAMS, VendorRiskModel, class_sizes
from remitwatch.operators.features import (
    RECORDED_COLUMNS,
    build_category_codes,
    payment_features,
    extract_recorded_payments,
    build_vendor_features,
)
from remitwatch.operators.grading import apply_rules
from remitwatch.operators.warehouse import (
    enrich_payments,
    build_profiles_from_ledger,
    build_vendor_profiles,
    compute_vendor_stats,
)
from remitwatch.schemas import PAYMENT_FEATURES, VENDOR_FEATURES, Ledger
from remitwatch.session import run_concurrently
from remitwatch.sources.scratch import materialize, scratch_scope


def materialize_vendor_profiles(ledger: Ledger, as_of: date) -> DataFrame:
    """Materialize paid vendors' metrics, tier and category for reuse in training, scoring and explanation."""
    return materialize(build_profiles_from_ledger(ledger, as_of))


def fit_anomaly_detector(
    features: DataFrame, location: str, kept: Sequence[str] = ()
) -> tuple[TrainingRun, DataFrame]:
    """Fit the payment anomaly detector on materialized features and save it.

    Returns the training run and the raw scores, with the ``kept`` columns passed through.
    """
    estimator = IsolationForest(inputCols=list(PAYMENT_FEATURES), keyCol="payment_id")
    model = estimator.fit_keeping(features, kept)
    model.save(location)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    n_samples, n_flagged, scored = model.summary
    metrics = {
        "n_samples": n_samples,
        "n_flagged": n_flagged,
        "flag_rate": n_flagged / max(n_samples, 1),
    }
    return (
        TrainingRun(location, params, {**metrics, "cutoff": model.getCutoff()}),
        scored,
    )


@scratch_scope()
def train_anomaly_detector(features: DataFrame, registry: ModelRegistry) -> int:
    """Fit the payment anomaly detector on materialized features, promote it and return its version."""
    run, _ = fit_anomaly_detector(features, registry.new_location(ANOMALY_DETECTOR))
    return registry.register(ANOMALY_DETECTOR, run)


def build_training_examples(
    profiles: DataFrame, category_codes: DataFrame
) -> DataFrame:
    """Build each vendor's features, labelled by the business rules because no ground-truth loss data exists."""
    return apply_rules(build_vendor_features(profiles, category_codes)).select(
        "vendor_id", *VENDOR_FEATURES, "risk_label"
    )


def fit_risk_classifier(
    profiles: DataFrame, location: str, evaluate: bool
) -> TrainingRun:
    """Fit the vendor risk model on materialized profiles and save it. Evaluation adds five cross-validation fits."""
    category_codes = build_category_codes(profiles)
    examples = materialize(build_training_examples(profiles, category_codes))
    class_counts = class_sizes(examples)
    params = {
        **FOREST_PARAMS,
        "classWeight": "balanced",
        "features": list(VENDOR_FEATURES),
    }
    metrics = {
        "n_samples": sum(class_counts.values()),
        **{f"n_{label}": count for label, count in class_counts.items()},
    }
    fit = partial(VendorRiskModel.fit, examples, category_codes, location)
    if not evaluate:
        fit()
        return TrainingRun(location, params, metrics)

    model, cv_results = run_concurrently(
        profiles.sparkSession, [fit, lambda: materialize(cross_validate(examples))]
    )
    confusion = materialize(confusion_matrix(model.forest.predict(examples)))
    metrics |= {
        "train_f1_macro": macro_f1(confusion).first()[0],
        "cv_f1_macro": cv_results.first()["mean_f1_macro"],
    }
    reports = {
        "confusion_matrix": confusion,
        "classification_report": classification_report(confusion),
        "cross_validation": cv_results,
        "feature_importances": model.forest.feature_importances(),
    }
    return TrainingRun(location, params, metrics, reports)


@scratch_scope()
def train_risk_classifier(
    profiles: DataFrame, registry: ModelRegistry, evaluate: bool = True
) -> int:
    """Fit the vendor risk model, promote it regardless of its metrics and return its version."""
    return registry.register(
        RISK_SCORER,
        fit_risk_classifier(profiles, registry.new_location(RISK_SCORER), evaluate),
    )


@scratch_scope()
def train_models(
    store_features: Callable[[], DataFrame],
    profiles: DataFrame,
    registry: ModelRegistry,
    evaluate: bool = True,
) -> dict[str, int]:
    """Train and promote both models concurrently, and return their versions.

    Risk model training does not wait for the payment features to be materialized.
    """
    tasks = {
        ANOMALY_DETECTOR: lambda: train_anomaly_detector(store_features(), registry),
        RISK_SCORER: lambda: train_risk_classifier(profiles, registry, evaluate),
    }
    return dict(
        zip(tasks, run_concurrently(registry.spark, list(tasks.values())), strict=True)
    )


@scratch_scope()
def train_on_ledger(
    ledger: Ledger, registry: ModelRegistry, as_of: date, evaluate: bool = True
) -> dict[str, int]:
    """Run ``train_models`` on the ledger tables, joining and materializing the payments once for both models."""
    enriched = enrich_payments(ledger.payments, ledger.invoices)
    features = materialize(
        payment_features(enriched, ledger.payments, *RECORDED_COLUMNS)
    )
    stats = compute_vendor_stats(
        extract_recorded_payments(features), ledger.purchase_orders, as_of
    )
    profiles = materialize(build_vendor_profiles(stats, ledger.vendor_master))
    return train_models(lambda: features, profiles, registry, evaluate)
