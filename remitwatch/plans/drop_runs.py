"""The daily job for a batch of file drops: load, quality gate, score, explain and digest each drop independently.

A single plan processes all drops, regardless of their number or size skew. During scoring, vendor ids are prefixed
with the drop id, which keeps the drops isolated in every per-vendor step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.models.text import ECHO_MODEL, TextModel
from remitwatch.operators.briefs import build_model_portfolio
from remitwatch.operators.features import payment_features
from remitwatch.operators.joins import semi_join
from remitwatch.operators.scores import (
    FLAG_DISPLAY_COLUMNS,
    build_anomaly_flags,
    normalize_score_per_batch,
    compute_vendor_max_anomaly,
)
from remitwatch.operators.warehouse import build_vendor_profiles
from remitwatch.plans import scoring
from remitwatch.plans.digest import generate_scoped_digests
from remitwatch.plans.loading import load_and_validate, replace_drop_rows
from remitwatch.plans.names import DIGEST_LOG, FLAGS, SUMMARY
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import Snapshot, TableStore


@scratch_scope()
def run_drops(
    lines: DataFrame,
    store: TableStore,
    registry: ModelRegistry,
    run_time: datetime,
    text_model: TextModel = ECHO_MODEL,
) -> Snapshot:
    """Atomically publish the summary, flags and digest for each drop that loads and passes the quality gate.

    Uses the production models without retraining. A rejected or blocked drop keeps its previously published rows.
    """
    detector = registry.load(ANOMALY_DETECTOR)
    risk_model = registry.load(RISK_SCORER)
    snapshot, derived, passed_drops = load_and_validate(lines, store, run_time)
    enriched, stats, unscored = (
        materialize(_add_drop_prefix(semi_join(derived[name], passed_drops)))
        for name in ("enriched", "stats", "summary")
    )

    features = payment_features(enriched, enriched, "drop_id", *FLAG_DISPLAY_COLUMNS)
    scored_payments = normalize_score_per_batch(
        materialize(detector.transform(features)), "drop_id"
    )
    flags = materialize(build_anomaly_flags(scored_payments, run_time))

    profiles = build_vendor_profiles(stats, unscored)
    scored = materialize(
        scoring.with_scores(
            unscored,
            profiles,
            risk_model,
            compute_vendor_max_anomaly(scored_payments),
            run_time,
        )
    )
    summary = materialize(scoring.with_explanations(scored, profiles, risk_model)[0])

    portfolios = (
        build_model_portfolio(summary, stats, flags)
        ._replace(scope=["drop_id"])
        .stored()
    )
    return store.publish(
        replace=replace_drop_rows(
            snapshot,
            passed_drops,
            {SUMMARY: _split_drop_prefix(summary), FLAGS: _split_drop_prefix(flags)},
        ),
        append={
            DIGEST_LOG: generate_scoped_digests(
                portfolios, text_model, snapshot, run_time
            )
        },
    )


def _add_drop_prefix(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "vendor_id", F.concat_ws("/", F.col("drop_id").cast("string"), "vendor_id")
    )


def _split_drop_prefix(df: DataFrame) -> DataFrame:
    parts = F.split("vendor_id", "/", 2)
    return df.withColumns({"drop_id": parts[0].cast("bigint"), "vendor_id": parts[1]})
