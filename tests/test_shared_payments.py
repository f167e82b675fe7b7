"""Tests that both models and the warehouse share one materialized copy of the payments."""

import pytest
from pyspark.sql import DataFrameWriter

from remitwatch.operators import features, scores
from remitwatch.operators.warehouse import (
    enrich_payments,
    build_enriched_view,
    build_profiles_from_ledger,
    compute_vendor_stats,
)
from remitwatch.plans import scoring, training
from remitwatch.plans.daily import DailyRun
from remitwatch.plans.names import ENRICHED
from remitwatch.queries.workspace import Workspace
from remitwatch.sources.tables import read_ledger
from tests.ledgers import AS_OF, RUN_TIME
from tests.support import assert_same_rows


@pytest.fixture
def written(monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


def test_vendor_stats_match_between_features_and_enriched_payments(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    enriched_df = enrich_payments(ledger.payments, ledger.invoices)
    orders = ledger.purchase_orders
    recorded_df = features.extract_recorded_payments(
        features.payment_features(
            enriched_df, ledger.payments, *features.RECORDED_COLUMNS
        )
    )
    assert_same_rows(
        compute_vendor_stats(recorded_df, orders, AS_OF),
        compute_vendor_stats(enriched_df, orders, AS_OF),
    )


def test_training_both_models_materializes_payments_once(
    spark, awkward_dir, written, monkeypatch
):
    def fake_train_models(materialize_features, profiles, *_):
        materialize_features()
        return profiles.toArrow()

    ledger = read_ledger(spark, awkward_dir)
    monkeypatch.setattr(training, "train_models", fake_train_models)
    assert_same_rows(
        training.train_on_ledger(ledger, None, AS_OF),
        build_profiles_from_ledger(ledger, AS_OF),
    )
    assert sum("payment_id" in df.columns for df in written) == 1


def test_flags_and_max_scores_need_detail_columns_only_for_outliers(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    features_df = workspace.payment_features()
    detector = workspace.detector(features_df)
    full_df, sparse_df = (
        scoring.score_payments(features_df, detector, detail_columns)
        for detail_columns in ((), scores.FLAG_DETAIL_COLUMNS)
    )

    assert_same_rows(
        scores.build_anomaly_flags(sparse_df, RUN_TIME),
        scores.build_anomaly_flags(full_df, RUN_TIME),
    )
    assert_same_rows(
        scores.compute_vendor_max_anomaly(sparse_df),
        scores.compute_vendor_max_anomaly(full_df),
    )
    detailed_df = sparse_df.dropna("all", subset=scores.FLAG_DETAIL_COLUMNS)
    assert (
        0
        < detailed_df.count()
        == full_df.filter("is_outlier").count()
        < sparse_df.count()
        == features_df.count()
    )


def test_vendor_scoring_joins_invoices_once(spark, awkward_dir, tmp_path, written):
    Workspace(spark, awkward_dir, str(tmp_path)).score_vendors()
    assert (
        sum(
            any("invoices.parquet" in path for path in df.inputFiles())
            for df in written
        )
        == 1
    )


def test_daily_run_writes_enriched_payments_once_and_omits_risk_text(
    spark, awkward_dir, tmp_path, written
):
    run = DailyRun(
        spark,
        awkward_dir,
        str(tmp_path),
        f"{tmp_path}/models",
        RUN_TIME,
        namespace="one_copy",
    )
    run.train_models(evaluate=False)
    run.run()
    assert sum({"payment_id", "days_late"} <= set(df.columns) for df in written) == 1
    assert not any("risk_text" in df.columns for df in written)

    payments = run.work.read("payments")
    enriched_df = build_enriched_view(
        enrich_payments(payments, run.work.read("invoices"))
    )
    assert_same_rows(spark.table("one_copy.int_vendor_payment_joined"), enriched_df)
    features_df = features.derive_payment_features(run.work.read(ENRICHED))
    assert_same_rows(features_df, features.payment_features(enriched_df, enriched_df))
