"""Tests for the payment anomaly model, using a reference tree traversal and injected outliers."""

import statistics
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel

from remitwatch.models.isolation_forest import IsolationForest
from remitwatch.models.isolation_trees import (
    expected_path_length,
    build_tree,
    trees_to_leaf_boxes,
)
from remitwatch.models.leaf_boxes import LeafIndex
from remitwatch.models.registry import ANOMALY_DETECTOR, ModelRegistry
from remitwatch.plans.names import FLAGS
from remitwatch.queries import anomalies, warehouse_sql
from remitwatch.session import create_local_df
from remitwatch.sources.store import TableStore
from tests.ledgers import RUN_TIME, make_payment, write_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def walk(tree, point):
    while isinstance(tree, list):
        feature, threshold, left, right = tree
        tree = left if point[feature] <= threshold else right
    return tree


def depth_of(tree):
    return 1 + max(map(depth_of, tree[2:])) if isinstance(tree, list) else 0


@pytest.fixture(scope="module")
def cloud(spark):
    """Return normally distributed points with one constant column; the first ten rows are extreme outliers."""
    points = np.random.default_rng(0).normal(size=(2000, 2))
    points[:10] = 9 * np.sign(points[:10]) + points[:10]
    rows = [(key, x, 1e6 * y, 5.0) for key, (x, y) in enumerate(points)]
    return create_local_df(spark, rows, "key int, x double, y double, flat double")


@pytest.fixture(scope="module")
def estimator(spark):
    return IsolationForest(inputCols=["x", "y", "flat"], keyCol="key")


@pytest.fixture(scope="module")
def model(cloud, estimator):
    return estimator.fit(cloud)


def test_leaf_index_matches_tree_traversal_including_at_split_thresholds():
    rng = np.random.default_rng(1)
    trees = [
        build_tree(rng.uniform(size=(size, 3)), rng, 10) for size in (1, 2, 50, 900)
    ]
    points = np.vstack(
        [rng.uniform(-1, 2, (500, 3)), *([tree[1]] * 3 for tree in trees[1:])]
    )
    totals = LeafIndex(trees_to_leaf_boxes(trees, 3)).total_outputs(
        list(map(pa.array, points.T))
    )
    assert totals[:, 0] == pytest.approx(
        [sum(walk(tree, point) for tree in trees) for point in points]
    )


def test_scores_match_tree_traversal(cloud, model):
    trees = model.getOrDefault("trees")
    scales = model.getOrDefault("scales")
    assert len(trees) == 100 and max(map(depth_of, trees)) == 8
    for row in collect_records(model.transform(cloud))[:200]:
        point = [(row[name] - mean) / (stddev or 1) for name, mean, stddev in scales]
        mean_path_length = statistics.fmean(walk(tree, point) for tree in trees)
        assert row["raw_score"] == pytest.approx(
            2 ** (-mean_path_length / expected_path_length(256))
        )


def test_injected_outliers_rank_first_and_flag_rate_matches_contamination(cloud, model):
    scored = sorted(
        collect_records(model.transform(cloud)), key=lambda row: -row["raw_score"]
    )
    assert {row["key"] for row in scored[:10]} == set(range(10))
    assert [row["is_outlier"] for row in scored] == [True] * 100 + [False] * 1900
    assert (model.summary.n_samples, model.summary.n_flagged) == (2000, 100)


def test_model_is_unchanged_by_repartitioning_and_pipeline_save_load(
    cloud, estimator, model, tmp_path
):
    Pipeline(stages=[estimator]).fit(cloud.repartition(7, "y")).save(
        f"{tmp_path}/pipeline"
    )
    reloaded = PipelineModel.load(f"{tmp_path}/pipeline")
    assert reloaded.stages[0].getOrDefault("trees") == model.getOrDefault("trees")
    assert_same_rows(reloaded.transform(cloud), model.transform(cloud))


def test_detects_outliers_with_single_feature(cloud):
    model = IsolationForest(inputCols=["x"], keyCol="key", numTrees=10).fit(cloud)
    assert all(
        row["is_outlier"]
        for row in collect_records(model.transform(cloud.filter("key < 10")))
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_payments_with_identical_features_are_not_flagged(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path,
        payments=[make_payment(f"Y{i}", None, None, None) for i in range(count)],
    )
    scores = [
        row[2:]
        for row in collect_sorted_tuples(anomalies.score_payments(spark, data_dir))
    ]
    assert scores == [(pytest.approx(0.5), 0, 0, False)] * count


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return collect_by_key(anomalies.score_payments(spark, medium_dir), "payment_id")


@pytest.fixture(scope="module")
def features(medium_dir):
    return collect_by_key(
        run_sql(medium_dir, warehouse_sql.PAYMENT_FEATURES), "payment_id"
    )


def test_scores_all_payments_and_flags_high_zscore_amounts_more_often(scores, features):
    assert scores.keys() == features.keys()
    raw_scores = [row["raw_score"] for row in scores.values()]
    min_score, cutoff, max_score = np.quantile(raw_scores, [0, 0.95, 1])
    assert 0 < min_score < max_score < 1
    for row in scores.values():
        assert abs(row["decision_value"] - (cutoff - row["raw_score"])) < 1e-12
        assert (
            abs(
                row["anomaly_score"]
                - (row["raw_score"] - min_score) / (max_score - min_score)
            )
            < 1e-12
        )
        assert row["is_outlier"] == (row["decision_value"] < 0)
    high_zscore_ids = [
        payment_id
        for payment_id, row in features.items()
        if abs(row["amount_zscore"]) > 3
    ]
    assert (
        statistics.fmean(
            scores[payment_id]["is_outlier"] for payment_id in high_zscore_ids
        )
        >= 0.25
    )


def test_retraining_is_deterministic_and_logs_run(spark, medium_dir, scores, tmp_path):
    (run,) = collect_records(
        anomalies.train_anomaly_detector(spark, medium_dir, str(tmp_path))
    )
    assert run == {
        "model_name": ANOMALY_DETECTOR,
        "version": 1,
        "n_samples": len(scores),
        "cutoff": pytest.approx(
            np.quantile([row["raw_score"] for row in scores.values()], 0.95), rel=1e-12
        ),
        "n_flagged": sum(row["is_outlier"] for row in scores.values()),
        "flag_rate": Decimal("0.0500"),
    }
    logged_run = (
        ModelRegistry(spark, f"{tmp_path}/models").run_log(ANOMALY_DETECTOR).first()
    )
    assert (
        logged_run.params.items()
        >= {"numTrees": "100", "sampleSize": "256", "seed": "42"}.items()
    )


def test_outliers_are_flagged_by_type_and_populate_dashboard(
    spark, medium_dir, scores, features, tmp_path
):
    dashboard_rows = collect_records(
        anomalies.anomaly_dashboard(spark, medium_dir, str(tmp_path))
    )
    release = TableStore(spark, str(tmp_path)).latest()
    flags = collect_by_key(release.read(FLAGS), "payment_id")
    payments = collect_by_key(run_sql(medium_dir, "FROM payments"), "payment_id")

    assert flags.keys() == {
        payment_id for payment_id, row in scores.items() if row["is_outlier"]
    }
    for payment_id, flag in flags.items():
        amount = features[payment_id]["amount"]
        is_spike = features[payment_id]["daily_payment_count"] >= 8
        fallback_type = (
            "round_number"
            if amount >= 50_000 and amount % 1_000 == 0
            else "dormant_burst"
        )
        assert flag == {
            **{
                name: payments[payment_id][name]
                for name in ("payment_id", "vendor_id", "payment_date", "amount")
            },
            "anomaly_score": round(Decimal(scores[payment_id]["anomaly_score"]), 4),
            "anomaly_type": "velocity_spike" if is_spike else fallback_type,
            "flagged_at": RUN_TIME,
        }

    vendor_names = dict(
        collect_sorted_tuples(
            run_sql(medium_dir, "SELECT vendor_id, vendor_name FROM vendor_master")
        )
    )
    type_counts = Counter(flag["anomaly_type"] for flag in flags.values())
    daily_counts = Counter(
        flag["payment_date"] for flag in flags.values() if flag["payment_date"]
    )
    assert len(dashboard_rows) == len(flags)
    for rank, row in enumerate(
        sorted(
            dashboard_rows, key=lambda row: (-row["anomaly_score"], row["payment_id"])
        ),
        start=1,
    ):
        actual = (
            row["flag_rank"],
            row["vendor_name"],
            row["type_total"],
            row["day_total"],
        )
        assert actual == (
            rank,
            vendor_names.get(row["vendor_id"]),
            type_counts[row["anomaly_type"]],
            daily_counts.get(row["payment_date"]),
        )
    expected_headline = (
        len(flags),
        type_counts["velocity_spike"],
        type_counts["round_number"],
        type_counts["dormant_burst"],
    )
    assert collect_sorted_tuples(release.read("flag_headline")) == [expected_headline]
    assert (
        dict(
            collect_sorted_tuples(
                release.read("flags_per_day").select("payment_date", "flag_count")
            )
        )
        == daily_counts
    )
    assert [
        row["anomaly_type"] for row in collect_records(release.read("flag_types"))
    ] == sorted(type_counts)


def test_flagging_edge_case_payments_preserves_nulls(spark, awkward_dir):
    flags = anomalies.flag_anomalous_payments(spark, awkward_dir).toArrow()
    payments = collect_sorted_tuples(
        run_sql(
            awkward_dir,
            "SELECT payment_id, vendor_id, payment_date, amount FROM payments",
        )
    )
    assert {row[:4] for row in collect_sorted_tuples(flags)} <= set(payments)
    assert flags.num_rows == pytest.approx(0.05 * len(payments), abs=2)
    assert max(flags["anomaly_score"].to_pylist()) == 1


def test_out_of_time_scoring_uses_training_cutoff(spark, medium_dir, scores):
    monthly_stats = collect_by_key(
        anomalies.score_later_payments(spark, medium_dir), "month"
    )
    expected = run_sql(
        medium_dir,
        "SELECT date_trunc('month', payment_date)::DATE, count(*) FROM payments GROUP BY 1",
    )
    assert {
        month: row["payment_count"] for month, row in monthly_stats.items()
    } == dict(collect_sorted_tuples(expected))
    assert all(
        row["in_training"] == bool(month and month < date(2024, 1, 1))
        for month, row in monthly_stats.items()
    )
    training_months = [row for row in monthly_stats.values() if row["in_training"]]
    flagged_count, payment_count = (
        sum(row[name] for row in training_months)
        for name in ("flagged_count", "payment_count")
    )
    assert 0.03 <= flagged_count / payment_count <= 0.08
    (cutoff,) = {row["cutoff"] for row in monthly_stats.values()}
    assert cutoff != pytest.approx(
        np.quantile([row["raw_score"] for row in scores.values()], 0.95)
    )


def test_injected_round_amounts_are_flagged_well_above_baseline_rate(
    spark, medium_dir, features, tmp_path
):
    recall = collect_by_key(
        anomalies.detector_recall(spark, medium_dir, str(tmp_path)), "injected_type"
    )
    labelled_payments = collect_by_key(
        TableStore(spark, str(tmp_path)).read(anomalies.LABELLED_PAYMENTS), "payment_id"
    )
    label_counts = {label: row["payment_count"] for label, row in recall.items()}
    assert label_counts == Counter(
        row["injected_type"] for row in labelled_payments.values()
    )
    assert (
        label_counts["none"],
        label_counts["round_number"],
        label_counts["dormant_burst"],
    ) == (len(features), 180, 100)
    assert sum(row["flagged_count"] for row in recall.values()) == pytest.approx(
        0.05 * len(labelled_payments), abs=1
    )
    assert recall["round_number"]["flag_rate"] >= 3 * recall["none"]["flag_rate"]
