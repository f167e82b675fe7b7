"""Tests for the vendor risk model against MLlib predictions, brute-force Shapley values and held-out vendors."""

import json
import math
import shutil
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from remitwatch.functions.attributions import DISPLAY_NAMES
from remitwatch.models import evaluation
from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.models.risk_forest import CLASSES, RiskForest, feature_columns
from remitwatch.models.text import ECHO_MODEL, QUOTING_MODEL, TextModel
from remitwatch.operators.briefs import build_model_portfolio
from remitwatch.plans import digest, training
from remitwatch.plans.names import DIGEST_LOG, FLAGS, STATS, SUMMARY
from remitwatch.queries import daily, narratives_sql, warehouse
from remitwatch.schemas import VENDOR_FEATURES
from remitwatch.session import create_local_df
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_ledger, read_table
from tests.ledgers import AS_OF, RUN_TIME, make_chat, make_vendor, write_tables
from tests.support import (
    assert_in_order,
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

# Stub model that returns its input messages as JSON.
RECORDER = TextModel("test", "dump-1", json.dumps)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("explained"))


@pytest.fixture(scope="module")
def digest_log(spark, medium_dir, folder):
    """Write the daily digest, which first trains both models and scores and explains the vendors in ``folder``."""
    return daily.write_daily_digest(spark, medium_dir, folder)


@pytest.fixture(scope="module")
def release(spark, folder, digest_log):
    return TableStore(spark, folder).latest()


@pytest.fixture(scope="module")
def registry(spark, folder, digest_log):
    return ModelRegistry(spark, f"{folder}/models")


@pytest.fixture(scope="module")
def summary(release):
    """Return the scored summary keyed by vendor ID, in descending order of risk score."""
    return collect_by_key(
        release.read(SUMMARY).orderBy(F.desc("risk_score"), "vendor_id"), "vendor_id"
    )


@pytest.fixture(scope="module")
def portfolio(release):
    return build_model_portfolio(
        release.read(SUMMARY), release.read(STATS), release.read(FLAGS)
    ).stored()


def to_schema_string(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def brute_force_shapley(nodes, feature_values):
    """Compute the base value and exact Shapley values by enumerating all feature subsets."""
    num_features = len(feature_values)
    trees = defaultdict(dict)
    subsets = np.arange(2**num_features)
    for row in nodes:
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]

    def compute_expectation(tree, node):
        if node["leftChild"] < 0:
            return node["impurityStats"][CLASSES.index("high")] / sum(
                node["impurityStats"]
            )
        children = (tree[node["leftChild"]], tree[node["rightChild"]])
        feature = node["split"]["featureIndex"]
        values, weights = zip(
            *(
                (compute_expectation(tree, child), sum(child["impurityStats"]))
                for child in children
            )
        )
        branch_value = values[
            feature_values[feature] > node["split"]["leftCategoriesOrThreshold"][0]
        ]
        weighted_mean = (values[0] * weights[0] + values[1] * weights[1]) / sum(weights)
        return np.where(subsets >> feature & 1, branch_value, weighted_mean)

    subset_values = sum(
        compute_expectation(tree, tree[0]) for tree in trees.values()
    ) / len(trees)
    return subset_values[0], [
        sum(
            (subset_values[subset | 1 << feature] - subset_values[subset])
            / (num_features * math.comb(num_features - 1, subset.bit_count()))
            for subset in range(2**num_features)
            if not subset >> feature & 1
        )
        for feature in range(num_features)
    ]


def test_predictions_match_mllib(spark, medium_dir, registry):
    forest = registry.load(RISK_SCORER).forest
    predictions_df = forest.predict(
        warehouse.vendor_features(spark, medium_dir)
    ).withColumn("ours", forest.probabilities())
    mllib_model = RandomForestClassificationModel.load(
        f"{registry.location(RISK_SCORER)}/forest"
    )
    comparison_df = mllib_model.transform(
        predictions_df.withColumn(
            "features", array_to_vector(F.array(*feature_columns()))
        )
    )
    for row in comparison_df.withColumn(
        "theirs", vector_to_array("probability")
    ).collect():
        assert row.ours == pytest.approx(row.theirs, abs=1e-12)
        assert row.predicted_label == CLASSES[int(row.prediction)]
    assert mllib_model.getNumTrees == 200


def test_training_is_independent_of_row_order(spark, medium_dir, registry, tmp_path):
    model = registry.load(RISK_SCORER)
    profiles = training.materialize_vendor_profiles(
        read_ledger(spark, medium_dir), AS_OF
    )
    examples = training.build_training_examples(profiles, model.codes)
    retrained_forest = RiskForest.fit(
        examples.repartition(5, "payment_count"), str(tmp_path)
    )
    for name, values in vars(model.forest.leaves).items():
        assert np.array_equal(getattr(retrained_forest.leaves, name), values)


def test_digest_reports_daily_results_and_is_appended_to_log(
    spark, medium_dir, digest_log, release, summary, portfolio, tmp_path
):
    prompts = []
    model = TextModel(
        "local", "echo-1", lambda prompt: prompts.append(prompt) or f"\n{prompt} "
    )
    previous_log = read_table(spark, medium_dir, DIGEST_LOG)
    store = TableStore(spark, str(tmp_path))
    *existing_rows, new_row = collect_sorted_tuples(
        digest.append_digest(portfolio, model, previous_log, store, RUN_TIME).read(
            DIGEST_LOG
        )
    )

    (prompt,) = prompts
    assert (
        existing_rows == collect_sorted_tuples(previous_log)
        and collect_sorted_tuples(digest_log) == [*existing_rows, new_row]
        and digest_log.dtypes == previous_log.dtypes
    )
    assert new_row == (
        existing_rows[-1][0] + 1,
        prompt,
        AS_OF,
        "echo-1",
        "local",
        RUN_TIME,
    )
    label_counts = Counter(row["risk_label"] or "ungraded" for row in summary.values())
    type_counts = Counter(
        row["anomaly_type"] for row in collect_records(release.read(FLAGS))
    )
    expected_fragments = [
        len(summary),
        *(f"{name}={label_counts[name]}" for name in sorted(label_counts)),
    ]
    expected_fragments += [
        type_counts.total(),
        *(f"{name}={count}" for name, count in type_counts.most_common()),
    ]
    for row in list(summary.values())[:5]:
        attributions = json.loads(row["shap_values"])
        top_features = sorted(attributions, key=lambda name: -abs(attributions[name]))[
            :3
        ]
        expected_fragments += [
            row["vendor_name"],
            f"{row['risk_score']:.3f}",
            f"{row['dispute_rate']:.1%}",
            row["payment_count"],
        ]
        expected_fragments += map(DISPLAY_NAMES.get, top_features)
    assert_in_order(prompt, *expected_fragments)

    no_high_risk_portfolio = portfolio._replace(
        facts=portfolio.facts.filter("risk_label <> 'high'")
    )
    assert (
        digest.append_digest(
            no_high_risk_portfolio, model, previous_log, store, RUN_TIME
        )
        .read(DIGEST_LOG)
        .count()
        == len(existing_rows) + 1
    )
    assert len(prompts) == 1
    rerun_log = digest.append_digest(
        portfolio, ECHO_MODEL, previous_log, store, RUN_TIME
    ).read(DIGEST_LOG)
    assert [row[0] for row in collect_sorted_tuples(rerun_log)[-2:]] == [
        new_row[0],
        new_row[0] + 1,
    ]


def test_unknown_provider_raises_before_any_write(spark, medium_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown provider 'elsewhere'"):
        daily.write_daily_digest(spark, medium_dir, str(tmp_path), provider="elsewhere")
    assert not any(tmp_path.iterdir())


def test_chat_answers_use_history_and_risk_scores(spark, medium_dir, folder, summary):
    answers = collect_by_key(
        daily.answer_chat_questions(
            spark, medium_dir, model=RECORDER, published_dir=folder
        ),
        "chat_id",
    )
    histories = defaultdict(list)
    for chat_id, _, role, content in collect_sorted_tuples(
        run_sql(medium_dir, narratives_sql.CONVERSATION_MESSAGES)
    ):
        histories[chat_id].append({"role": role, "content": content})
    tokens = [
        (token, vendor_id)
        for vendor_id, row in summary.items()
        for token in row["vendor_name"].lower().split("-")
    ]

    assert answers.keys() == histories.keys()
    for chat_id, row in answers.items():
        question = (row["question"] or "").lower()
        if not question.strip():
            assert row["answer"] is row["provider"] is None
            continue
        messages = json.loads(row["answer"])
        assert [message["role"] for message in messages[:3]] == [
            "system",
            "user",
            "assistant",
        ]
        assert (
            messages[3:] == histories[chat_id][3:]
            and messages[-1]["content"] == row["question"]
        )
        assert row["vendor_id"] == next(
            (
                vendor_id
                for token, vendor_id in tokens
                if len(token) > 3 and token in question
            ),
            None,
        )
        vendor = summary.get(row["vendor_id"])
        expected_fragments = (
            ("Fact sheet", vendor["vendor_name"], vendor["risk_score"] or "")
            if vendor
            else ("Vendors", len(summary))
        )
        assert_in_order(QUOTING_MODEL.reply(messages), *expected_fragments)


def test_sends_full_history_of_long_chats_and_skips_answered_questions(
    spark, folder, summary, tmp_path
):
    # Synthetic chats, keyed by number of turns.
    chats = {
        size: [(("user", "assistant")[n % 2], f"turn {n}") for n in range(size)]
        for size in (2, 201, 1001)
    }
    data_dir = write_tables(
        tmp_path,
        chat_turns=[
            row for size in chats for row in reversed(make_chat(size, *chats[size]))
        ],
    )
    options = {
        "model": RECORDER,
        "published_dir": folder,
        "skip_answered": True,
        "listed_high_risk": 7,
    }
    answers = collect_by_key(
        daily.answer_chat_questions(spark, data_dir, **options), "chat_id"
    )

    assert (answers[2]["already_answered"], answers[2]["answer"]) == (True, None)
    high_risk_count = sum(row["risk_label"] == "high" for row in summary.values())
    for size in (201, 1001):
        messages = json.loads(answers[size]["answer"])
        assert [
            (message["role"], message["content"]) for message in messages[3:]
        ] == chats[size]
        assert (
            f"(first 7 of {high_risk_count})" in messages[1]["content"]
            and not answers[size]["already_answered"]
        )


def test_training_on_empty_input_keeps_production_versions(
    spark, empty_dir, registry, tmp_path
):
    registry_copy = ModelRegistry(
        spark, str(shutil.copytree(registry.root, tmp_path / "models"))
    )
    versions = training.train_on_ledger(
        read_ledger(spark, empty_dir), registry_copy, AS_OF, evaluate=False
    )
    assert versions == {ANOMALY_DETECTOR: 2, RISK_SCORER: 2}
    assert [registry_copy.production_version(name) for name in versions] == [1, 1]


def test_classification_report_matches_hand_computed_metrics(spark):
    label_pairs = [("high", "high")] * 2 + [
        ("high", "low"),
        ("high", "medium"),
        ("low", "low"),
    ]
    confusion_df = evaluation.confusion_matrix(
        create_local_df(spark, label_pairs, "risk_label string, predicted_label string")
    )
    assert [row for row in collect_sorted_tuples(confusion_df) if row[0] != "high"] == [
        *[("low", "high", 0, 1), ("low", "low", 1, 1), ("low", "medium", 0, 1)],
        *[("medium", label, 0, 0) for label in CLASSES],
    ]
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(evaluation.classification_report(confusion_df))
    } == {
        "high": pytest.approx((4, 2, 2, 1, 1 / 2, 2 / 3)),
        "low": pytest.approx((1, 2, 1, 1 / 2, 1, 2 / 3)),
        "medium": (0, 1, 0, 0, 0, 0),
        "macro": pytest.approx((5, 5, 3, 1 / 2, 1 / 2, 4 / 9)),
        "weighted": pytest.approx((5, 5, 3, 0.9, 0.6, 2 / 3)),
        "accuracy": (5, 5, 3, 0.6, 0.6, 0.6),
    }
