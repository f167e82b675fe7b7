"""Test that scoring multiple file drops in one plan matches running the daily job on each drop separately."""

import pytest

from remitwatch.models.registry import ModelRegistry
from remitwatch.plans.daily import DailyRun
from remitwatch.plans.drop_runs import run_drops
from remitwatch.plans.names import DIGEST_LOG, FLAGS, SUMMARY
from remitwatch.queries import daily, ingestion_sql
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_table
from tests.ledgers import RUN_TIME, drop, create_df
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("drops"))


@pytest.fixture(scope="module")
def result(spark, medium_dir, folder):
    return daily.daily_run_from_files(spark, medium_dir, folder).toArrow()


@pytest.fixture(scope="module")
def release(spark, folder, result):
    return TableStore(spark, folder).latest()


@pytest.fixture(scope="module")
def risky_drops(result):
    return sorted(
        {
            row["drop_id"]
            for row in collect_records(result)
            if row["risk_label"] == "high"
        }
    )


def test_published_drops_have_scores_and_digests(
    medium_dir, result, release, risky_drops
):
    summary_cols = result.column_names[:6]
    assert_same_rows(
        result.select(summary_cols),
        run_sql(medium_dir, ingestion_sql.FILES_TO_GATED_SUMMARY).select(summary_cols),
    )
    score_cols = ["rule_label", "risk_score", "risk_label", "anomaly_score"]
    assert result.column_names[6:] == [*score_cols, "flag_count", "shap_values"]
    for row in collect_records(result):
        assert [row[name] is None for name in score_cols] == [
            not row["payment_count"]
        ] * 4
        assert (row["flag_count"] is None) == (row["vendor_id"] is None)
        assert (row["shap_values"] is not None) == (row["risk_label"] == "high")
    assert (
        sum(filter(None, result["flag_count"].to_pylist()))
        == release.read(FLAGS).count()
    )
    assert collect_sorted_tuples(release.read(DIGEST_LOG).select("id", "drop_id")) == [
        *enumerate(risky_drops, start=1)
    ]


def test_drop_output_matches_standalone_daily_run(
    spark, medium_dir, folder, release, risky_drops, tmp_path
):
    drop_filter = f"drop_id = {risky_drops[-1]}"
    for _, file_name, _, line in collect_sorted_tuples(
        read_table(spark, medium_dir, "drop_lines").filter(drop_filter)
    ):
        with (tmp_path / file_name).open("a") as file:
            print(line, file=file)
    standalone_release = DailyRun(
        spark, str(tmp_path), f"{tmp_path}/out", f"{folder}/models", RUN_TIME
    ).run()
    for name in (SUMMARY, FLAGS, DIGEST_LOG):
        assert_same_rows(
            release.read(name).filter(drop_filter).drop("drop_id", "id"),
            standalone_release.read(name).drop("id"),
        )


def test_rejected_drop_keeps_previously_published_rows(
    spark, folder, release, risky_drops
):
    # The malformed line is synthetic test data.
    lines_df = create_df(
        spark,
        "drop_lines",
        drop(risky_drops[0], {"payments": [",oops,Y3,,V1,,"]}) + drop(-1),
    )
    next_release = run_drops(
        lines_df, release.store, ModelRegistry(spark, f"{folder}/models"), RUN_TIME
    )
    for name in (SUMMARY, FLAGS, DIGEST_LOG):
        assert_same_rows(
            next_release.read(name).filter("drop_id >= 0"), release.read(name)
        )
    new_drop_df = next_release.read(SUMMARY).filter("drop_id < 0")
    assert collect_sorted_tuples(new_drop_df.select("vendor_id", "payment_count")) == [
        ("V1", 2),
        ("V2", 0),
    ]
