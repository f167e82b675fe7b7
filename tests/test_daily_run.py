"""Test the daily job's published output, failure handling and resume behavior."""

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from remitwatch import cli
from remitwatch.models.text import TextModel
from remitwatch.plans.catalog import read_vendor_overview
from remitwatch.plans.daily import DailyRun
from remitwatch.plans.loading import RejectedFilesError
from remitwatch.plans.names import DIGEST_LOG, FLAGS, QUARANTINE, SUMMARY
from remitwatch.plans.warehouse import QualityGateError
from remitwatch.queries import daily, quality_sql, warehouse_sql
from remitwatch.schemas import RAW_TABLES, VENDOR_FEATURES
from tests.ledgers import RUN_TIME, VALID_FILES, make_payment, make_vendor, write_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("daily"))


@pytest.fixture(scope="module")
def result(spark, awkward_dir, folder):
    return daily.daily_risk_run(spark, awkward_dir, folder).toArrow()


@pytest.fixture
def run(spark, awkward_dir, folder, result):
    return DailyRun(spark, awkward_dir, folder, f"{folder}/models", RUN_TIME)


def run_sql_on_valid_rows(data_dir, sql: str):
    valid_vendors_sql = "FROM vendor_master WHERE category IS NOT NULL AND coalesce(credit_tier, 'A') IN ('A', 'B', 'C')"
    table_ctes = (
        f"{table.name} AS (FROM {table.name} SEMI JOIN kept USING (vendor_id))"
        for table in RAW_TABLES
    )
    return run_sql(
        data_dir, f"WITH kept AS ({valid_vendors_sql}), {', '.join(table_ctes)} {sql}"
    )


def test_scores_valid_vendors_and_quarantines_invalid_rows(awkward_dir, result, run):
    warehouse_cols = result.column_names[:5]
    assert_same_rows(
        result.select(warehouse_cols),
        run_sql_on_valid_rows(awkward_dir, warehouse_sql.BUILD_WAREHOUSE).select(
            warehouse_cols
        ),
    )
    for row in collect_records(result):
        scores = [
            row[name]
            for name in ("risk_score", "risk_label", "anomaly_score", "scored_at")
        ]
        assert scores.count(None) == (0 if row["payment_count"] else 4)
        assert tuple(json.loads(row["shap_values"] or "{}")) == (
            VENDOR_FEATURES if row["risk_label"] == "high" else ()
        )
    payment_count = run_sql_on_valid_rows(awkward_dir, "FROM payments").num_rows
    assert sum(result["flag_count"].to_pylist()) == pytest.approx(
        0.05 * payment_count, abs=1
    )
    assert_same_rows(
        run.work.read(QUARANTINE).drop("content"),
        run_sql(awkward_dir, quality_sql.QUARANTINED_ROWS),
    )


def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, result, run, tmp_path
):
    stages = collect_sorted_tuples(
        daily.resume_daily_run(spark, awkward_dir, str(tmp_path)).drop("stage")
    )
    rows = collect_records(result)
    assert stages == [
        (
            1,
            1,
            "done",
            sum(
                run_sql_on_valid_rows(awkward_dir, f"FROM {table.name}").num_rows
                for table in RAW_TABLES
            ),
            None,
        ),
        (2, 1, "done", len(rows), None),
        (3, 1, "done", 23, None),
        (
            4,
            2,
            "done",
            sum(row["payment_count"] > 0 for row in rows),
            sum(row["flag_count"] for row in rows),
        ),
        (5, 1, "done", None, sum(row["risk_label"] == "high" for row in rows)),
        (6, 1, "done", None, 1),
    ]
    resumed_release = replace(run, output_dir=str(tmp_path)).published.latest()
    assert resumed_release.number == 1, "readers saw nothing before the end"
    for name in (SUMMARY, FLAGS, DIGEST_LOG):
        assert_same_rows(resumed_release.read(name), run.published.read(name))


def test_rerun_after_post_publish_crash_is_idempotent(run):
    def fail_if_called(prompt):
        raise AssertionError(prompt)

    previous_release = run.published.latest()
    run.work.publish(notes={"digest": {"attempts": 1, "status": "running"}})
    assert (
        replace(run, text_model=TextModel("test", "none", fail_if_called)).run()
        == previous_release
    )
    assert run.run() == previous_release


def test_quality_gate_failure_skips_downstream_stages_and_keeps_previous_release(
    run, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        vendor_master=[make_vendor("V1")],
        payments=[make_payment("Y1", "V1")] * 2,
    )
    next_run = replace(
        run, input_dir=data_dir, run_time=RUN_TIME + timedelta(days=1), run_id=None
    )
    previous_release = run.published.latest()
    with pytest.raises(QualityGateError, match="unique on payments.payment_id"):
        next_run.run()
    assert [row.status for row in next_run.stage_report().collect()] == [
        "done",
        "done",
        "failed",
        *["pending"] * 3,
    ]
    assert run.published.latest() == previous_release


def write_csv_files(folder, **extra_lines):
    for name, lines in VALID_FILES.items():
        (folder / f"{name}.csv").write_text(
            "\n".join([*lines, *extra_lines.get(name, ())])
        )


def list_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_dashboard_panels_match_published_run(spark, awkward_dir, result, run):
    files_before = list_files(run.output_dir)
    panels_df = daily.serve_published_run(
        spark, "no tables", published_dir=run.published.root, models_dir=run.models_dir
    )
    assert panels_df.schema.simpleString() == (
        "struct<panel:string,item:string,position:bigint,vendor_name:string,label:string,value:double>"
    )
    panels = {}
    for panel, position, *item in collect_sorted_tuples(
        panels_df.select("panel", "position", "item", "vendor_name", "label", "value")
    ):
        panels.setdefault(panel, []).append(tuple(item))
        assert position == len(panels[panel])
    assert list_files(run.output_dir) == files_before

    def build_metric_rows(items):
        return [(str(item), None, None, value) for item, value in items]

    def build_ranked_rows(rows, key_col, label_col, score_col):
        sorted_rows = sorted(
            rows,
            key=lambda row: (
                row[score_col] is None,
                -(row[score_col] or 0),
                row[key_col],
            ),
        )
        values = (
            None if row[score_col] is None else float(row[score_col])
            for row in sorted_rows
        )
        return [
            (row[key_col], vendor_names[row["vendor_id"]], row[label_col], value)
            for row, value in zip(sorted_rows, values)
        ]

    vendor_names = dict(
        collect_sorted_tuples(
            run_sql(awkward_dir, "SELECT vendor_id, vendor_name FROM vendor_master")
        )
    )
    vendors = collect_records(result)
    flags = collect_records(run.published.read(FLAGS))
    metrics = Counter(
        [
            *(row["risk_label"] for row in vendors),
            *(row["anomaly_type"] for row in flags),
        ]
    )
    metrics.update(vendors=len(vendors), flags=len(flags))
    scores = [float(row["risk_score"]) for row in vendors if row["risk_label"]]
    metrics["mean_risk_score"] = pytest.approx(sum(scores) / len(scores))
    headline_items = "vendors high medium low flags velocity_spike round_number dormant_burst mean_risk_score".split()
    digests = sorted(
        collect_records(run.published.read(DIGEST_LOG)),
        key=lambda row: (row["created_at"], row["id"]),
    )
    assert panels == {
        "headline": build_metric_rows((item, metrics[item]) for item in headline_items),
        "vendors": build_ranked_rows(vendors, "vendor_id", "risk_label", "risk_score"),
        "flags": build_ranked_rows(
            flags, "payment_id", "anomaly_type", "anomaly_score"
        ),
        "flags_per_day": build_metric_rows(
            sorted(
                Counter(filter(None, (row["payment_date"] for row in flags))).items()
            )
        ),
        "digests": [
            (str(row["id"]), None, row["narrative"], None) for row in reversed(digests)
        ],
        "models": build_metric_rows(
            [("anomaly_detector", 1), ("vendor_risk_scorer", 1)]
        ),
    }


def test_new_session_reads_latest_successful_run_from_catalog(
    spark, awkward_dir, result, run, tmp_path
):
    output_dir = f"{tmp_path}/named"
    overview_df = daily.query_warehouse_by_name(
        spark, awkward_dir, output_dir, namespace="desk", models_dir=run.models_dir
    )
    expected_activity = run_sql_on_valid_rows(
        awkward_dir, warehouse_sql.VENDOR_ACTIVITY
    )
    assert_same_rows(
        overview_df.select(expected_activity.column_names), expected_activity
    )
    risk_cols = ["vendor_id", "risk_label", "flag_count"]
    assert_same_rows(overview_df.select(risk_cols), result.select(risk_cols))
    flags = collect_records(run.published.read(FLAGS))
    for vendor_id, row in collect_by_key(overview_df, "vendor_id").items():
        assert row["flagged_total"] == sum(
            flag["amount"] or 0 for flag in flags if flag["vendor_id"] == vendor_id
        )

    def make_later_run(days, payments):
        data_dir = write_tables(
            tmp_path / str(days), vendor_master=[make_vendor("V1")], payments=payments
        )
        return DailyRun(
            spark,
            data_dir,
            output_dir,
            run.models_dir,
            RUN_TIME + timedelta(days=days),
            namespace="desk",
        )

    with pytest.raises(QualityGateError):
        make_later_run(1, [make_payment("Y1", "V1")] * 2).run()
    assert_same_rows(read_vendor_overview(spark.newSession(), "desk"), overview_df)
    make_later_run(2, [make_payment("Y1", "V1", amount=7)]).run()
    assert collect_sorted_tuples(
        read_vendor_overview(spark.newSession(), "desk").select(
            "vendor_id", "paid_total"
        )
    ) == [("V1", 7)]
    assert spark.newSession().table(f"desk.{SUMMARY}").count() == 1


def test_rejects_invalid_csv_files_and_keeps_previous_release(run, tmp_path):
    write_csv_files(
        tmp_path,
        vendors=["V3,,Freight,A,,,", f"V4,Wordy,{'x' * 300},A,,,"],
        payments=[",1,Y3,,V1,,I9"],
    )
    next_run = replace(
        run, input_dir=str(tmp_path), run_time=RUN_TIME + timedelta(days=2), run_id=None
    )
    previous_release = run.published.latest()
    with pytest.raises(RejectedFilesError, match="required in vendors.csv"):
        next_run.run()
    violated_rules = sorted(
        row["rule"] for row in collect_records(next_run.work.read(QUARANTINE))
    )
    assert violated_rules == ["required", "too_long", "unknown_reference"]
    assert (
        run.published.latest() == previous_release
        and not previous_release.read(SUMMARY).isEmpty()
    )


def test_cli_runs_daily_job_from_csv_files(run, tmp_path, capsys):
    write_csv_files(tmp_path)
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--models",
        run.models_dir,
    ]
    cli.main(
        ["daily", *path_args, "--run-time", RUN_TIME.isoformat(), "--free-bulk-tables"]
    )

    assert not list(tmp_path.glob("out/runs/*/*payments/*/*.parquet"))
    assert capsys.readouterr().out.count("done") == 6
    summary_df = replace(run, output_dir=f"{tmp_path}/out").published.read(SUMMARY)
    assert collect_sorted_tuples(
        summary_df.select("vendor_id", "payment_count", "scored_at")
    ) == [("V1", 2, RUN_TIME), ("V2", 0, None)]


def test_empty_input_publishes_empty_tables(spark, empty_dir):
    assert daily.daily_risk_run(spark, empty_dir).isEmpty()
