"""Tests for the warehouse and its quality gate, using a small dataset with hand-computed expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitwatch.models.scaling import scales_from_table, standardize
from remitwatch.operators import quality
from remitwatch.operators.staging import stage_table
from remitwatch.plans import scoring
from remitwatch.plans.names import FLAGS
from remitwatch.plans.warehouse import QualityGateError, enforce_quality_gate
from remitwatch.queries import grades, warehouse
from remitwatch.queries.quality import quality_gate
from remitwatch.schemas import FLAG_SCHEMA, PAYMENTS
from remitwatch.sources.store import TableStore
from tests.ledgers import (
    RUN_TIME,
    create_df,
    make_invoice,
    make_order,
    make_payment,
    make_vendor,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    collect_sorted_tuples,
)

LEDGER = {
    "vendor_master": [
        make_vendor("V1", "Alder-Birch", "Logistics", "A"),
        make_vendor("V2", "Cedar Ltd", "Consulting", "C"),
        make_vendor("V3", "Elm-Oak", "Catering", "B"),
        make_vendor("V4", "Fir-Hazel", "Logistics", "B"),
    ],
    "purchase_orders": [
        make_order("O1", "V1"),
        make_order("O2", "V1"),
        make_order("O3", "V2"),
        make_order("O4", "V3"),
    ],
    "invoices": [
        make_invoice("I1", "V1", 1000, "2024-01-31", "O1"),
        make_invoice("I2", "V1", 0, "2024-02-10", "O2"),
        make_invoice("I3", "V2", 40_000, "2023-01-31", "O3"),
    ],
    "payments": [
        make_payment("Y1", "V1", "2024-02-05", 1000, "I1"),
        make_payment("Y2", "V1", "2024-02-05", 3000, "I2", disputed=True),
        make_payment("Y3", "V2", "2024-02-01", 50_000, "I3"),
        make_payment("Y4", "V4", "2024-06-01", 10),
    ],
}


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ledger"), **LEDGER)


def test_payment_features_match_expected_values(spark, ledger_dir):
    assert collect_sorted_tuples(warehouse.payment_features(spark, ledger_dir)) == [
        ("Y1", 1000, 5, 0, 1.0, pytest.approx(-(0.5**0.5)), 2),
        ("Y2", 3000, -5, 1, 1.0, pytest.approx(0.5**0.5), 2),
        ("Y3", 50_000, 366, 0, 1.25, 0, 1),
        ("Y4", 10, 0, 0, 1.0, 0, 1),
    ]


def test_vendor_grades_and_features_match_expected_values(spark, ledger_dir):
    assert collect_sorted_tuples(grades.vendor_rule_grades(spark, ledger_dir)) == [
        ("V1", 2, 0, Decimal("0.5"), 146, 0, 2, 1, 0, 3, "medium"),
        ("V2", 1, 366, 0, 150, 2, 0, 1, 1, 4, "high"),
        ("V4", 1, 0, 0, 29, 0, 0, 0, 0, 0, "low"),
    ]
    encoded_df = warehouse.vendor_features(spark, ledger_dir).select(
        "vendor_id", "credit_tier_encoded", "category_encoded"
    )
    assert collect_sorted_tuples(encoded_df) == [
        ("V1", 0, 1),
        ("V2", 2, 0),
        ("V4", 1, 1),
    ]


def test_rebuild_replaces_views_and_summary_and_flags_tables(
    spark, small_dir, ledger_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    warehouse.build_warehouse(spark, small_dir, store.root)
    store.publish(replace={FLAGS: spark.range(1)})
    summary_df = warehouse.build_warehouse(spark, ledger_dir, store.root)

    metrics_df = summary_df.select(
        "vendor_id", "payment_count", "days_since_last_payment", "po_to_payment_ratio"
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("V1", 2, 146, 1),
        ("V2", 1, 150, 1),
        ("V3", 0, 999, 0),
        ("V4", 1, 29, 0),
    ]
    assert store.read(FLAGS).isEmpty()
    assert ", ".join(map(" ".join, store.read(FLAGS).dtypes)) == FLAG_SCHEMA
    views = [
        *(f"staged_{name}" for name in LEDGER),
        "enriched_payments",
        "vendor_statistics",
    ]
    assert [spark.table(view).count() for view in views] == [4, 4, 3, 4, 4, 3]


def test_decimal_overflow_does_not_fail_build(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        vendor_master=[make_vendor("V1")],
        purchase_orders=[make_order(f"O{i}", "V1") for i in range(10_000)],
        invoices=[make_invoice("I1", "V1", due="9999-12-31")],
        payments=[make_payment("Y1", "V1", invoice_id="I1")],
    )
    summary_row = warehouse.build_warehouse(spark, data_dir).first()
    assert (summary_row.avg_days_late, summary_row.po_to_payment_ratio) == (
        Decimal("-999999.99"),
        None,
    )


def test_staging_casts_strings_to_schema_without_trimming(spark):
    typed_df = create_df(
        spark, "payments", [make_payment(" Y1 ", "", disputed=None)] * 2
    )
    string_df = typed_df.select(
        F.lit("extra"),
        *(F.col(name).cast("string") for name in reversed(typed_df.columns)),
    )
    assert_same_rows(stage_table(string_df, PAYMENTS), typed_df)


def test_saved_scales_standardize_new_batch_consistently(spark, ledger_dir, tmp_path):
    standardized_df = warehouse.standardize_payment_features(
        spark, ledger_dir, str(tmp_path)
    )
    scales = scales_from_table(
        TableStore(spark, str(tmp_path)).read(warehouse.FEATURE_SCALES)
    )
    payment_filter = "payment_id = 'Y3'"
    new_batch_df = warehouse.payment_features(spark, ledger_dir).filter(payment_filter)
    assert_same_rows(
        standardize(new_batch_df, scales), standardized_df.filter(payment_filter)
    )


def test_quality_gate_passes_with_warning(spark, ledger_dir, tmp_path):
    report = collect_records(quality_gate(spark, ledger_dir, str(tmp_path)))
    assert len(report) == 23 and all(check["gate_open"] for check in report)
    assert [
        (check["check_type"], check["failures"], check["status"])
        for check in report
        if check["failures"]
    ] == [("range", 1, "warn")]
    enforce_quality_gate(TableStore(spark, str(tmp_path)).latest())


def test_invalid_rows_fail_quality_checks_and_block_scoring(spark, tmp_path):
    invalid_rows = {
        "vendor_master": [
            make_vendor("V1", category=None),
            make_vendor(None, tier="D"),
        ],
        "purchase_orders": [make_order("O1", None), make_order(None, "V9")],
        "invoices": [make_invoice("I1", None), make_invoice(None, "V9")],
        "payments": [make_payment("Y2", None), make_payment(None, "V9")],
    }
    data_dir = write_tables(
        tmp_path / "in",
        **{name: rows + invalid_rows[name] for name, rows in LEDGER.items()},
    )
    store = TableStore(spark, f"{tmp_path}/out")
    report = collect_by_key(
        quality_gate(spark, data_dir, store.root),
        "relation",
        "column_name",
        "check_type",
    )

    # A duplicate invoice also duplicates its payment in the join; statistics are grouped by vendor, so stay unique.
    count_overrides = {
        ("enriched", "payment_id", "unique"): 2,
        ("stats", "vendor_id", "unique"): 0,
    }
    assert {check: row["failures"] for check, row in report.items()} == dict.fromkeys(
        report, 1
    ) | count_overrides
    assert not any(row["gate_open"] for row in report.values())
    with pytest.raises(QualityGateError, match="unique on vendor_master.vendor_id"):
        scoring.replace_flags(spark.range(1), store, RUN_TIME)
    assert FLAGS not in store.latest()


def test_check_unique_ignores_nulls(spark):
    df = create_df(
        spark,
        "payments",
        [make_payment(key, "V1") for key in ("a", "a", "A", None, None)],
    )
    assert collect_sorted_tuples(quality.check_unique(df, "payment_id")) == [("a", 2)]


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (86_400.9, 86_400, "pass"),
        (86_401, 86_401, "warn"),
        (172_800.9, 172_800, "warn"),
        (172_801, 172_801, "error"),
    ]
    + [(-1.5, -1, "pass"), (200 * 86_400, 200 * 86_400, "error")],
)
def test_freshness_thresholds(spark, age, seconds, status):
    df = create_df(
        spark, "payments", [{"loaded_at": RUN_TIME - timedelta(seconds=age)}]
    )
    assert collect_sorted_tuples(
        quality.check_freshness(df, RUN_TIME).select("age_seconds", "status")
    ) == [(seconds, status)]
