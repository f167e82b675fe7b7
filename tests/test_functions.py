"""Unit tests for column expressions, including boundary values around their thresholds."""

import csv
import io
import json
import random
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitwatch.functions import (
    attributions,
    csv_fields,
    dates,
    moments,
    numbers,
    rules,
    text,
)
from remitwatch.session import create_local_df
from tests.ledgers import money


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each ``(*inputs, expected)`` case."""

    def assert_expression(schema, expression, cases):
        df = create_local_df(spark, [case[:-1] for case in cases], schema)
        assert df.select(expression).toArrow().column(0).to_pylist() == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_signals_score_points_only_above_thresholds(check):
    points = F.array(
        *rules.signal_points(*map(F.col, ("late", "disputes", "idle", "tier"))).values()
    )
    cases = [
        (Decimal("15.00"), Decimal("0.0400"), 90, "c", [0, 0, 0, 0]),
        (Decimal("15.01"), Decimal("0.0401"), 91, "C", [1, 1, 1, 1]),
        (Decimal("30.00"), Decimal("0.0800"), -3, None, [1, 1, 0, 0]),
        (Decimal("30.01"), Decimal("0.0801"), 999, "C ", [2, 2, 1, 0]),
    ]
    check(
        "late decimal(8,2), disputes decimal(6,4), idle int, tier string", points, cases
    )


def test_risk_points_map_to_risk_label(check):
    check(
        "points int",
        rules.rule_risk_label(F.col("points")),
        [(1, "low"), (2, "medium"), (3, "medium"), (4, "high")],
    )


def test_unknown_credit_tier_defaults_to_middle_tier(check):
    check(
        "tier string",
        rules.encode_credit_tier(F.col("tier")),
        [("A", 0), ("B", 1), ("C", 2), ("c", 1), (None, 1)],
    )


def test_anomaly_type_uses_first_matching_rule(check):
    cases = [
        (8, money(50_000), "velocity_spike"),
        (7, money(50_000), "round_number"),
        (0, money(9_999_999_000), "round_number"),
        (1, money(49_000), "dormant_burst"),
        (1, money("9999999000.01"), "dormant_burst"),
        (1, None, "dormant_burst"),
    ]
    check(
        "n int, amount decimal(12,2)",
        rules.anomaly_type(F.col("n"), F.col("amount")),
        cases,
    )


def test_exact_ratio_rounds_half_away_from_zero(check):
    cases = [
        (201, 200, money(1.01)),
        (-201, 200, money(-1.01)),
        (1, 0, None),
        (10**7, 1, None),
        (None, 3, None),
    ]
    check("a bigint, b bigint", numbers.exact_ratio("a", "b", "decimal(8,2)"), cases)


def test_safe_ratio_returns_null_for_zero_or_null_denominator(check):
    check(
        "a int, b int",
        numbers.safe_ratio("a", "b"),
        [(1, 4, 0.25), (1, 0, None), (1, None, None)],
    )


def test_date_arithmetic(check):
    leap_day = date(2024, 2, 29)
    check(
        "a date, b date",
        dates.days_late("a", "b"),
        [(leap_day, date(2024, 3, 5), -5), (leap_day, None, None)],
    )
    check(
        "a date",
        dates.days_since("a", date(2024, 3, 1)),
        [(leap_day, 1), (date(2024, 3, 4), -3)],
    )
    check("a date", dates.due_date("a"), [(leap_day, date(2024, 3, 30)), (None, None)])


def test_timestamp_literal_ignores_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check("a int", dates.timestamp_ntz_literal(dst_gap_time), [(0, dst_gap_time)])


def test_number_formatting_rounds_half_to_even_without_negative_zero(check):
    formatted = F.array(
        text.format_fixed("x", 1),
        text.format_signed("x"),
        text.format_percent("x"),
        text.format_money("x"),
    )
    cases = [
        (Decimal("1234.25"), ["1234.2", "+1234.250", "123425.0%", "1,234"]),
        (Decimal("0.0425"), ["0.0", "+0.042", "4.2%", "0"]),
        (Decimal("-0.0004"), ["0.0", "+0.000", "0.0%", "0"]),
        (
            Decimal("-1999999.5"),
            ["-1999999.5", "-1999999.500", "-199999950.0%", "-2,000,000"],
        ),
        (None, [None] * 4),
    ]
    check("x decimal(14,4)", formatted, cases)


def test_name_tokens_split_on_hyphens_only(check):
    cases = [
        ("Alder-Birch", ["alder", "birch"]),
        ("Cedar Ltd", ["cedar ltd"]),
        ("Elm- Oak", [" oak"]),
        (None, []),
    ]
    check("name string", text.name_tokens("name"), cases)


def test_attributions_rank_by_magnitude_regardless_of_json_key_order(check):
    stored_json = json.dumps(
        {
            "novel": 0.2,
            "dispute_rate": -0.2,
            "category_encoded": 0.5,
            "avg_days_late": 0.2,
        }
    )
    top_drivers = attributions.top_drivers(
        attributions.attributions_from_json("stored"), 3
    )
    expected = "category_encoded=+0.500, avg_days_late=+0.200, dispute_rate=-0.200"
    check(
        "stored string",
        attributions.drivers_text(top_drivers),
        [(stored_json, expected), ("{}", None), (None, None)],
    )


def test_attributions_json_round_trip(check):
    round_trip = attributions.attributions_to_json(
        attributions.attributions_from_json("stored")
    )
    check(
        "stored string",
        round_trip,
        [('{"avg_days_late":-1.0E-6,"dispute_rate":0.123456}',) * 2, (None, None)],
    )


def test_display_name_falls_back_to_feature_name(check):
    cases = [("po_to_payment_ratio", "PO to Payment Ratio"), ("novel", "novel")]
    check("name string", attributions.feature_display_name(F.col("name")), cases)


def test_split_fields_parses_csv_writer_output(check):
    rng, cases = random.Random(1), []
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 300:
        fields = [
            "".join(rng.choices('a ,"\\é😀', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases.append((buffer.getvalue(), [field or None for field in fields]))
    cases.append(('"' + 'a""' * 50_000 + '",b', ['a"' * 50_000, "b"]))
    check(
        "line string",
        F.transform(csv_fields.split_fields(F.col("line")), csv_fields.field_text),
        cases,
    )


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.10"] * 1000,
        ["9999999999.99"] * 999 + ["9999999999.98"],
        ["-9999999999.99", "9999999999.99", "0.01"],
        ["-0.01", "-0.02", "-0.04"],
    ],
    ids=["equal", "huge and nearly equal", "opposite extremes", "negative cents"],
)
def test_mean_and_stddev_keep_full_precision(spark, amounts):
    decimals = [money(amount) for amount in amounts]
    df = create_local_df(
        spark, [(amount,) for amount in [*decimals, None]], "amount decimal(12,2)"
    ).repartition(5)
    sums_df = df.agg(*moments.amount_sums(moments.to_cents("amount")))
    mean, stddev = sums_df.select(
        moments.mean_amount(), moments.amount_stddev()
    ).first()
    assert mean == pytest.approx(float(statistics.mean(decimals)), rel=1e-14, abs=0)
    assert stddev == pytest.approx(float(statistics.stdev(decimals)), rel=1e-14, abs=0)
