"""Tests for sampling and anomaly injection: exact sizes, uniformity and determinism across file layouts."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from remitwatch.operators import planting
from remitwatch.operators.sampling import assign_sequential_ids, sample_with_replacement
from remitwatch.queries import sampling
from tests.ledgers import create_df, make_invoice, make_payment, write_tables
from tests.support import (
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

SAMPLING_QUERIES = [
    sampling.sample_payable_invoices,
    sampling.resample_payable_invoices,
    sampling.sample_invoices_per_vendor,
    sampling.inject_velocity_spikes,
    sampling.inject_round_amounts,
    sampling.inject_bursts,
]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def payable(data_dir):
    return collect_by_key(
        run_sql(data_dir, "SELECT * FROM invoices WHERE status IN ('paid', 'overdue')"),
        "invoice_id",
    )


def group_by_vendor(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["vendor_id"]].append(row)
    return groups


def assert_columns_match_source(rows, invoices_by_id, *columns):
    assert all(
        row[name] == invoices_by_id[row["invoice_id"]][name]
        for row in rows
        for name in columns
    )


def assert_within_binomial_tolerance(successes, trials, probability):
    assert abs(successes - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_audit_sample(spark, data_dir, payable):
    sampled_rows = collect_by_key(
        sampling.sample_payable_invoices(spark, data_dir), "invoice_id"
    ).values()
    assert len(sampled_rows) == 180
    assert_columns_match_source(
        sampled_rows, payable, "vendor_id", "amount", "due_date", "status"
    )
    median_id = sorted(payable)[len(payable) // 2]
    assert_within_binomial_tolerance(
        sum(row["invoice_id"] < median_id for row in sampled_rows), 180, 0.5
    )


def test_bootstrap_sample(spark, data_dir, payable):
    draws = collect_by_key(
        sampling.resample_payable_invoices(spark, data_dir), "draw_no"
    )
    assert sorted(draws) == list(range(1, len(payable) + 1))
    assert_columns_match_source(draws.values(), payable, "vendor_id", "amount")
    distinct_count = len({row["invoice_id"] for row in draws.values()})
    assert distinct_count == pytest.approx(
        (1 - 1 / math.e) * len(payable), abs=2 * math.sqrt(len(payable))
    )


def test_sample_per_vendor(spark, data_dir, payable):
    groups = {
        vendor_id: rows
        for vendor_id, rows in group_by_vendor(payable.values()).items()
        if vendor_id and len(rows) >= 10
    }
    sampled_rows = collect_by_key(
        sampling.sample_invoices_per_vendor(spark, data_dir), "invoice_id"
    ).values()
    assert_columns_match_source(sampled_rows, payable, "vendor_id", "amount")
    sample_sizes = Counter(
        (row["vendor_id"], row["group_size"]) for row in sampled_rows
    )
    assert sample_sizes == {
        (vendor_id, len(rows)): min(len(rows), 12) for vendor_id, rows in groups.items()
    }

    invoice_ids = {
        vendor_id: sorted(row["invoice_id"] for row in rows)
        for vendor_id, rows in groups.items()
    }
    relative_ranks = [
        (invoice_ids[row["vendor_id"]].index(row["invoice_id"]) + 0.5)
        / row["group_size"]
        for row in sampled_rows
    ]
    assert_within_binomial_tolerance(sum(relative_ranks), len(relative_ranks), 0.5)


@pytest.mark.parametrize(
    ("plant", "pattern", "vendors", "fewest", "most", "first", "last", "span"),
    [
        (
            sampling.inject_velocity_spikes,
            "velocity_spike",
            15,
            10,
            12,
            date(2023, 6, 1),
            date(2024, 3, 31),
            0,
        ),
        (
            sampling.inject_bursts,
            "dormant_burst",
            20,
            5,
            5,
            date(2024, 1, 1),
            date(2024, 6, 2),
            2,
        ),
    ],
    ids=["spikes", "bursts"],
)
def test_injects_spikes_and_bursts(
    spark, data_dir, payable, plant, pattern, vendors, fewest, most, first, last, span
):
    eligible_counts = {
        vendor_id: len(rows)
        for vendor_id, rows in group_by_vendor(payable.values()).items()
        if vendor_id and len(rows) >= fewest
    }
    injected_rows = collect_by_key(plant(spark, data_dir), "invoice_id").values()
    assert_columns_match_source(injected_rows, payable, "vendor_id", "amount")
    assert {(row["is_disputed"], row["injected_type"]) for row in injected_rows} == {
        (False, pattern)
    }
    assert len(group_by_vendor(injected_rows)) == min(vendors, len(eligible_counts))
    for vendor_id, rows in group_by_vendor(injected_rows).items():
        payment_dates = sorted(row["payment_date"] for row in rows)
        assert len(rows) == min(eligible_counts[vendor_id], most)
        assert first <= payment_dates[0] and payment_dates[-1] <= min(
            last, payment_dates[0] + timedelta(span)
        )


def test_injects_round_amounts(spark, data_dir, payable):
    injected_rows = collect_by_key(
        sampling.inject_round_amounts(spark, data_dir), "invoice_id"
    ).values()
    assert len(injected_rows) == 180
    assert_columns_match_source(injected_rows, payable, "vendor_id")
    assert abs(sum(row["amount"] for row in injected_rows) / 180 - 275_000) < 50_000
    for row in injected_rows:
        due_date = payable[row["invoice_id"]]["due_date"]
        assert row["amount"] in range(50_000, 500_001, 1_000)
        assert (
            row["payment_date"] is None
            if due_date is None
            else 0 <= (row["payment_date"] - due_date).days <= 5
        )


@pytest.mark.parametrize("draw", SAMPLING_QUERIES)
def test_sample_depends_on_seed_but_not_file_layout(spark, small_dir, tmp_path, draw):
    invoices = pq.read_table(f"{small_dir}/invoices.parquet").sort_by("amount")
    pq.write_to_dataset(
        invoices,
        tmp_path / "invoices.parquet",
        max_rows_per_file=300,
        row_group_size=300,
    )
    baseline = collect_sorted_tuples(draw(spark, small_dir))
    assert collect_sorted_tuples(draw(spark, str(tmp_path))) == baseline
    assert collect_sorted_tuples(draw(spark, small_dir, seed=1)) != baseline


@pytest.mark.parametrize(
    ("draw", "from_three"), list(zip(SAMPLING_QUERIES, [3, 3, 0, 0, 3, 0], strict=True))
)
def test_sampling_handles_empty_and_undersized_input(
    spark, empty_dir, tmp_path, draw, from_three
):
    assert draw(spark, empty_dir).count() == 0
    assert (
        draw(
            spark,
            write_tables(
                tmp_path,
                invoices=[make_invoice(invoice_id, "V1") for invoice_id in "abc"],
            ),
        ).count()
        == from_three
    )


def test_sample_with_replacement_can_exceed_row_count(spark):
    counts = Counter(
        row["id"]
        for row in collect_records(
            sample_with_replacement(spark.range(4), "id", count=4000)
        )
    )
    assert counts.total() == 4000
    for count in counts.values():
        assert_within_binomial_tolerance(count, 4000, 0.25)


def test_injected_ids_do_not_collide_with_real_ids(spark):
    injected_df = planting.inject_round_amounts(
        create_df(spark, "invoices", [make_invoice("I1", "V1")])
    )
    real_df = create_df(
        spark,
        "payments",
        [make_payment("I1", "V1"), make_payment("round_number/I1", "V1")],
    )
    assert (
        len(collect_by_key(planting.union_payments(real_df, injected_df), "payment_id"))
        == 3
    )


def test_sequential_ids_are_zero_padded_without_truncation(spark):
    ids = [
        row[-1]
        for row in collect_sorted_tuples(
            assign_sequential_ids(spark.range(100), ["id"], "%P-", width=2)
        )
    ]
    assert (ids[0], ids[-1]) == ("%P-01", "%P-100")
