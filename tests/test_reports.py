"""Tests for the payables and grade history reports, using a small ledger with hand-computed expected results."""

from decimal import Decimal

import pytest

from remitwatch.queries import grades, payables
from tests.ledgers import (
    day,
    make_invoice,
    make_order,
    make_payment,
    make_vendor,
    write_tables,
)
from tests.support import collect_sorted_tuples

LEDGER = {
    "vendor_master": [
        make_vendor("A", tier="C"),
        make_vendor("B"),
        make_vendor("idle"),
    ],
    "purchase_orders": [
        make_order("O1", "A", 1000, department="Plant"),
        make_order("O2", "B", 300, department="Plant"),
        make_order("O3", None, 200, department=None),
        make_order("O4", "B", 50, "closed", "Plant"),
        make_order("O5", "idle", 700, department="Plant"),
    ],
    "invoices": [
        make_invoice("I1", "A", 600, "2023-12-01", "O1"),
        make_invoice("I2", "A", 600, None, "O1", "overdue", issued="2024-05-01"),
        make_invoice("I3", "B", 300, "2024-04-10", "O2"),
        make_invoice("I4", "B", 10, status="pending"),
    ],
    "payments": [
        make_payment("Y1", "A", "2023-12-21", 400, "I1"),
        make_payment("Y2", "A", "2024-01-30", 200, "I1"),
        make_payment("Y3", "B", "2024-04-10", 200, "I3"),
        make_payment("Y4", "A", "2024-04-10", 150, "I3", disputed=True),
    ],
}


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **LEDGER)


def test_orders_are_reconciled_with_invoices_and_payments(spark, ledger_dir):
    unbilled_values = (0, 0, 0, 0, False, False, False)
    assert collect_sorted_tuples(payables.order_reconciliation(spark, ledger_dir)) == [
        ("O1", "A", 1000, 2, 1200, 2, 600, True, False, False),
        ("O2", "B", 300, 1, 300, 2, 350, False, True, True),
        ("O3", None, 200, *unbilled_values),
        ("O4", "B", 50, *unbilled_values),
        ("O5", "idle", 700, *unbilled_values),
    ]


def test_balances_for_settled_unpaid_and_overpaid_invoices(spark, ledger_dir):
    assert collect_sorted_tuples(
        payables.payable_invoice_balances(spark, ledger_dir)
    ) == [
        ("I1", "A", "paid", 600, day("2023-12-01"), 2, 600, 0, 0),
        ("I2", "A", "overdue", 600, day("2024-05-31"), 0, 0, 600, 30),
        ("I3", "B", "paid", 300, day("2024-04-10"), 2, 350, -50, 0),
    ]


def test_monthly_grades_use_data_as_of_month_end(spark, ledger_dir):
    avg_days_late = Decimal("26.67")
    dispute_rate = Decimal("0.3333")
    assert collect_sorted_tuples(grades.monthly_vendor_grades(spark, ledger_dir)) == [
        ("A", day("2023-12-31"), 1, 20, 0, 10, 2, "medium", None),
        ("A", day("2024-01-31"), 2, 40, 0, 1, 3, "medium", "medium"),
        ("A", day("2024-02-29"), 2, 40, 0, 30, 3, "medium", "medium"),
        ("A", day("2024-03-31"), 2, 40, 0, 61, 3, "medium", "medium"),
        (
            "A",
            day("2024-04-30"),
            3,
            avg_days_late,
            dispute_rate,
            20,
            4,
            "high",
            "medium",
        ),
        ("A", day("2024-05-31"), 3, avg_days_late, dispute_rate, 51, 4, "high", "high"),
        ("A", day("2024-06-30"), 3, avg_days_late, dispute_rate, 81, 4, "high", "high"),
        ("B", day("2024-04-30"), 1, 0, 0, 20, 0, "low", None),
        ("B", day("2024-05-31"), 1, 0, 0, 51, 0, "low", "low"),
        ("B", day("2024-06-30"), 1, 0, 0, 81, 0, "low", "low"),
    ]


def test_grade_migration_counts_downgraded_and_new_vendors(spark, ledger_dir):
    matrix_cells = collect_sorted_tuples(grades.grade_migration(spark, ledger_dir))
    assert len(matrix_cells) == 12
    assert [cell for cell in matrix_cells if cell[2:] != (0, 0)] == [
        ("medium", "high", 1, 1),
        ("new", "low", 1, 1),
    ]


def test_department_exposure_groups_open_orders_by_vendor_grade(spark, ledger_dir):
    assert collect_sorted_tuples(
        grades.department_risk_exposure(spark, ledger_dir)
    ) == [
        (None, "ungraded", 1, 0, 200, 1),
        ("Plant", "high", 1, 1, 1000, 0.5),
        ("Plant", "low", 1, 1, 300, 0.15),
        ("Plant", "ungraded", 1, 1, 700, 0.35),
    ]
