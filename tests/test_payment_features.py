"""Tests for the lookup joins used to compute payment features."""

import pytest

from remitwatch.operators import features
from remitwatch.operators.joins import balanced_lookup
from remitwatch.operators.warehouse import enrich_payments
from tests.ledgers import create_df, make_payment
from tests.support import collect_by_key


def test_lookup_has_one_row_per_vendor_regardless_of_payment_dates(spark, monkeypatch):
    lookup_dfs = []

    def spy_balanced_lookup(df, lookup_df, *args, **kwargs):
        lookup_dfs.append(lookup_df)
        return balanced_lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(features, "balanced_lookup", spy_balanced_lookup)
    cases = [
        (make_payment("Y1", "V1", "2024-01-01", 10), 2, -1),
        (make_payment("Y2", "V1", "2024-01-01", None), 2, 0),
        (make_payment("Y3", "V1", "2024-01-02", 20), 1, 0),
        (make_payment("Y4", "V1", None, 30), 0, 1),
        (make_payment("Y5", "V2", "2024-01-01", None), 2, 0),
        (make_payment("Y6", "V2", "2024-01-01", None), 2, 0),
        (make_payment("Y7", "V3", "2024-01-01", None), 1, 0),
        (make_payment("Y8", None, "2024-01-01", 5), 0, 0),
        (make_payment("Y9", None, "2024-01-01", 7), 0, 0),
    ]
    payments_df = create_df(spark, "payments", [row for row, *_ in cases])
    features_by_id = collect_by_key(
        features.payment_features(
            enrich_payments(payments_df, create_df(spark, "invoices")), payments_df
        ),
        "payment_id",
    )
    assert {
        payment_id: [row["daily_payment_count"], row["amount_zscore"]]
        for payment_id, row in features_by_id.items()
    } == {row["payment_id"]: pytest.approx(expected) for row, *expected in cases}
    assert sorted(row.vendor_id for row in lookup_dfs[0].collect()) == ["V1", "V2"]
