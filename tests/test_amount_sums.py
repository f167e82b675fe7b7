"""Test that the sums used for vendor mean and standard deviation are exact and aggregated as integers."""

from decimal import Decimal

from remitwatch.functions.moments import amount_sums, to_cents
from remitwatch.session import create_local_df
from tests.support import collect_sorted_tuples

MAX_CENTS = 10**12 - 1


def aggregate_amounts(spark, cents_by_key: dict):
    rows = [
        (key, value and Decimal(value).scaleb(-2))
        for key, values in cents_by_key.items()
        for value in values
    ]
    amounts_df = create_local_df(spark, rows, "key string, amount decimal(12,2)")
    return amounts_df.groupBy("key").agg(*amount_sums(to_cents("amount")))


def test_sums_are_exact_for_any_magnitude_and_sign(spark):
    cents_by_key = {
        "carries": [10**4 - 1, 10**4, 10**8 - 1, 10**8, 10**8 + 1],
        "largest": [MAX_CENTS] * 1000,
        "mixed": [-MAX_CENTS, -123_456_789_012, -(10**8), -1, 0, 987_654_321],
    }
    expected = [
        (key, len(values), sum(values), sum(value**2 for value in values))
        for key, values in cents_by_key.items()
    ]
    assert collect_sorted_tuples(
        aggregate_amounts(spark, {**cents_by_key, "unknown": [None]})
    ) == [*expected, ("unknown", 0, None, None)]


def test_partial_aggregation_uses_no_decimals(spark):
    partial_agg_plan = (
        aggregate_amounts(spark, {"V1": [1]})._jdf.queryExecution().sparkPlan().child()
    )
    assert "decimal" not in partial_agg_plan.schema().catalogString()
