"""Tests that sort-merge joins on IDs with a common prefix sort by a hash but still match on the full ID."""

import re

import pytest
from pyspark.sql import functions as F

from remitwatch.queries.common import read_enriched, read_payment_features
from tests.support import assert_same_rows, get_executed_plan, settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}


def get_leading_sort_keys(spark, query, data_dir) -> list[str]:
    with settings(spark, NO_BROADCAST_SETTINGS):
        return re.findall(r"Sort \[(\w+)", get_executed_plan(query(spark, data_dir)))


def test_payment_invoice_join_sorts_by_hash(spark, awkward_dir):
    assert get_leading_sort_keys(spark, read_enriched, awkward_dir) == ["xxhash64"] * 2


@pytest.mark.parametrize("colliding", [False, True])
def test_payment_invoice_join_is_unaffected_by_hash_collisions(
    spark, awkward_dir, monkeypatch, colliding
):
    expected = read_enriched(spark, awkward_dir).toArrow()
    if colliding:
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint") % 2
        )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(read_enriched(spark, awkward_dir), expected)


def test_payment_vendor_stats_join_sorts_by_hash(spark, awkward_dir):
    assert (
        get_leading_sort_keys(spark, read_payment_features, awkward_dir)
        == ["xxhash64"] * 4
    )


def test_hash_is_the_only_sort_key(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        sort_nodes = re.findall(
            r"Sort \[.*", get_executed_plan(read_payment_features(spark, awkward_dir))
        )
    assert [node.count(" ASC ") for node in sort_nodes] == [1] * 4
