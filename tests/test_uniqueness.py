"""Tests for hash-based uniqueness checks on large tables, with an exact count as the fallback when hashes repeat."""

import pytest
from pyspark.sql import functions as F

from remitwatch.operators import uniqueness
from remitwatch.operators.quality import Check, quality_report
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize
from tests.support import count_scanned_rows, settings, collect_sorted_tuples

CHECKS = [
    Check("rows", "key", "unique"),
    Check("rows", "key", "not_null"),
    Check("rows", "days", "range", (0, 9)),
]
VALID_ROWS = [(f"Y{number}", number % 10) for number in range(200)]


@pytest.fixture(autouse=True)
def large(spark, monkeypatch):
    monkeypatch.setattr(uniqueness, "HASHES_PER_SORT", 16)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


def run_quality_checks(spark, rows):
    return quality_report(
        {"rows": materialize(create_local_df(spark, rows, "key string, days int"))},
        CHECKS,
        stored=True,
    )


def test_detects_duplicates_within_and_across_partitions(spark):
    ids_df = spark.range(200, numPartitions=4)
    id_col = F.col("id")
    cases = [
        (ids_df, True),
        (ids_df.filter(id_col < 0), True),
        (ids_df.select(F.when(id_col % 2 == 0, id_col)), True),
        (ids_df.select(id_col % 199), False),
        (ids_df.select(F.greatest(id_col, F.lit(1))), False),
        (spark.range(5, numPartitions=1).select(F.lit("hot")), False),
    ]
    assert uniqueness.verify_unique_by_hash([df for df, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_valid_table_skips_exact_duplicate_count(spark):
    report = run_quality_checks(spark, VALID_ROWS)
    assert count_scanned_rows(report) == 0
    assert (
        collect_sorted_tuples(report.select("failures", "status", "gate_open"))
        == [(0, "pass", True)] * 3
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("repeated", [[], ["Y0", "Y7", "Y7"]])
def test_failure_counts_are_exact_regardless_of_hash_collisions(
    spark, monkeypatch, repeated, colliding
):
    if colliding:
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint") % 2
        )
    rows = [
        *VALID_ROWS,
        (None, 1),
        (None, 10),
        (None, None),
        ("late", 10),
        *((key, 1) for key in repeated),
    ]
    failures = dict(
        collect_sorted_tuples(
            run_quality_checks(spark, rows).select("check_type", "failures")
        )
    )
    assert failures == {"unique": len(set(repeated)), "not_null": 3, "range": 2}
