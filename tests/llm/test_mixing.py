"""Tests for source targets against a reference implementation, and copy counts against their expected distribution."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from remitwatch.llm import queries, queries_sql
from remitwatch.llm.columns import word_count
from remitwatch.llm.mixing import mix_sources, compute_source_rates
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if weights[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weights[name] * scale for name in uncapped}
        capped |= newly_capped


def test_query_samples_each_source_close_to_target(spark, medium_dir):
    mixed = queries.source_mix(spark, medium_dir).toArrow()
    by_source = defaultdict(list)
    assert_same_rows(
        mixed.select(range(3)), run_sql(medium_dir, queries_sql.SOURCE_SIZES)
    )
    for row in collect_records(mixed):
        by_source[row["source"]].append(row)
    sizes = {name: rows[0]["source_size"] for name, rows in by_source.items()}

    for name, target in compute_reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    ).items():
        rows, rate = by_source[name], target / sizes[name]
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        assert all(
            row["taken"]
            in (row["size"] * math.floor(rate), row["size"] * math.ceil(rate))
            for row in rows
        )
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row["size"] ** 2 for row in rows)
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= 4 * stddev + 1e-6


def test_query_reports_duplicate_and_null_id_rows_individually(spark, tmp_path):
    rows = [
        *[(1, "a b c", None, "web")] * 3,
        (None, "d e", None, "web"),
        (None, "f g", None, "web"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mixed = collect_records(queries.source_mix(spark, str(tmp_path)))
    assert Counter((row["doc_id"], row["taken"], row["target"]) for row in mixed) == {
        (1, 3, 13): 3,
        (None, 2, 13): 2,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 600, "é": 0, None: 290}
    df = documents(
        spark, [(1, "w " * size or None, None, name) for name, size in sizes.items()]
    )
    rates = collect_by_key(
        compute_source_rates(df, word_count(F.col("text")), (5, 2, 1)), "source"
    )
    expected = {"B": 30, "a": 300, "b": 670 / 3, "é": 0, None: 1340 / 3}
    assert {name: row["target"] for name, row in rates.items()} == pytest.approx(
        expected
    )
    assert [rates[name]["rate"] for name in ("B", "a", "é")] == [3, 3, 0]


def test_copy_counts_match_rate_and_skewed_source_is_spread_across_partitions(spark):
    source = (
        F.when(F.col("id") % 3 == 0, None)
        .when(F.col("id") % 3 == 1, "thin")
        .otherwise("unnamed")
    )
    df = spark.range(30_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    rates = compute_source_rates(df, F.lit(1), {None: 9, "thin": 1})
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        mixed = collect_sorted_tuples(
            mix_sources(df, rates).select(
                "doc_id", "source", "copy", F.spark_partition_id()
            )
        )

    copy_counts = Counter(row[1:3] for row in mixed)
    assert copy_counts == pytest.approx(
        {(None, 1): 10_000, (None, 2): 10_000, (None, 3): 7000, ("thin", 1): 3000},
        abs=200,
    )
    assert max(Counter(row[3] for row in mixed).values()) < len(mixed) / 3
    repartitioned_df = df.repartition(3)
    same_seed_df, other_seed_df = (
        mix_sources(repartitioned_df, rates, seed).select("doc_id", "source", "copy")
        for seed in (42, 1)
    )
    assert (
        collect_sorted_tuples(same_seed_df)
        == [row[:3] for row in mixed]
        != collect_sorted_tuples(other_seed_df)
    )


def test_preserves_edge_case_rows_and_their_columns(spark):
    df = documents(
        spark, [(None, "a b"), (1, None), (2, "x " * 100_000), (2, "x " * 100_000)]
    )
    df = with_clashing_columns(df).withColumn("rate", F.lit("old"))
    mixed = collect_records(
        mix_sources(
            df, compute_source_rates(df, word_count(F.col("text")), [1], budget_share=5)
        )
    )
    assert Counter((row["doc_id"], row["rate"]) for row in mixed) == {
        (None, 3): 3,
        (1, 3): 3,
        (2, 3): 6,
    }
    assert_colliding_columns_preserved(mixed)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_empty_mix(spark, rows):
    rows = documents(spark, rows)
    assert mix_sources(
        rows, compute_source_rates(rows, word_count(F.col("text")), (5, 2, 1))
    ).isEmpty()
