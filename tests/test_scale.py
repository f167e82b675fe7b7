"""Tests for the physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from remitwatch import session
from remitwatch.models.evaluation import assign_stratified_folds
from remitwatch.operators import joins, ordering, vendor_reports
from remitwatch.operators.flag_reports import add_vendor_name
from remitwatch.operators.quality import check_relationship
from remitwatch.operators.warehouse import enrich_payments
from remitwatch.queries import (
    anomalies,
    feed,
    flags,
    grades,
    narratives,
    payables,
    quality,
    sampling,
    warehouse,
)
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize
from tests.ledgers import create_df, make_invoice, make_vendor
from tests.support import assert_same_rows, get_executed_plan, settings

NUM_ROWS = 60_000

# Simulate how Spark would plan terabyte-scale tables under the default thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["hot", None])
def skewed(spark, request, large):
    """Return a DataFrame in which a third of the rows share one hot key or have a null key."""
    key = F.when(F.col("id") % 3 == 0, F.lit(request.param)).otherwise(
        (F.col("id") % 3001).cast("string")
    )
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def not_adaptive(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that collects the large-table physical plans of a query's intermediate writes and result."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    def collect_plans(query):
        monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
        captured_dfs.append(query(spark, small_dir))
        with settings(spark, LARGE_TABLE_SETTINGS):
            return "".join(
                df.select("*")._jdf.queryExecution().executedPlan().toString()
                for df in captured_dfs
            )

    return collect_plans


def assert_balanced(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert sum(partition_sizes.to_pylist()) == NUM_ROWS
    assert max(partition_sizes.to_pylist()) < NUM_ROWS / 10


def test_lookup_join_on_aggregate_splits_hot_key(skewed):
    assert_balanced(joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"]))


def test_salted_join_is_balanced_without_aqe(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (hot_keys,) = joins.find_hot_keys(skewed, ["key"])
        joined_df = joins.salted_join(
            skewed, skewed.groupBy("key").count(), hot_keys, "id"
        )
        assert_balanced(joined_df)
        assert joined_df.filter(
            F.col("key").isNotNull() != F.col("count").isNotNull()
        ).isEmpty()


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_lookup_is_broadcast_unsalted_and_matches_salted_join(
    spark, how, match_nulls
):
    df = spark.range(300).withColumn("key", F.nullif(F.col("id") % 5, F.lit(0)))
    lookup_df = create_local_df(
        spark,
        [(None, "none"), (1, "one"), (2, "two"), (9, "unused")],
        "key bigint, name string",
    )
    unsalted_df = joins.balanced_lookup(df, lookup_df, ["key"], "id", how, match_nulls)
    assert not re.search(
        "_salt|Exchange hashpartitioning", get_executed_plan(unsalted_df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = joins.balanced_lookup(
            df, lookup_df, ["key"], "id", how, match_nulls
        )
        assert "_salt" in get_executed_plan(salted_df)
        assert_same_rows(salted_df, unsalted_df)


def test_repartitions_only_small_scans_with_few_files(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        materialize(spark.range(1000, numPartitions=num_files))
        for num_files in (1, parallelism)
    )
    assert (
        session.ensure_min_parallelism(single_file_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )
    assert session.ensure_min_parallelism(multi_file_df) is multi_file_df
    monkeypatch.setattr(session, "SMALL_SCAN_BYTES", 1)
    assert session.ensure_min_parallelism(single_file_df) is single_file_df


@pytest.mark.parametrize(
    "query",
    [
        warehouse.payment_features,
        flags.payment_rule_flags,
        payables.linked_vendor_groups,
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, awkward_dir, query):
    expected = query(spark, awkward_dir).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.usefixtures("not_adaptive")
def test_enrich_payments_handles_invoice_skew(spark, skewed):
    payment_keys = skewed.select(
        F.col("id").cast("string").alias("payment_id"), F.col("key").alias("invoice_id")
    )
    invoices = create_df(
        spark,
        "invoices",
        [make_invoice(invoice_id, "V1") for invoice_id in ("hot", "1")],
    )
    assert_balanced(
        enrich_payments(
            payment_keys.unionByName(create_df(spark, "payments"), True), invoices
        )
    )


@pytest.mark.usefixtures("not_adaptive")
def test_add_vendor_name_handles_vendor_skew(spark, skewed):
    vendors = create_df(spark, "vendor_master", [make_vendor("hot"), make_vendor("1")])
    assert_balanced(add_vendor_name(skewed.toDF("payment_id", "vendor_id"), vendors))


@pytest.mark.usefixtures("not_adaptive")
def test_check_relationship_handles_vendor_skew(spark, skewed):
    child_df = skewed.toDF("payment_id", "vendor_id").fillna("also hot")
    assert_balanced(
        check_relationship(
            child_df,
            create_df(spark, "vendor_master", [make_vendor("unused")]),
            "vendor_id",
        )
    )


@pytest.mark.usefixtures("not_adaptive")
def test_group_row_number_handles_skew(skewed):
    assert_balanced(ordering.add_group_row_number(skewed, ["key"], ["id"], "number"))


def test_group_row_number_is_consistent_across_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_SIZE", 3)
    group_sizes = {None: 5, "large": 4, "on the limit": 3, "alone": 1}
    expected_rows = [
        (team, -number, number)
        for team, size in group_sizes.items()
        for number in range(1, size + 1)
    ]
    expected_df = create_local_df(
        spark, expected_rows, "team string, key int, number bigint"
    )
    assert_same_rows(
        ordering.add_group_row_number(
            expected_df.drop("number"), ["team"], [F.desc("key")], "number"
        ),
        expected_df,
    )


def test_running_total_handles_skew(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_SIZE", 1000)
    assert_balanced(
        ordering.add_running_total(skewed, F.lit(1), ["key"], "id", "total")
    )


@pytest.mark.parametrize(
    "query", [sampling.sample_invoices_per_vendor, grades.vendor_shortlists]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        grades_plan = get_executed_plan(grades.vendor_rule_grades(spark, small_dir))
        sample_plan = get_executed_plan(
            sampling.sample_payable_invoices(spark, small_dir)
        )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", grades_plan)) == [
        "invoice_id:string,due_date:date",
        "invoice_id:string,vendor_id:string,payment_date:date,is_disputed:boolean",
        "vendor_id:string,credit_tier:string",
    ]
    assert "PushedFilters: [In(status, [overdue,paid])]" in sample_plan


@pytest.mark.parametrize(
    "query",
    [
        anomalies.score_payments,
        feed.merge_payment_feed,
        flags.amount_outliers,
        flags.duplicate_payments,
        flags.flag_type_counts,
        grades.monthly_vendor_grades,
        grades.rank_vendors,
        narratives.question_contexts,
        quality.quality_gate,
        warehouse.vendor_features,
    ],
)
def test_plans_avoid_cross_joins_forced_broadcasts_and_single_partition_shuffles(
    plans_of, query
):
    plans = plans_of(query)
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plans)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    assert all(
        re.search(r"Aggregate\(keys?=\[\]", node) for node in single_partition_inputs
    )


def ranked_summary(spark, data_dir):
    return vendor_reports.risk_ranking(warehouse.build_warehouse(spark, data_dir))


def dealt_folds(spark, data_dir):
    return assign_stratified_folds(grades.vendor_rule_grades(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [grades.rank_vendors, anomalies.anomaly_dashboard, ranked_summary, dealt_folds],
)
def test_plans_avoid_low_cardinality_join_keys(plans_of, query):
    assert not re.search("Join .*(risk_label|anomaly_type)", plans_of(query))


def test_payment_features_join_invoices_and_vendors_once_each(plans_of):
    assert plans_of(warehouse.payment_features).count("Join ") == 2
