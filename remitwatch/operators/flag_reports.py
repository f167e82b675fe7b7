"""Counts, chart data and review queues for payments flagged by either a rule or the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.attributions import sort_array_by_key
from remitwatch.functions.numbers import money_sum, coalesce_zero, rate
from remitwatch.functions.text import format_money
from remitwatch.operators.joins import balanced_lookup, aggregate_by_label
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.operators.staging import fill_defaults
from remitwatch.policy import ANOMALY_TYPES, DORMANT_BURST, ROUND_NUMBER, VELOCITY_SPIKE

TYPE_COUNT_COLUMNS = {
    VELOCITY_SPIKE: "velocity_count",
    ROUND_NUMBER: "round_count",
    DORMANT_BURST: "burst_count",
}
FLAG_COUNT_COLUMNS = ("flag_count", *TYPE_COUNT_COLUMNS.values())


def flag_count_aggs() -> list[Column]:
    """Return aggregate expressions for total and per-type flag counts. Rows with a null ``anomaly_type`` are ignored."""
    type_counts = [
        F.count_if(F.col("anomaly_type") == anomaly_type).alias(name)
        for anomaly_type, name in TYPE_COUNT_COLUMNS.items()
    ]
    return [F.count("anomaly_type").alias("flag_count"), *type_counts]


def sort_types_by_frequency() -> Column:
    """Return a row's per-type flag counts as an array of (``name``, ``total``), by descending total, then name."""
    entries = [
        F.struct(
            F.lit(anomaly_type).alias("name"),
            F.col(TYPE_COUNT_COLUMNS[anomaly_type]).alias("total"),
        )
        for anomaly_type in sorted(ANOMALY_TYPES)
    ]
    return sort_array_by_key(F.array(*entries), lambda entry: -entry["total"])


def compute_anomaly_kpis(flags: DataFrame) -> DataFrame:
    """Return a single row of total and per-type flag counts, with 0 for absent types."""
    return flags.agg(*flag_count_aggs())


def count_anomaly_types(flags: DataFrame) -> DataFrame:
    return flags.groupBy("anomaly_type").agg(F.count("*").alias("type_total"))


def flags_per_day(typed_payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the flag counts and any ``extra_aggs`` for each date with at least one flag."""
    daily_counts = (
        typed_payments.dropna(subset="payment_date")
        .groupBy("payment_date")
        .agg(*flag_count_aggs(), *extra_aggs)
    )
    return daily_counts.filter(F.col("flag_count") > 0)


def add_vendor_flag_counts(
    vendors: DataFrame, flags: DataFrame, how: str = "left", scope: Sequence[str] = ()
) -> DataFrame:
    """Add total and per-type flag counts to each vendor, defaulting to 0."""
    joined = vendors.join(
        flags.groupBy(*scope, "vendor_id").agg(*flag_count_aggs()),
        [*scope, "vendor_id"],
        how,
    )
    return fill_defaults(joined, dict.fromkeys(FLAG_COUNT_COLUMNS, 0))


def compute_vendor_flag_mix(vendors: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each vendor's flag counts by type and its most frequent type."""
    main_type = F.when(F.col("flag_count") > 0, sort_types_by_frequency()[0]["name"])
    return add_vendor_flag_counts(
        vendors.select("vendor_id", "vendor_name"), flags
    ).withColumn("main_type", main_type)


def compute_flag_type_totals(typed_payments: DataFrame) -> DataFrame:
    """Compute flag count, vendor count, amount and flag rate: overall at position 0, then per type by frequency."""
    anomaly_type = F.col("anomaly_type")
    conditions = {
        "all": anomaly_type.isNotNull(),
        **{name: anomaly_type == name for name in sorted(ANOMALY_TYPES)},
    }
    per_vendor = typed_payments.groupBy(
        F.when(anomaly_type.isNotNull(), F.col("vendor_id")).alias("vendor_id")
    ).agg(
        F.count("*").alias("payments"),
        *(
            F.count_if(condition).alias(f"{name}_flags")
            for name, condition in conditions.items()
        ),
        *(
            F.sum(F.when(condition, F.col("amount"))).alias(f"{name}_amount")
            for name, condition in conditions.items()
        ),
    )
    totals = [
        F.struct(
            F.lit(name).alias("anomaly_type"),
            coalesce_zero(F.sum(f"{name}_flags")).alias("flag_count"),
            F.count(F.when(F.col(f"{name}_flags") > 0, F.col("vendor_id"))).alias(
                "vendor_count"
            ),
            money_sum(f"{name}_amount").alias("amount_total"),
            rate(F.sum(f"{name}_flags"), F.sum("payments")).alias("flag_rate"),
        )
        for name in conditions
    ]
    return (
        per_vendor.agg(F.array(*totals).alias("totals"))
        .select(
            F.posexplode(
                sort_array_by_key(F.col("totals"), lambda total: -total["flag_count"])
            ).alias("position", "row")
        )
        .select("position", "row.*")
        .select(
            "anomaly_type",
            "position",
            "flag_count",
            "vendor_count",
            "amount_total",
            "flag_rate",
        )
    )


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's sorted, distinct non-null values, for use as filter options."""
    return df.select(column).dropna().distinct().orderBy(column)


def filter_flags_by_type(
    flags: DataFrame, types: Sequence[str] = ANOMALY_TYPES
) -> DataFrame:
    """Filter flags to the given types. An empty ``types`` returns no rows."""
    return flags.filter(F.col("anomaly_type").isin(list(types)))


def add_vendor_name(flags: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add ``vendor_name`` to stored flags. It is null for unregistered vendors."""
    return balanced_lookup(
        flags, vendors.select("vendor_id", "vendor_name"), ["vendor_id"], "payment_id"
    )


def build_review_queue(
    flags: DataFrame, vendors: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Rank the flags of the given types by descending amount."""
    ranked = add_global_row_number(
        filter_flags_by_type(flags, types),
        [F.desc_nulls_last("amount"), "payment_id"],
        "position",
    )
    return add_vendor_name(ranked, vendors).select(
        "payment_id",
        "position",
        "vendor_name",
        "payment_date",
        "amount",
        format_money("amount").alias("amount_text"),
        "anomaly_type",
    )


def flag_ranking(flags: DataFrame, vendors: DataFrame) -> DataFrame:
    """Rank the model's flags by descending anomaly score, adding the flag counts for each one's type and date."""
    detail_cols = [
        "payment_id",
        "vendor_id",
        "vendor_name",
        "payment_date",
        "amount",
        "anomaly_score",
        "anomaly_type",
    ]
    ranked = add_global_row_number(
        add_vendor_name(flags, vendors),
        [F.desc("anomaly_score"), "payment_id"],
        "flag_rank",
    )
    type_total = aggregate_by_label(
        flags, "anomaly_type", ANOMALY_TYPES, F.count("*")
    ).alias("type_total")
    daily_totals = flags_per_day(flags).select(
        "payment_date", F.col("flag_count").alias("day_total")
    )
    joined = balanced_lookup(ranked, daily_totals, ["payment_date"], "payment_id")
    return joined.select(*detail_cols, "flag_rank", type_total, "day_total")
