"""Current and historical rule-based risk grades for vendors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.functions.attributions import top_drivers
from remitwatch.functions.dates import days_since, month_start
from remitwatch.functions.numbers import exact_ratio, coalesce_zero, safe_ratio
from remitwatch.functions.rules import rule_risk_label, signal_points
from remitwatch.operators.warehouse import (
    payment_merge_aggs,
    payment_partial_aggs,
    build_vendor_profiles,
    with_behaviour_metrics,
)
from remitwatch.policy import RISK_LABELS, RULE_SIGNALS
from remitwatch.sources.scratch import materialize

METRIC_COLUMNS = (
    "payment_count",
    "avg_days_late",
    "dispute_rate",
    "days_since_last_payment",
)
POINT_COLUMNS = tuple(f"{signal}_points" for signal in RULE_SIGNALS)
GRADE_COLUMNS = ("risk_points", "risk_label")
NEW_VENDOR_LABEL = "new"


def apply_rules(profiles: DataFrame) -> DataFrame:
    """Add per-signal points, total points and the risk label to profiles with rounded metrics and a credit tier."""
    input_cols = map(
        F.col,
        ("avg_days_late", "dispute_rate", "days_since_last_payment", "credit_tier"),
    )
    return (
        profiles.withColumns(
            {
                f"{signal}_points": points
                for signal, points in signal_points(*input_cols).items()
            }
        )
        .withColumn("risk_points", sum(map(F.col, POINT_COLUMNS)))
        .withColumn("risk_label", rule_risk_label(F.col("risk_points")))
    )


def grade_from_partial_aggs(
    partial_aggs: DataFrame, vendors: DataFrame, as_of: date
) -> DataFrame:
    """Grade each vendor with a non-null ID from its ``payment_partial_aggs`` columns."""
    profiles = build_vendor_profiles(
        with_behaviour_metrics(partial_aggs, as_of), vendors
    )
    return apply_rules(profiles).select(
        "vendor_id", *METRIC_COLUMNS, *POINT_COLUMNS, *GRADE_COLUMNS
    )


def compute_rule_grades(
    enriched: DataFrame, vendors: DataFrame, as_of: date
) -> DataFrame:
    """Grade every vendor that has payments, registered or not, on its full payment history."""
    return grade_from_partial_aggs(
        enriched.groupBy("vendor_id").agg(*payment_partial_aggs()), vendors, as_of
    )


def compare_grades(
    enriched: DataFrame, vendors: DataFrame, earlier_date: date, as_of: date
) -> DataFrame:
    """Return current grades with ``earlier_points`` and ``earlier_label``, in a single pass over the payments.

    The earlier grade uses only payments dated on or before ``earlier_date``, and is null if there are none.
    """
    partial_aggs = enriched.groupBy("vendor_id").agg(
        F.struct(*payment_partial_aggs()).alias("today"),
        *payment_partial_aggs(F.col("payment_date") <= F.lit(earlier_date)),
    )
    earlier_grades = apply_rules(
        build_vendor_profiles(
            with_behaviour_metrics(partial_aggs, earlier_date), vendors
        )
    )
    had_payments = F.col("payment_count") > 0
    current_aggs = earlier_grades.select(
        "vendor_id",
        "credit_tier",
        F.when(had_payments, F.col("risk_points")).alias("earlier_points"),
        F.when(had_payments, F.col("risk_label")).alias("earlier_label"),
        "today.*",
    )
    graded = apply_rules(with_behaviour_metrics(current_aggs, as_of))
    return graded.select(
        "vendor_id",
        "earlier_points",
        "earlier_label",
        *GRADE_COLUMNS,
        "last_payment_date",
    )


def build_grade_migration_matrix(grade_comparison: DataFrame) -> DataFrame:
    """Aggregate the output of ``compare_grades`` into a dense transition matrix from earlier to current label."""
    transitions = [
        (from_label, to_label)
        for from_label in (*RISK_LABELS, NEW_VENDOR_LABEL)
        for to_label in RISK_LABELS
    ]
    earlier_label = F.coalesce("earlier_label", F.lit(NEW_VENDOR_LABEL))
    current_label = F.col("risk_label")

    def build_cell(from_label: str, to_label: str) -> Column:
        count = F.count_if((earlier_label == from_label) & (current_label == to_label))
        return F.struct(
            F.lit(from_label).alias("from_label"),
            F.lit(to_label).alias("to_label"),
            count.alias("vendor_count"),
            coalesce_zero(
                safe_ratio(count, F.count_if(earlier_label == from_label))
            ).alias("from_share"),
        )

    return grade_comparison.agg(
        F.array(*(build_cell(*transition) for transition in transitions)).alias("cells")
    ).select(F.inline("cells"))


def compute_monthly_grades(
    enriched: DataFrame, vendors: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each vendor's point-in-time grade at every month end from its first payment onward.

    Payments are pre-aggregated by vendor and month, so each window partition has at most one row per month
    regardless of the vendor's payment volume.
    """
    start_month = month_start(F.lit(first_month))
    end_month = month_start(F.lit(last_month))
    monthly_aggs = (
        enriched.filter(F.col("payment_date") <= F.last_day(end_month))
        .groupBy(
            "vendor_id",
            F.greatest(month_start("payment_date"), start_month).alias("month"),
        )
        .agg(*payment_partial_aggs())
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("month")
    cumulative = build_vendor_profiles(monthly_aggs, vendors).withColumns(
        {
            **{
                name: merge_agg.over(vendor_window)
                for name, merge_agg in payment_merge_aggs().items()
            },
            "holds_until": F.coalesce(
                F.add_months(F.lead("month").over(vendor_window), -1), end_month
            ),
        }
    )
    # Forward-fill months without payments: only ``days_since_last_payment`` changes until the next payment.
    filled_months = (
        with_behaviour_metrics(cumulative, F.last_day("month"))
        .withColumn(
            "month",
            F.explode(F.sequence("month", "holds_until", F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumn("as_of", F.last_day("month"))
        .withColumn(
            "days_since_last_payment", days_since("last_payment_date", F.col("as_of"))
        )
    )
    graded = apply_rules(filled_months)
    previous_label = F.lag("risk_label").over(vendor_window).alias("previous_label")
    return graded.select(
        "vendor_id", "as_of", *METRIC_COLUMNS, *GRADE_COLUMNS, previous_label
    )


def with_rule_drivers(grades: DataFrame) -> DataFrame:
    """Add ``drivers``: each signal's points and their deviation from the mean across vendors, largest first."""
    grades = materialize(grades)
    vendor_count, *point_totals = grades.agg(
        F.count("*"), *(coalesce_zero(F.sum(name)) for name in POINT_COLUMNS)
    ).first()

    def build_driver(signal: str, points: Column, total: int) -> Column:
        attribution = exact_ratio(
            points.cast("bigint") * vendor_count - total,
            F.lit(vendor_count),
            "decimal(7,6)",
        )
        return F.struct(
            F.lit(signal).alias("name"),
            points.alias("points"),
            attribution.alias("attribution"),
        )

    drivers = map(build_driver, RULE_SIGNALS, map(F.col, POINT_COLUMNS), point_totals)
    return grades.withColumn("drivers", top_drivers(F.array(*drivers)))


def build_rule_driver_table(grades: DataFrame) -> DataFrame:
    """Explode the rule drivers into one row per graded vendor and signal."""
    ranked = with_rule_drivers(grades).select(
        "vendor_id", F.posexplode("drivers").alias("place", "entry")
    )
    return ranked.select(
        "vendor_id",
        F.col("entry.name").alias("signal"),
        "entry.points",
        "entry.attribution",
        F.when(F.col("entry.attribution") > 0, "increases")
        .otherwise("decreases")
        .alias("direction"),
        (F.col("place") + 1).alias("driver_rank"),
    )
