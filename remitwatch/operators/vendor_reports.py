"""Vendor rankings, shortlists and KPIs, by rule-based grade or by model score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.attributions import (
    attributions_from_json,
    feature_display_name,
    feature_position,
    sort_array_by_key,
)
from remitwatch.functions.numbers import safe_ratio
from remitwatch.operators.joins import aggregate_by_label
from remitwatch.operators.ordering import (
    add_global_row_number,
    row_number_by_label,
    rank_small_table,
    top_n_per_group,
)
from remitwatch.operators.staging import fill_defaults
from remitwatch.operators.warehouse import UNPAID_DEFAULTS
from remitwatch.policy import HIGH, LOW, RISK_LABELS, UNGRADED

# Sort keys for ranking vendors by risk, in order of precedence.
RULE_SORT_COLUMNS = ("risk_points", "avg_days_late")
MODEL_SORT_COLUMNS = ("risk_score",)

SHORTLIST_SIZE = 5


def order_by_risk_desc(sort_columns: Sequence[str]) -> list[Column]:
    return [*map(F.desc_nulls_last, sort_columns), F.asc("vendor_id")]


def join_vendor_grades(vendors_df: DataFrame, grades_df: DataFrame) -> DataFrame:
    """Left-join each vendor's name and category to its grade, which is null for vendors with no payments."""
    joined_df = vendors_df.select("vendor_id", "vendor_name", "category").join(
        grades_df.drop("category"), "vendor_id", "left"
    )
    return fill_defaults(joined_df, UNPAID_DEFAULTS)


def rank_vendors(vendors_df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add ``risk_rank``, with the riskiest vendor first and ungraded vendors last."""
    return add_global_row_number(
        vendors_df, order_by_risk_desc(sort_columns), "risk_rank"
    )


def rank_by_rules(graded_df: DataFrame) -> DataFrame:
    """Add ``risk_rank`` and ``label_rank``. Risk points determine the label, so both ranks share one sort."""
    ranked_df = rank_vendors(graded_df, RULE_SORT_COLUMNS)
    return ranked_df.withColumn(
        "label_rank",
        row_number_by_label(ranked_df, "risk_rank", "risk_label", RISK_LABELS),
    )


def build_shortlists(
    vendors_df: DataFrame,
    sort_columns: Sequence[str],
    sizes: Mapping[str, int] | None = None,
    scope_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the riskiest high- and medium-risk vendors and the safest low-risk ones, with their list ``position``."""
    sizes = sizes or dict.fromkeys(RISK_LABELS, SHORTLIST_SIZE)
    label = F.col("risk_label")
    order_by = [
        *(
            F.when(label == LOW, F.col(name)).otherwise(-F.col(name))
            for name in sort_columns
        ),
        "vendor_id",
    ]
    top_df = top_n_per_group(
        vendors_df.filter(label.isin(*sizes)),
        [*scope_columns, "risk_label"],
        order_by,
        max(sizes.values()),
    )
    shortlist_size = F.coalesce(
        *(F.when(label == name, size) for name, size in sizes.items())
    )
    return top_df.filter(F.col("position") <= shortlist_size)


def filter_vendors_by_label(summary_df: DataFrame, label: str = HIGH) -> DataFrame:
    """Return all scored vendors with the given risk label, highest score first."""
    metric_columns = [
        "risk_score",
        "risk_label",
        "anomaly_score",
        "avg_days_late",
        "dispute_rate",
        "payment_count",
    ]
    filtered_df = summary_df.filter(F.col("risk_label") == label).select(
        "vendor_id", "vendor_name", "category", *metric_columns
    )
    return filtered_df.orderBy(*order_by_risk_desc(MODEL_SORT_COLUMNS))


def get_risk_vs_lateness(summary_df: DataFrame) -> DataFrame:
    """Return the data points for a chart of risk score against average days late."""
    return summary_df.dropna(subset=["risk_score", "avg_days_late"]).select(
        "vendor_id",
        "vendor_name",
        "risk_score",
        "risk_label",
        "avg_days_late",
        "payment_count",
        "dispute_rate",
    )


def risk_label_counts(vendors_df: DataFrame) -> DataFrame:
    """Count vendors per risk label, with a separate row for null labels."""
    return vendors_df.groupBy("risk_label").agg(F.count("*").alias("label_total"))


def compute_risk_kpis(summary_df: DataFrame) -> DataFrame:
    """Return one row with the total vendor count, the count per risk label and the mean risk score."""
    return summary_df.agg(
        F.count("*").alias("vendor_total"),
        *(
            F.count_if(F.col("risk_label") == label).alias(f"{label}_count")
            for label in RISK_LABELS
        ),
        safe_ratio(F.sum("risk_score"), F.count("risk_score")).alias("mean_risk_score"),
    )


def risk_ranking(summary_df: DataFrame) -> DataFrame:
    """Rank all vendors by model score, adding to each row the totals shown in the page header."""
    metric_columns = [
        "avg_days_late",
        "dispute_rate",
        "payment_count",
        "risk_score",
        "risk_label",
        "anomaly_score",
    ]
    ranked_df = rank_vendors(
        summary_df.select("vendor_id", "vendor_name", "category", *metric_columns),
        MODEL_SORT_COLUMNS,
    )
    kpis = compute_risk_kpis(summary_df).first()
    return ranked_df.select(
        "*",
        F.lit(kpis["vendor_total"]).cast("bigint").alias("vendor_total"),
        aggregate_by_label(summary_df, "risk_label", RISK_LABELS, F.count("*")).alias(
            "label_total"
        ),
        F.lit(kpis["mean_risk_score"]).cast("double").alias("mean_risk_score"),
    )


def compute_grade_distribution(graded_df: DataFrame) -> DataFrame:
    """Return five rows with the count, share and mean points for each grade, ungraded vendors and all vendors."""
    label = F.coalesce("risk_label", F.lit(UNGRADED))
    group_conditions = {
        **{name: label == name for name in (*RISK_LABELS, UNGRADED)},
        "all": F.lit(True),
    }
    group_stats = [
        F.struct(
            F.lit(name).alias("risk_label"),
            F.lit(position).alias("position"),
            F.count_if(is_member).alias("vendor_count"),
            safe_ratio(F.count_if(is_member), F.count("*")).alias("vendor_share"),
            F.avg(F.when(is_member, F.col("risk_points"))).alias("mean_points"),
        )
        for position, (name, is_member) in enumerate(group_conditions.items(), start=1)
    ]
    return graded_df.agg(F.array(*group_stats).alias("rows")).select(F.inline("rows"))


def build_attribution_table(summary_df: DataFrame) -> DataFrame:
    """Explode the summary's stored attributions into chart rows, from most risk-decreasing to most risk-increasing."""
    sorted_attributions = sort_array_by_key(
        attributions_from_json("shap_values"), lambda entry: entry["attribution"]
    )
    exploded_df = summary_df.dropna(subset="shap_values").select(
        "vendor_id",
        "vendor_name",
        F.posexplode(sorted_attributions).alias("place", "bar"),
    )
    return exploded_df.select(
        "vendor_id",
        F.col("bar.name").alias("feature"),
        "vendor_name",
        feature_display_name(F.col("bar.name")).alias("display_name"),
        "bar.attribution",
        F.when(F.col("bar.attribution") > 0, "Increases Risk")
        .otherwise("Decreases Risk")
        .alias("direction"),
        (F.col("place") + 1).alias("position"),
    )


def mean_abs_attribution(explanations_df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute and mean signed attribution across the explained vendors."""
    attribution = F.col("attribution").cast("decimal(7,6)")

    def rounded_mean(value: Column) -> Column:
        return F.round(F.sum(value) / F.count("*"), 6).cast("double")

    feature_stats_df = explanations_df.groupBy("feature").agg(
        F.count("*").alias("vendor_count"),
        rounded_mean(F.abs(attribution)).alias("mean_abs_attribution"),
        rounded_mean(attribution).alias("mean_attribution"),
        F.count_if(F.col("driver_rank") == 1).alias("top_driver_count"),
    )
    return rank_small_table(
        feature_stats_df,
        [-F.col("mean_abs_attribution"), feature_position(F.col("feature"))],
    )
