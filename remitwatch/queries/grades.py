"""Rule-based vendor risk grades and the reports derived from them. No ML model is used."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.models import risk_forest
from remitwatch.operators import grading, payables, vendor_reports
from remitwatch.operators.joins import update_by_key
from remitwatch.policy import HIGH
from remitwatch.queries.common import (
    AS_OF,
    HISTORY_START,
    LAST_YEAR_END,
    create_output_store,
    read_enriched,
    read_graded_vendors,
    read_grades,
)
from remitwatch.sources.scratch import materialize
from remitwatch.sources.tables import read_table

GRADED_SUMMARY = "graded_summary"

_VENDOR_COLUMNS = ("vendor_id", "vendor_name", "category")
_METRIC_COLUMNS = ("avg_days_late", "dispute_rate", "payment_count")


def vendor_rule_grades(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the grade, metrics and risk points for each vendor with payments."""
    return read_grades(spark, data_dir, as_of)


def high_risk_vendors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return registered vendors graded high risk and their metrics, ordered by descending risk."""
    high_risk_df = read_graded_vendors(spark, data_dir, as_of).filter(
        F.col("risk_label") == HIGH
    )
    return high_risk_df.select(
        *_VENDOR_COLUMNS, *grading.METRIC_COLUMNS, "risk_points"
    ).orderBy(*vendor_reports.order_by_risk_desc(vendor_reports.RULE_SORT_COLUMNS))


def vendor_rule_drivers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each vendor's attribution for the four risk signals, as the deviation from the signal's mean points."""
    return grading.build_rule_driver_table(read_grades(spark, data_dir, as_of))


def balanced_class_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return per-vendor training weights that give the minority high-risk class the same total weight as the others."""
    labels_df = materialize(
        read_grades(spark, data_dir, as_of).select("vendor_id", "risk_label")
    )
    return risk_forest.with_balanced_class_weights(
        labels_df, risk_forest.class_sizes(labels_df)
    )


def grade_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the count, share and mean risk points of registered vendors per grade, plus a total row."""
    return vendor_reports.compute_grade_distribution(
        read_graded_vendors(spark, data_dir, as_of)
    )


def rank_vendors(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rank all registered vendors by descending risk, both overall and within each grade."""
    graded_df = read_graded_vendors(spark, data_dir, as_of).select(
        *_VENDOR_COLUMNS, *grading.GRADE_COLUMNS, *_METRIC_COLUMNS
    )
    return vendor_reports.rank_by_rules(graded_df)


def vendor_shortlists(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five riskiest vendors in each of the high and medium grades, and the five safest in the low grade."""
    shortlists_df = vendor_reports.build_shortlists(
        read_graded_vendors(spark, data_dir, as_of), vendor_reports.RULE_SORT_COLUMNS
    )
    return shortlists_df.select(
        "risk_label", "position", *_VENDOR_COLUMNS, "risk_points", *_METRIC_COLUMNS
    )


def department_risk_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each department's open purchase order value, broken down by vendor grade."""
    orders_df = read_table(spark, data_dir, "purchase_orders")
    return payables.compute_department_risk_exposure(
        orders_df, read_grades(spark, data_dir, as_of)
    )


def monthly_vendor_grades(
    spark: SparkSession, data_dir: str, since: date = HISTORY_START, as_of: date = AS_OF
) -> DataFrame:
    """Return each vendor's point-in-time grade at every month end, along with the previous month's grade."""
    vendors_df = read_table(spark, data_dir, "vendor_master")
    return grading.compute_monthly_grades(
        read_enriched(spark, data_dir), vendors_df, since, as_of
    )


def _read_grade_comparison(
    spark: SparkSession, data_dir: str, earlier: date, as_of: date
) -> DataFrame:
    vendors_df = read_table(spark, data_dir, "vendor_master")
    return grading.compare_grades(
        read_enriched(spark, data_dir), vendors_df, earlier, as_of
    )


def grade_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: date = LAST_YEAR_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the grade migration matrix from ``earlier`` to ``as_of``, including previously ungraded vendors."""
    return grading.build_grade_migration_matrix(
        _read_grade_comparison(spark, data_dir, earlier, as_of)
    )


def update_summary_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier: date = LAST_YEAR_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update stored grades for vendors paid after ``earlier``. A missing summary is initialized as of that date."""
    store = create_output_store(spark, output_dir)
    grades_df = materialize(_read_grade_comparison(spark, data_dir, earlier, as_of))
    if GRADED_SUMMARY not in store.latest():
        initial_df = vendor_reports.join_vendor_grades(
            read_table(spark, data_dir, "vendor_master"), grades_df
        ).select(
            "vendor_id",
            "vendor_name",
            F.col("earlier_points").alias("risk_points"),
            F.col("earlier_label").alias("risk_label"),
            F.when(F.col("earlier_label").isNotNull(), F.lit(earlier)).alias(
                "graded_on"
            ),
        )
        store.publish(replace={GRADED_SUMMARY: initial_df})

    recently_paid_df = grades_df.filter(F.col("last_payment_date") > F.lit(earlier))
    changes_df = recently_paid_df.select(
        "vendor_id", *grading.GRADE_COLUMNS, F.lit(as_of).alias("graded_on")
    )
    updated_df = update_by_key(store.read(GRADED_SUMMARY), changes_df, "vendor_id")
    return store.publish(replace={GRADED_SUMMARY: updated_df}).read(GRADED_SUMMARY)
