"""Dashboard panels in a shared long-format schema, so a front end can fetch an entire run with one query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.operators.flag_reports import (
    TYPE_COUNT_COLUMNS,
    compute_anomaly_kpis,
    flags_per_day,
    add_vendor_name,
)
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.operators.vendor_reports import (
    MODEL_SORT_COLUMNS,
    rank_vendors,
    compute_risk_kpis,
)
from remitwatch.policy import RISK_LABELS
from remitwatch.session import create_local_df

ITEM_COLUMNS = {
    "item": "string",
    "position": "bigint",
    "vendor_name": "string",
    "label": "string",
    "value": "double",
}


def _build_panel(name: str, rows: DataFrame, **column_map: str) -> DataFrame:
    """Project ``rows`` onto the panel schema. ``column_map`` maps panel columns to source columns; the rest are null."""
    panel_cols = (
        (F.col(column_map[column]) if column in column_map else F.lit(None))
        .cast(data_type)
        .alias(column)
        for column, data_type in ITEM_COLUMNS.items()
    )
    return rows.select(F.lit(name).alias("panel"), *panel_cols)


def build_metrics_panel(
    spark: SparkSession, name: str, metrics: Mapping[str, float | None]
) -> DataFrame:
    rows = [
        (item, position, value)
        for position, (item, value) in enumerate(metrics.items(), start=1)
    ]
    metrics_df = create_local_df(
        spark, rows, "item string, position bigint, value double"
    )
    return _build_panel(
        name, metrics_df, item="item", position="position", value="value"
    )


def build_headline_panel(summary: DataFrame, flags: DataFrame) -> DataFrame:
    risk_kpis = compute_risk_kpis(summary).first()
    anomaly_kpis = compute_anomaly_kpis(flags).first()
    metrics = {
        "vendors": risk_kpis["vendor_total"],
        **{label: risk_kpis[f"{label}_count"] for label in RISK_LABELS},
        "flags": anomaly_kpis["flag_count"],
        **{
            anomaly_type: anomaly_kpis[column]
            for anomaly_type, column in TYPE_COUNT_COLUMNS.items()
        },
        "mean_risk_score": risk_kpis["mean_risk_score"],
    }
    return build_metrics_panel(summary.sparkSession, "headline", metrics)


def build_vendor_panel(summary: DataFrame) -> DataFrame:
    column_map = {
        "item": "vendor_id",
        "vendor_name": "vendor_name",
        "label": "risk_label",
        "value": "risk_score",
    }
    return _build_panel(
        "vendors",
        rank_vendors(summary.select(*column_map.values()), MODEL_SORT_COLUMNS),
        position="risk_rank",
        **column_map,
    )


def build_flag_panel(flags: DataFrame, vendors: DataFrame) -> DataFrame:
    column_map = {
        "item": "payment_id",
        "vendor_name": "vendor_name",
        "label": "anomaly_type",
        "value": "anomaly_score",
    }
    enriched_flags = add_vendor_name(flags, vendors).select(*column_map.values())
    ranked_flags = add_global_row_number(
        enriched_flags, [F.desc("anomaly_score"), "payment_id"], "position"
    )
    return _build_panel("flags", ranked_flags, position="position", **column_map)


def build_daily_flag_panel(flags: DataFrame) -> DataFrame:
    daily_counts = add_global_row_number(
        flags_per_day(flags), ["payment_date"], "position"
    )
    return _build_panel(
        "flags_per_day",
        daily_counts,
        item="payment_date",
        position="position",
        value="flag_count",
    )


def build_digest_panel(history: DataFrame) -> DataFrame:
    return _build_panel(
        "digests", history, item="id", position="position", label="narrative"
    )
