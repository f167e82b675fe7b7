"""Build vendor summaries for users and language models: briefs, fact sheets, the digest prompt and the snapshot.

All text is generated from a ``Portfolio``, so rule-based grades and model scores share the same format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.attributions import (
    attributions_from_json,
    drivers_text,
    top_drivers,
    with_display_names,
)
from remitwatch.functions.numbers import coalesce_zero
from remitwatch.functions.text import (
    format_counts,
    format_fixed,
    prefix_label,
    format_list,
    format_percent,
    replace_line_breaks,
)
from remitwatch.operators.flag_reports import (
    FLAG_COUNT_COLUMNS,
    add_vendor_flag_counts,
    sort_types_by_frequency,
)
from remitwatch.operators.grading import with_rule_drivers
from remitwatch.operators.vendor_reports import (
    MODEL_SORT_COLUMNS,
    RULE_SORT_COLUMNS,
    SHORTLIST_SIZE,
    join_vendor_grades,
    build_shortlists,
)
from remitwatch.policy import HIGH, LOW, MEDIUM, RISK_LABELS, UNGRADED
from remitwatch.sources.scratch import materialize

# Maximum number of risk drivers listed in a brief, by grade.
BRIEF_DRIVER_COUNTS = {HIGH: 3, MEDIUM: 2}
# Default vendor limit per grade in a snapshot. Each section heading also shows the total for its grade.
SNAPSHOT_SIZES = {HIGH: 50, MEDIUM: SHORTLIST_SIZE, LOW: SHORTLIST_SIZE}

DIGEST_INSTRUCTIONS = (
    "Turn the facts below into a short morning note for accounts payable. Say how large the exposure is, "
    "which vendors need attention first and why, and what should be done today. Use no other figures. "
    "A driver with a plus sign pushes a vendor's risk up; one with a minus sign pulls it down."
)


class Portfolio(NamedTuple):
    """Per-vendor risk data: grade, metrics, ranked ``drivers`` and flag counts.

    ``facts`` also has a row for each flagged but unregistered vendor ID, so its flag counts sum to the
    overall total. ``severity`` lists the sort columns that rank vendors by risk. ``scope`` lists optional
    grouping keys, such as ``drop_id``, that split the rows into independent portfolios.
    """

    facts: DataFrame
    severity: Sequence[str]
    scope: Sequence[str] = ()

    @property
    def vendors(self) -> DataFrame:
        return self.facts.filter("is_registered")

    def stored(self) -> Portfolio:
        """Return a copy with ``facts`` materialized to avoid recomputation."""
        return self._replace(facts=materialize(self.facts))


def _build_portfolio(
    vendors_df: DataFrame, flags_df: DataFrame, sort_columns: Sequence[str]
) -> Portfolio:
    return Portfolio(
        add_vendor_flag_counts(
            vendors_df.withColumn("is_registered", F.lit(True)), flags_df, "full"
        ),
        sort_columns,
    )


def build_rule_portfolio(
    vendors_df: DataFrame, grades_df: DataFrame, flags_df: DataFrame
) -> Portfolio:
    risk_text = prefix_label("risk points ", "risk_points")
    graded_df = join_vendor_grades(vendors_df, with_rule_drivers(grades_df))
    return _build_portfolio(
        graded_df.withColumns({"risk_text": risk_text, "risk_details": risk_text}),
        flags_df,
        RULE_SORT_COLUMNS,
    )


def build_model_portfolio(
    summary_df: DataFrame, stats_df: DataFrame, flags_df: DataFrame
) -> Portfolio:
    score_text = format_fixed("risk_score", 3)
    risk_text = prefix_label("risk score ", score_text)
    exact_scores = prefix_label(", exactly ", "risk_score"), prefix_label(
        "; oddest payment ", "anomaly_score"
    )
    scored_df = summary_df.join(
        stats_df.select("vendor_id", "stddev_payment_amount"), "vendor_id", "left"
    ).withColumns(
        {
            "stddev_payment_amount": coalesce_zero("stddev_payment_amount"),
            "drivers": with_display_names(
                top_drivers(attributions_from_json("shap_values"))
            ),
            "score_text": score_text,
            "risk_text": risk_text,
            "risk_details": F.concat(risk_text, *exact_scores),
        }
    )
    return _build_portfolio(scored_df, flags_df, MODEL_SORT_COLUMNS)


def _format_vendor_title() -> Column:
    return F.concat_ws(" ", "vendor_name", F.concat(F.lit("["), "category", F.lit("]")))


def with_briefs(vendors_df: DataFrame) -> DataFrame:
    """Add a one-line ``brief`` and its formatted fields. It is shorter for low-risk vendors, null for ungraded ones."""
    label = F.col("risk_label")
    listed_drivers = F.coalesce(
        *(
            F.when(label == name, F.slice("drivers", 1, n))
            for name, n in BRIEF_DRIVER_COUNTS.items()
        )
    )
    text_columns = {
        "dispute_text": format_percent("dispute_rate"),
        "late_text": format_fixed("avg_days_late", 1),
        "drivers_text": drivers_text(listed_drivers),
    }
    metrics_text = F.concat_ws(
        "; ",
        "risk_text",
        F.when(label != LOW, prefix_label("mean days late ", "late_text")),
        prefix_label("disputed ", "dispute_text"),
        prefix_label("payments ", "payment_count"),
        F.when(label != LOW, prefix_label("flagged ", "flag_count")),
        prefix_label("drivers ", "drivers_text"),
    )
    brief = F.when(
        label.isNotNull(),
        F.concat_ws(": ", replace_line_breaks(_format_vendor_title()), metrics_text),
    )
    return vendors_df.withColumns(text_columns).withColumn("brief", brief)


def with_fact_sheets(vendors_df: DataFrame) -> DataFrame:
    """Add ``flag_mix`` and ``deep_dive``, a fact sheet listing every metric, risk driver and flag type."""
    fact_sheet = F.concat_ws(
        "\n",
        prefix_label("Fact sheet of ", _format_vendor_title()),
        F.concat_ws(
            "; ",
            prefix_label("Grade: ", F.coalesce("risk_label", F.lit(UNGRADED))),
            "risk_details",
        ),
        prefix_label("Payments: ", "payment_count"),
        F.concat(
            prefix_label("Mean days late: ", "avg_days_late"),
            prefix_label(" or about ", format_fixed("avg_days_late", 1)),
        ),
        F.concat(
            prefix_label("Dispute rate: ", "dispute_rate"),
            prefix_label(" or ", format_percent("dispute_rate")),
        ),
        prefix_label("Days since the last payment: ", "days_since_last_payment"),
        prefix_label("Orders per payment: ", format_fixed("po_to_payment_ratio", 4)),
        prefix_label(
            "Deviation of amounts: ", format_fixed("stddev_payment_amount", 2)
        ),
        prefix_label(
            "Drivers: ", F.coalesce(drivers_text(F.col("drivers")), F.lit("none"))
        ),
        F.concat(
            prefix_label("Flagged payments: ", "flag_count"),
            prefix_label(" in all; by type ", format_list("flag_mix")),
        ),
    )
    return vendors_df.withColumn(
        "flag_mix", format_counts(sort_types_by_frequency())
    ).withColumn("deep_dive", fact_sheet)


def _summarize_portfolio(portfolio: Portfolio, limits: Mapping[str, int]) -> DataFrame:
    """Return one row per portfolio with its counts and, in ``leaders``, up to ``limits`` vendor briefs per grade."""
    group_keys = list(portfolio.scope)
    brief_struct = F.struct("position", "risk_label", "vendor_id", "brief")
    shortlist_df = with_briefs(
        build_shortlists(portfolio.vendors, portfolio.severity, limits, group_keys)
    )
    top_vendors_df = shortlist_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(brief_struct)).alias("leaders")
    )
    label = F.when(F.col("is_registered"), F.coalesce("risk_label", F.lit(UNGRADED)))
    label_counts = [
        F.struct(F.lit(name).alias("name"), F.count_if(label == name).alias("total"))
        for name in sorted((*RISK_LABELS, UNGRADED))
    ]
    totals_df = portfolio.facts.groupBy(*group_keys).agg(
        F.count(label).alias("vendor_total"),
        *(F.count_if(label == name).alias(f"{name}_total") for name in RISK_LABELS),
        format_counts(F.array(*label_counts)).alias("label_counts"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in FLAG_COUNT_COLUMNS),
    )
    totals_df = totals_df.withColumns(
        {
            "flag_total": F.col("flag_count"),
            "type_counts": format_counts(sort_types_by_frequency()),
        }
    )
    return (
        totals_df.join(top_vendors_df, group_keys, "left")
        if group_keys
        else totals_df.withColumn("leaders", top_vendors_df.scalar())
    )


def _format_count_lines() -> list[Column]:
    return [
        F.concat(
            prefix_label("Vendors: ", "vendor_total"),
            prefix_label(" in all; by grade: ", format_list("label_counts")),
        ),
        F.concat(
            prefix_label("Flagged payments: ", "flag_total"),
            prefix_label(" in all; by type: ", format_list("type_counts")),
        ),
    ]


def _format_section(heading: str, label: str) -> Column:
    briefs = F.filter("leaders", lambda vendor: vendor["risk_label"] == label)["brief"]
    return F.format_string(
        f"\n{heading} (first %d of %d):\n%s",
        F.size(briefs),
        f"{label}_total",
        format_list(briefs, "\n"),
    )


def build_digest_prompt(portfolio: Portfolio, top_n: int = SHORTLIST_SIZE) -> DataFrame:
    """Return one row of daily summary metrics and a digest prompt for each portfolio that has a high-risk vendor."""
    prompt = F.concat_ws(
        "\n",
        F.lit(DIGEST_INSTRUCTIONS + "\n"),
        *_format_count_lines(),
        _format_section("Riskiest vendors", HIGH),
    )
    return (
        _summarize_portfolio(portfolio, {HIGH: top_n})
        .filter(F.col("high_total") > 0)
        .select(
            *portfolio.scope,
            "vendor_total",
            "label_counts",
            "flag_total",
            "type_counts",
            F.col("leaders.vendor_id").alias("top_vendor_ids"),
            prompt.alias("prompt"),
        )
    )


def snapshot(
    portfolio: Portfolio, limits: Mapping[str, int] = SNAPSHOT_SIZES
) -> DataFrame:
    """Return one row with summary totals and ``snapshot``, the grounding context for questions about the portfolio."""
    snapshot_text = F.concat_ws(
        "\n",
        *_format_count_lines(),
        _format_section("High risk, worst first", HIGH),
        _format_section("Medium risk, worst first", MEDIUM),
        _format_section("Low risk, safest first", LOW),
    )
    return _summarize_portfolio(portfolio, limits).select(
        "vendor_total", "high_total", "flag_total", snapshot_text.alias("snapshot")
    )
