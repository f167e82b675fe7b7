"""Narratives generated from rule-based grades and flags, chat prompt preparation, and digest history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.models.text import REPLYING_MODEL, TextModel, generate_text
from remitwatch.operators import briefs, chat, mentions
from remitwatch.operators.grading import METRIC_COLUMNS, apply_rules
from remitwatch.operators.vendor_reports import RULE_SORT_COLUMNS
from remitwatch.operators.warehouse import build_profiles_from_ledger
from remitwatch.plans import digest
from remitwatch.queries.common import (
    AS_OF,
    create_output_store,
    read_graded_vendors,
    read_grades,
    read_rule_flags,
)
from remitwatch.session import ensure_min_parallelism
from remitwatch.sources.tables import read_ledger, read_table

REPLIES = "replies"


def _build_portfolio(
    spark: SparkSession, data_dir: str, grades: DataFrame
) -> briefs.Portfolio:
    return briefs.build_rule_portfolio(
        read_table(spark, data_dir, "vendor_master"),
        grades,
        read_rule_flags(spark, data_dir),
    )


def _build_detailed_portfolio(
    spark: SparkSession, data_dir: str, as_of: date
) -> briefs.Portfolio:
    """Build a portfolio that includes the order and amount metrics required for fact sheets."""
    return _build_portfolio(
        spark,
        data_dir,
        apply_rules(build_profiles_from_ledger(read_ledger(spark, data_dir), as_of)),
    )


def vendor_briefs(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return a one-line summary of each graded vendor's metrics, flags and risk drivers."""
    graded_df = _build_portfolio(
        spark, data_dir, read_grades(spark, data_dir, as_of)
    ).vendors.dropna(subset="risk_label")
    text_columns = ["dispute_text", "late_text", "drivers_text"]
    return briefs.with_briefs(graded_df).select(
        "vendor_id", "risk_label", "flag_count", *text_columns, "brief"
    )


def vendor_deep_dives(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a fact sheet for each registered vendor, along with its underlying values."""
    return briefs.with_fact_sheets(
        _build_detailed_portfolio(spark, data_dir, as_of).vendors
    ).select(
        "vendor_id",
        "risk_label",
        *METRIC_COLUMNS,
        "po_to_payment_ratio",
        "stddev_payment_amount",
        F.coalesce("drivers.name", F.array()).alias("drivers"),
        "flag_mix",
        "deep_dive",
    )


def digest_prompt(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the daily digest prompt and its input data, or an empty DataFrame if no vendor is high risk."""
    return briefs.build_digest_prompt(
        _build_portfolio(spark, data_dir, read_grades(spark, data_dir, as_of)).stored()
    )


def digest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged digests, newest first."""
    return digest.get_digest_history(read_table(spark, data_dir, "digest_log"))


def match_vendor_mentions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Match each chat question to the vendor it mentions, choosing the highest-risk vendor if several match."""
    questions_df = chat.filter_questions(read_table(spark, data_dir, "chat_turns"))
    vendors_df = read_graded_vendors(spark, data_dir, as_of)
    return mentions.match_vendor_mentions(
        questions_df, ["chat_id", "turn"], vendors_df, RULE_SORT_COLUMNS
    )


def question_contexts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the LLM context for the latest question in each chat."""
    portfolio = _build_detailed_portfolio(spark, data_dir, as_of).stored()
    return chat.build_question_contexts(
        read_table(spark, data_dir, "chat_turns"), portfolio
    )


def conversation_messages(
    spark: SparkSession,
    data_dir: str,
    instructions: str = "You assess vendor payment risk.",
    context: str = f"Snapshot of {AS_OF}.",
    acknowledgement: str = chat.ACKNOWLEDGEMENT,
) -> DataFrame:
    """Convert each chat to a numbered sequence of LLM messages, ending with its latest question."""
    return chat.build_conversation_messages(
        read_table(spark, data_dir, "chat_turns"),
        context,
        instructions,
        acknowledgement,
    )


def batch_generate_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TextModel = REPLYING_MODEL,
) -> DataFrame:
    """Generate a reply to each chat question and persist the results so that reads do not call the model again."""
    prompts_df = chat.filter_questions(read_table(spark, data_dir, "chat_turns")).drop(
        "role"
    )
    replies_df = generate_text(ensure_min_parallelism(prompts_df), "content", model)
    return (
        create_output_store(spark, output_dir)
        .publish(replace={REPLIES: replies_df})
        .read(REPLIES)
    )
