"""Build context for analysts' questions and send them to a language model, for all chats in one batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch import policy
from remitwatch.models.text import TextModel, continue_chats
from remitwatch.operators.briefs import (
    SNAPSHOT_SIZES,
    Portfolio,
    snapshot,
    with_fact_sheets,
)
from remitwatch.operators.joins import balanced_lookup, lookup_join
from remitwatch.operators.mentions import match_vendor_mentions
from remitwatch.operators.ordering import first_per_group, add_running_total
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.scratch import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

INSTRUCTIONS = (
    "You answer a finance team's questions about vendor payment risk from the snapshot that follows. "
    "A risk score is the modelled chance that a vendor is high risk, and its drivers say which features moved it. "
    f"Flagged payments are the oddest {policy.CONTAMINATION:.0%} by an outlier model; a flag is not proof of fraud. "
    "Quote the figures that you rely on, and say so when the snapshot does not hold the answer."
)
ACKNOWLEDGEMENT = "Noted."


def filter_questions(turns: DataFrame) -> DataFrame:
    return turns.filter(F.col("role") == USER)


def get_latest_questions(turns: DataFrame) -> DataFrame:
    return first_per_group(filter_questions(turns), ["chat_id"], [F.desc("turn")]).drop(
        "role"
    )


def _with_vendor_fact_sheets(questions: DataFrame, portfolio: Portfolio) -> DataFrame:
    matched = match_vendor_mentions(
        questions, ["chat_id", "turn"], portfolio.vendors, portfolio.severity
    )
    fact_sheets = with_fact_sheets(portfolio.vendors).select(
        "vendor_id", F.col("flag_count").alias("vendor_flag_count"), "deep_dive"
    )
    mentions = materialize(matched.select("chat_id", "turn", "vendor_id"))
    return balanced_lookup(mentions, fact_sheets, ["vendor_id"], "chat_id").select(
        *mentions.columns, *fact_sheets.columns[1:]
    )


def _build_context(snapshot_text: str, fact_sheet_col: str) -> Column:
    """Prepend the snapshot to the fact sheet. It is constant, so it is added last as a literal and never shuffled."""
    return F.concat_ws("\n\n", F.lit(snapshot_text), fact_sheet_col)


def build_question_contexts(
    turns: DataFrame,
    portfolio: Portfolio,
    snapshot_sizes: Mapping[str, int] = SNAPSHOT_SIZES,
) -> DataFrame:
    """Build the context for each chat's latest question from the snapshot and the mentioned vendor's fact sheet."""
    totals = snapshot(portfolio, snapshot_sizes).first().asDict()
    context = _build_context(totals.pop("snapshot"), "deep_dive")
    total_cols = {name: F.lit(total).cast("bigint") for name, total in totals.items()}
    questions = _with_vendor_fact_sheets(get_latest_questions(turns), portfolio)
    return questions.withColumns({**total_cols, "context": context}).drop("deep_dive")


def _latest_question_turns(turns: DataFrame) -> DataFrame:
    return (
        filter_questions(turns)
        .groupBy("chat_id")
        .agg(F.max("turn").alias("question_turn"))
    )


def build_chat_histories(turns: DataFrame) -> DataFrame:
    """Return each chat's user and assistant turns up to its latest question, with a 1-based ``position``."""
    messages = turns.filter(F.col("role").isin(USER, ASSISTANT))
    history = lookup_join(
        messages, _latest_question_turns(turns), ["chat_id"], "inner"
    ).filter("turn <= question_turn")
    numbered = add_running_total(history, F.lit(1), ["chat_id"], "turn", "position")
    return numbered.select("chat_id", "position", "role", "content")


def _build_message(role: str, content: Column | str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.lit(content).alias("content"))


def _build_preamble(
    instructions: str, context: Column | str, acknowledgement: str
) -> list[Column]:
    return [
        _build_message(SYSTEM, instructions),
        _build_message(USER, context),
        _build_message(ASSISTANT, acknowledgement),
    ]


def build_conversation_messages(
    turns: DataFrame,
    context: str,
    instructions: str = INSTRUCTIONS,
    acknowledgement: str = ACKNOWLEDGEMENT,
) -> DataFrame:
    """Return one row per prompt message: instructions, context, acknowledgement, then the chat history."""
    preamble = _build_preamble(instructions, context, acknowledgement)
    preamble_messages = (
        _latest_question_turns(turns)
        .select("chat_id", F.posexplode(F.array(*preamble)).alias("place", "message"))
        .select("chat_id", (F.col("place") + 1).alias("position"), "message.*")
    )
    history = build_chat_histories(turns).withColumn(
        "position", (F.col("position") + len(preamble)).cast("int")
    )
    return preamble_messages.unionByName(history)


def _questions_with_status(turns: DataFrame) -> DataFrame:
    last_answers = (
        turns.filter(F.col("role") == ASSISTANT)
        .groupBy("chat_id")
        .agg(F.max("turn").alias("answer_turn"))
    )
    is_answered = F.coalesce(F.col("answer_turn") > F.col("turn"), F.lit(False)).alias(
        "already_answered"
    )
    return (
        get_latest_questions(turns)
        .join(last_answers, "chat_id", "left")
        .select("chat_id", "turn", "content", is_answered)
    )


def _build_requests(turns: DataFrame, to_send: DataFrame) -> DataFrame:
    """Partition and sort request rows by chat: the fact sheet (null role), then every turn up to the question."""
    messages = turns.filter(F.col("role").isin(USER, ASSISTANT))
    question_turns = to_send.select("chat_id", F.col("turn").alias("question_turn"))
    history = (
        lookup_join(messages, question_turns, ["chat_id"], "inner")
        .filter("turn <= question_turn")
        .drop("question_turn")
    )
    fact_sheets = to_send.select("chat_id", F.col("deep_dive").alias("content"))
    # Model calls are slow even on little data, so fix the partition count to stop AQE from coalescing partitions.
    return (
        history.unionByName(fact_sheets, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(turns.sparkSession), "chat_id")
        .sortWithinPartitions("chat_id", F.asc_nulls_first("turn"))
    )


def _wrap_with_preamble(model: TextModel, snapshot_text: str) -> TextModel:
    """Wrap the model to expand fact sheet rows into the preamble, so the snapshot ships once per task, not per chat."""

    def to_messages(row: dict) -> list[dict]:
        if row["role"] is not None:
            return [row]
        context = "\n\n".join(
            part for part in (snapshot_text, row["content"]) if part is not None
        )
        preamble = {SYSTEM: INSTRUCTIONS, USER: context, ASSISTANT: ACKNOWLEDGEMENT}
        return [
            {"role": role, "content": content} for role, content in preamble.items()
        ]

    def generate(rows: Sequence[dict]) -> str | None:
        return model.generate([message for row in rows for message in to_messages(row)])

    return replace(model, generate=generate)


def answer_questions(
    turns: DataFrame,
    portfolio: Portfolio,
    model: TextModel,
    skip_answered: bool = False,
    snapshot_sizes: Mapping[str, int] = SNAPSHOT_SIZES,
) -> DataFrame:
    """Answer each chat's latest question using its history and a snapshot of ``snapshot_sizes`` vendors per grade.

    Blank questions are skipped, as are those already followed by an assistant turn if ``skip_answered`` is set.
    Skipped questions get a null answer. Write the result to storage, since every evaluation calls the model.
    """
    latest_questions = materialize(_questions_with_status(turns))
    questions = materialize(
        latest_questions.join(
            _with_vendor_fact_sheets(latest_questions, portfolio), ["chat_id", "turn"]
        )
    )
    to_send = questions.filter(
        F.col("content").rlike(r"(?U)\S") & ~(F.col("already_answered") & skip_answered)
    )
    wrapped_model = _wrap_with_preamble(
        model, snapshot(portfolio, snapshot_sizes).first()["snapshot"]
    )
    replies = continue_chats(_build_requests(turns, to_send), wrapped_model)
    answers = questions.join(replies, "chat_id", "left").withColumnsRenamed(
        {"content": "question", "reply": "answer"}
    )
    return answers.select(
        "chat_id",
        "turn",
        "vendor_id",
        "question",
        "already_answered",
        "answer",
        "model_version",
        "provider",
    )
