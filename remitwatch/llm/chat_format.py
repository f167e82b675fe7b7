"""Serialize tool-use conversations as canonical JSON using built-in Spark functions.

Equal content always serializes identically: keys are sorted at every level, whitespace is omitted, escapes follow
RFC 8785, and decimals have no trailing zeros. Numbers in exponent notation remain floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.columns import bind_once
from remitwatch.llm.tool_calls import link_tool_calls
from remitwatch.operators.joins import union_all
from remitwatch.operators.ordering import add_group_row_number
from remitwatch.sources.scratch import RollingCheckpoint, scratch_scope

MESSAGES_PER_PART = 1024
SPOKEN, CALL, RESULT = range(3)


def format_messages(
    turns_df: DataFrame,
    calls_df: DataFrame,
    results_df: DataFrame,
    schemas: Mapping[str, Mapping],
) -> DataFrame:
    """Return one row per message with ``conv_id``, 1-based ``position``, ``role``, JSON ``message`` and ``problems``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; see ``link_tool_calls`` for the other arguments. A
    turn's text is followed by its tool calls in topological order: calls with no pending dependencies, then their
    results, then the calls that depend on them. Ties are broken by call id and then by content. Calls in a dependency
    cycle sort last in their turn, and null turns and orphaned results sort last in their conversation.

    Null conversation ids form one conversation, other nulls are written as JSON null, and arguments that are not valid
    JSON are written as a string. Duplicate rows are dropped, and empty input produces no rows.
    """
    sort_keys = [
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("depth"),
        "kind",
        F.asc_nulls_last("call_id"),
        "message",
    ]
    checkpoint = RollingCheckpoint(turns_df.sparkSession)
    with scratch_scope():
        # Row numbering scans its input more than once, so checkpoint to validate and serialize each message only once.
        messages_df = checkpoint.store(
            _build_all_messages(turns_df, calls_df, results_df, schemas)
        )
    numbered_df = add_group_row_number(messages_df, ["conv_id"], sort_keys, "position")
    return numbered_df.select("conv_id", "position", "role", "message", "problems")


def build_transcripts(
    messages_df: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate ``format_messages`` output into one JSON line per conversation, with counts and problems by position.

    To bound row size, conversations longer than ``part_messages`` are split into rows numbered from 0 in ``part``.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "message", "problems"))
    )
    parts_df = messages_df.groupBy(
        "conv_id", F.floor((F.col("position") - 1) / part_messages).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == "tool").alias("n_results"),
        sorted_messages.alias("all"),
    )

    def format_problems(entry: Column) -> Column:
        return F.transform(
            entry["problems"],
            lambda problem: F.format_string("%d: %s", entry["position"], problem),
        )

    messages_json = F.concat(F.lit("["), F.array_join("all.message", ","), F.lit("]"))
    line = _to_json_object(
        conv_id=_to_json_scalar("conv_id"),
        messages=messages_json,
        part=_to_json_scalar("part"),
    )
    return parts_df.withColumns(
        {"problems": F.flatten(F.transform("all", format_problems)), "transcript": line}
    ).drop("all")


def _build_all_messages(
    turns_df: DataFrame,
    calls_df: DataFrame,
    results_df: DataFrame,
    schemas: Mapping[str, Mapping],
) -> DataFrame:
    calls_df, results_df = link_tool_calls(calls_df, results_df, schemas)
    text_df = turns_df.select("conv_id", "turn", "role", "text").distinct()
    defaults = {
        "depth": F.lit(0),
        "call_id": F.lit(None).cast("string"),
        "problems": F.array().cast("array<string>"),
    }
    call_json = _to_json_object(
        arguments=F.col("arguments"),
        id=_to_json_scalar("call_id"),
        name=_to_json_scalar("name"),
    )
    result_fields = {
        "content": _to_json_scalar("content"),
        "tool_call_id": _to_json_scalar("call_id"),
    }
    message_dfs = [
        _build_messages(
            text_df.withColumns(defaults),
            SPOKEN,
            F.col("role"),
            {"content": _to_json_scalar("text")},
        ),
        _build_messages(calls_df, CALL, F.lit("assistant"), {"tool_call": call_json}),
        _build_messages(results_df, RESULT, F.lit("tool"), result_fields),
    ]
    return union_all(message_dfs)


def _build_messages(
    df: DataFrame, kind: int, role: Column, fields: Mapping[str, Column]
) -> DataFrame:
    message = bind_once(
        _to_json_object(role=_to_json_scalar(role), **fields), _lower_case_escapes
    )
    new_columns = {"kind": F.lit(kind), "role": role, "message": message}
    return df.withColumns(new_columns).select(
        "conv_id", "turn", "depth", "call_id", "problems", *new_columns
    )


def _to_json_scalar(value: Column | str) -> Column:
    """Serialize a scalar as JSON. ``to_json`` only accepts complex types, so wrap it in an array and trim brackets."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def _to_json_object(**fields: Column) -> Column:
    """Build a JSON object with sorted keys from values that are already serialized."""
    members = (F.concat(F.lit(f'"{name}":'), fields[name]) for name in sorted(fields))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _lower_case_escapes(json_text: Column) -> Column:
    """Lowercase Spark's uppercase hex escapes, masking escaped backslashes with NUL, which never occurs in JSON."""
    lowered = F.replace(json_text, F.lit("\\\\"), F.lit("\0"))
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20)):
        lowered = F.replace(lowered, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}"))
    return F.when(
        json_text.contains("\\u00"), F.replace(lowered, F.lit("\0"), F.lit("\\\\"))
    ).otherwise(json_text)
