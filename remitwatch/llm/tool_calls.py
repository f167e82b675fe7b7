"""Link tool calls to their results and dependencies using only built-in functions.

Calls have ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``depends_on`` (an array of call
ids). Results have ``conv_id``, ``call_id`` and ``content``. Ids are scoped to their conversation. Every join is keyed
on a single call and has one row per call on one side, so large conversations and heavily reused ids do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.json_schema import schema_violations
from remitwatch.operators.joins import (
    balanced_lookup,
    find_hot_keys,
    salted_join,
    union_all,
)
from remitwatch.sources.scratch import RollingCheckpoint, materialize, scratch_scope


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated calls and results, each with its call's ``turn`` and ``depth`` and its ``problems``.

    ``depth`` is the length of a call's longest dependency chain within its turn, or null if it depends on a cycle.
    ``arguments`` is normalized to canonical JSON and validated against the tool's JSON Schema in ``schemas``.
    Invalid rows are kept: a null or unknown id stays unmatched, and results for a reused id link to its earliest turn.
    """
    calls = _deduplicate_with_call_key(calls, "turn", "name", "arguments", "depends_on")
    results = _deduplicate_with_call_key(results, "content")
    call_stats = (
        calls.dropna(subset="call")
        .groupBy("call")
        .agg(F.min("turn").alias("issued"), F.count("*").alias("uses"))
    )
    result_counts = (
        results.dropna(subset="call").groupBy("call").agg(F.count("*").alias("answers"))
    )
    checkpoint = RollingCheckpoint(calls.sparkSession)
    with scratch_scope():
        call_index = materialize(call_stats.join(result_counts, "call", "left"))
        links = checkpoint.store(_with_dependencies(call_index, calls))

    use_count = F.col("uses")
    result_count = F.col("answers")
    call_problems = _collect_problems(
        missing_id=F.col("call_id").isNull(),
        reused_id=use_count > 1,
        no_result=result_count.isNull(),
        unmet_dependency=F.col("unmet"),
        dependency_cycle=F.col("depth").isNull(),
    )
    parsed_args = F.col("parsed")
    raw_args = F.col("arguments").cast("variant")
    linked_calls = (
        _hash_join(calls, links, F.struct("conv_id", "turn", "arguments"))
        .withColumn("depth", F.when(use_count.isNull(), 0).otherwise(F.col("depth")))
        .withColumn("parsed", F.try_parse_json("arguments"))
        .select(
            *("conv_id", "turn", "depth", "call_id", "name"),
            F.coalesce(
                F.to_json(parsed_args), F.to_json(raw_args), F.lit("null")
            ).alias("arguments"),
            F.concat(
                call_problems, _argument_problems(F.col("name"), parsed_args, schemas)
            ).alias("problems"),
        )
    )
    linked_results = _hash_join(results, links, F.struct("conv_id", "content")).select(
        *("conv_id", F.col("issued").alias("turn"), "depth", "call_id", "content"),
        _collect_problems(
            no_call=use_count.isNull(), several_results=result_count > 1
        ).alias("problems"),
    )
    return linked_calls, linked_results


def topological_depths(edges: DataFrame) -> DataFrame:
    """Return the longest-path ``depth`` of each ``call`` with a ``prerequisite``, or null if it depends on a cycle.

    Runs Kahn's algorithm on all graphs at once. Each iteration removes the edges whose prerequisite has no remaining
    dependencies, so a call's depth is the number of iterations in which it still has an edge. The number of iterations
    grows with the length of the longest chain.
    """
    edges = materialize(edges)
    levels = []
    edge_count = edges.count()
    previous_count = None
    while edge_count and edge_count != previous_count:
        levels.append(edges.select("call", F.lit(len(levels) + 1).alias("depth")))
        pending = edges.select(F.col("call").alias("prerequisite")).distinct()
        edges = materialize(
            balanced_lookup(edges, pending, ["prerequisite"], "call", "left_semi")
        )
        edge_count, previous_count = edges.count(), edge_count
    unresolved = edges.select("call", F.lit(None).cast("int").alias("depth"))
    depth = F.when(F.every(F.col("depth").isNotNull()), F.max("depth"))
    return union_all([*levels, unresolved]).groupBy("call").agg(depth.alias("depth"))


def _hash_join(df: DataFrame, links: DataFrame, row_id: Column) -> DataFrame:
    """Join ``links`` with a shuffle hash join, since it has a row for every call. Heavily reused ids are salted."""
    (hot_keys,) = find_hot_keys(df, ["call"])
    return salted_join(df, links.hint("shuffle_hash"), hot_keys, row_id)


def _call_key(call_id: Column) -> Column:
    return F.when(call_id.isNotNull(), F.struct("conv_id", call_id.alias("call_id")))


def _deduplicate_with_call_key(df: DataFrame, *columns: str) -> DataFrame:
    deduplicated = df.select("conv_id", "call_id", *columns).distinct()
    return materialize(deduplicated).withColumn("call", _call_key(F.col("call_id")))


def _with_dependencies(call_index: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``depth`` and flag ``unmet`` dependencies: unknown or in a later turn. Earlier turns count as complete."""
    dependencies = calls.dropna(subset="call").select(
        "conv_id", "call", "turn", F.explode("depends_on").alias("wanted")
    )
    edges = dependencies.select(
        "call", "turn", _call_key(F.col("wanted")).alias("prerequisite")
    )
    prerequisites = call_index.withColumnRenamed("call", "prerequisite")
    joined_edges = materialize(
        balanced_lookup(edges, prerequisites, ["prerequisite"], "call")
    )

    same_turn = F.col("uses").isNotNull() & F.col("issued").eqNullSafe(F.col("turn"))
    earlier_turn = F.coalesce(
        F.col("issued") < F.col("turn"), F.col("issued").isNotNull()
    )
    unmet = (
        joined_edges.filter(~same_turn & ~earlier_turn)
        .select("call", F.lit(True).alias("unmet"))
        .distinct()
    )
    depths = topological_depths(
        joined_edges.filter(same_turn).select("call", "prerequisite")
    ).withColumn("waits", F.lit(True))
    joined = call_index.join(unmet, "call", "left").join(depths, "call", "left")
    return joined.withColumn(
        "depth", F.when(F.col("waits"), F.col("depth")).otherwise(0)
    ).drop("waits")


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _argument_problems(
    tool_name: Column, parsed_args: Column, schemas: Mapping[str, Mapping]
) -> Column:
    problems = F.when(parsed_args.isNull(), F.array(F.lit("malformed_arguments")))
    for name, schema in schemas.items():
        problems = problems.when(
            tool_name == name, schema_violations(parsed_args, schema, F.lit("$"))
        )
    return problems.otherwise(F.array(F.lit("unknown_tool")))
