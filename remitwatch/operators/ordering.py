"""Ranking and running totals that avoid global windows and unbounded window partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.numbers import coalesce_zero
from remitwatch.operators.joins import balanced_lookup, lookup_join, aggregate_by_label
from remitwatch.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Maximum number of rows from one group that a window processes in a single task.
BLOCK_SIZE = 1 << 14


def add_global_row_number(rows: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_by`` must have no ties.

    Rows are sorted with range partitioning and numbered within each partition. Materializing the result fixes
    the partition boundaries, so per-partition counts are enough to offset the local numbers into global ones.
    """
    local_id_cols = {
        "_partition": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order_by).withColumns(local_id_cols))

    offsets, next_number = {}, 1
    for partition, min_id, row_count in sorted(
        sorted_df.groupBy("_partition").agg(F.min(name), F.count("*")).collect()
    ):
        offsets[partition] = next_number - min_id
        next_number += row_count
    offset_array = nested_literal(
        [offsets.get(partition) for partition in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return sorted_df.withColumn(
        name, F.col(name) + offset_array[F.col("_partition")]
    ).drop("_partition")


def renumber_by_group(
    numbered_df: DataFrame, number: str, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Renumber rows from 1 within each group. Each group's existing row numbers must be consecutive."""
    group_starts = numbered_df.groupBy(*group_cols).agg(F.min(number).alias("_start"))
    joined_df = balanced_lookup(
        numbered_df, group_starts, group_cols, number, match_nulls=True
    )
    return joined_df.withColumn(name, F.col(number) - F.col("_start") + 1).drop(
        "_start"
    )


def row_number_by_label(
    numbered_df: DataFrame, number: str, label_col: str, labels: Sequence[str]
) -> Column:
    """Return per-label row numbers. A shuffle-free variant of ``renumber_by_group`` for a small, fixed set of labels."""
    return (
        F.col(number)
        - aggregate_by_label(numbered_df, label_col, labels, F.min(number))
        + 1
    )


def add_group_row_number(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a row number starting at 1 within each group. ``rows`` is scanned more than once.

    Groups of up to ``BLOCK_SIZE`` rows need one shuffle on the group key, which downstream steps can reuse. Larger
    groups are sorted with range partitioning across as many tasks as needed.
    """
    large_groups = materialize(
        rows.groupBy(*group_cols)
        .agg((F.count("*") > BLOCK_SIZE).alias("_large"))
        .filter("_large")
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    if large_groups.isEmpty():
        return rows.withColumn(name, row_number)
    small_group_rows, large_group_rows = (
        balanced_lookup(
            rows,
            large_groups,
            group_cols,
            F.struct(*rows.columns),
            how,
            match_nulls=True,
        )
        for how in ("left_anti", "left_semi")
    )
    numbered_df = renumber_by_group(
        add_global_row_number(large_group_rows, [*group_cols, *order_by], name),
        name,
        group_cols,
        name,
    )
    return small_group_rows.withColumn(name, row_number).unionByName(numbered_df)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    count: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row numbers.

    For counts below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit in
    every input partition before the shuffle, so a single task never receives all rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(F.col(name) <= count)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_n_per_group(rows, group_cols, order_by, 1, "_position").drop("_position")


def add_running_total(
    rows: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    sequence_col: str,
    name: str,
) -> DataFrame:
    """Add a running total of ``value`` per group, ordered by ``sequence_col``, an integer unique within the group.

    The window is partitioned into blocks of the sequence. The total carried over from preceding blocks comes
    from an aggregate with one row per block.
    """
    block_keys = [*group_cols, "_block"]
    rows = rows.withColumns(
        {
            "_block": F.call_function("div", F.col(sequence_col), F.lit(BLOCK_SIZE)),
            "_value": value,
        }
    )
    preceding_blocks_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*block_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *block_keys,
            F.sum("_total").over(preceding_blocks_window).alias("_inherited"),
        )
        .filter(F.col("_inherited") != 0)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(sequence_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup_join(rows, block_offsets, block_keys, match_nulls=True)
        .withColumn(
            name, F.sum("_value").over(running_window) + coalesce_zero("_inherited")
        )
        .drop("_block", "_value", "_inherited")
    )


def rank_small_table(
    rows: DataFrame, sort_keys: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add row numbers in ascending ``sort_keys`` order to a small, fixed-size table, such as one row per feature."""
    entry = F.struct(
        F.struct(*sort_keys).alias("keys"), F.struct(*rows.columns).alias("row")
    )
    sorted_entries = rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(name)
    )
