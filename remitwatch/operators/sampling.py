"""Deterministic fixed-size sampling and sequential id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.randomness import lot, uniform_integer
from remitwatch.operators.ordering import (
    SortOrder,
    add_global_row_number,
    top_n_per_group,
)
from remitwatch.policy import SEED
from remitwatch.session import get_shuffle_partitions


def sample_rows(
    df: DataFrame, key: str, count: int, seed: int = SEED, salt: str = "sample"
) -> DataFrame:
    """Sample exactly ``count`` rows without replacement, or all if there are fewer. ``key`` must be unique."""
    return df.orderBy(lot(seed, salt, key), key).limit(count)


def sample_with_replacement(
    df: DataFrame, key: str, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample ``count`` rows with replacement, numbered in ``draw_no``. ``count`` defaults to the input row count."""
    numbered_df = add_global_row_number(df, [key], "_ticket")
    row_count = numbered_df.count()
    num_draws = row_count if count is None or not row_count else count
    # A range has no input files to derive a partition count from, so use the shuffle partition count.
    spark = df.sparkSession
    draw_numbers_df = spark.range(
        1, num_draws + 1, numPartitions=get_shuffle_partitions(spark)
    )
    draws_df = draw_numbers_df.select(
        F.col("id").alias("draw_no"),
        uniform_integer(1, max(row_count, 1), lot(seed, "resample", "id")).alias(
            "_ticket"
        ),
    )
    return draws_df.join(numbered_df, "_ticket").drop("_ticket")


def compute_group_sizes(
    df: DataFrame, group_column: str, min_size: int = 1
) -> DataFrame:
    """Return the non-null group keys that have at least ``min_size`` rows, with their ``group_size``."""
    sizes_df = (
        df.dropna(subset=group_column)
        .groupBy(group_column)
        .agg(F.count("*").alias("group_size"))
    )
    return sizes_df.filter(F.col("group_size") >= min_size)


def sample_keys(
    df: DataFrame,
    group_column: str,
    count: int,
    min_size: int = 1,
    seed: int = SEED,
    salt: str = "keys",
) -> DataFrame:
    """Sample ``count`` keys uniformly from the groups with at least ``min_size`` rows, not weighted by size."""
    return sample_rows(
        compute_group_sizes(df, group_column, min_size), group_column, count, seed, salt
    ).select(group_column)


def sample_up_to_n_per_group(
    df: DataFrame,
    group_column: str,
    key: str,
    count: int,
    seed: int = SEED,
    salt: str = "per group",
) -> DataFrame:
    """Sample up to ``count`` rows from each group without replacement."""
    return top_n_per_group(
        df, [group_column], [lot(seed, salt, key), key], count, "_draw"
    ).drop("_draw")


def sample_eligible_groups(
    df: DataFrame,
    group_column: str,
    key: str,
    count: int,
    min_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``count`` rows from each group with at least ``min_size`` rows, and add ``group_size``."""
    sampled_df = sample_up_to_n_per_group(df, group_column, key, count, seed)
    return sampled_df.join(
        compute_group_sizes(df, group_column, min_size), group_column
    ).select(*df.columns, "group_size")


def assign_sequential_ids(
    df: DataFrame, order_by: SortOrder, prefix: str, width: int = 6
) -> DataFrame:
    """Add a gapless, 1-based ``seq`` and a prefixed ``sequential_id``, which is zero-padded but never truncated."""
    padded_id = F.format_string(f"%s%0{width}d", F.lit(prefix), "seq")
    return add_global_row_number(df, order_by, "seq").withColumn(
        "sequential_id", padded_id
    )
