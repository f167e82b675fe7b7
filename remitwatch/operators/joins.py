"""Skew-resistant joins, and keyed updates built on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.session import can_broadcast, get_shuffle_partitions

# Minimum fraction of rows a key must account for to be considered hot.
HOT_KEY_MIN_FRACTION = 0.02
# Maximum number of key ranges pushed down to a scan for data skipping.
MAX_KEY_RANGES = 16


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Splitting requires a dedicated shuffle on both sides of the join, which a
    plain join loses when an adjacent step groups by the same key. Null-safe equality partitions
    by derived expressions, so this join always gets its own shuffles.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(on))
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


class HotKeys(NamedTuple):
    """Hashes of the frequent values of a single-column or composite key."""

    columns: Sequence[str]
    hashes: Sequence[int]

    def contain_row(self) -> Column:
        return F.array_contains(
            nested_literal(self.hashes, "array<bigint>"), F.xxhash64(*self.columns)
        )


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Find all hot values in one scan: at most ``1 / HOT_KEY_MIN_FRACTION`` per key, possibly with false positives."""
    hashed = rows.select(
        *(F.xxhash64(*key).alias(f"key_{i}") for i, key in enumerate(keys))
    )
    return list(
        map(
            HotKeys,
            keys,
            hashed.freqItems(hashed.columns, HOT_KEY_MIN_FRACTION).first(),
        )
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    row_id: Column | str,
    how: str = "left",
    match_nulls: bool = False,
    text_id: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` with one row per key, salting hot keys to spread them across all partitions.

    Use this where skew is expected, such as joining payments to vendors: it does not depend on a partition
    exceeding AQE's skew thresholds. Only the lookup rows for hot keys are replicated.

    Sorting is fastest on a single number and slow on IDs with a common prefix, such as ``INV-000012345``. If ``text_id``
    names such a key and ``match_nulls`` is false, both sides are instead sorted by one hash of that key and the salt.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    row_salt = F.when(
        hot_keys.contain_row(), F.pmod(F.hash(row_id), F.lit(num_salts))
    ).otherwise(0)
    lookup_salts = F.sequence(
        F.lit(0), F.when(hot_keys.contain_row(), num_salts - 1).otherwise(0)
    )
    replicated = lookup_df.withColumn("_salt", F.explode(lookup_salts))
    join_keys = [*hot_keys.columns, "_salt"]
    if match_nulls:
        return lookup_join(
            rows.withColumn("_salt", row_salt),
            replicated,
            join_keys,
            how,
            match_nulls=True,
        ).drop("_salt")
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in hot_keys.columns))
    salted = rows.withColumn(
        "_salt", F.when(has_null_key, F.hash(row_id)).otherwise(row_salt)
    )
    if not text_id:
        return salted.join(replicated, join_keys, how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    row_hash = F.xxhash64(F.col(text_id).cast("string"), "_salt")
    join_conditions = [
        row_hash == F.xxhash64(F.col(aliases[text_id]).cast("string"), aliases["_salt"])
    ]
    for key, alias in aliases.items():
        left_col, right_col = F.col(key), F.col(alias)
        # Express equality as a range so it is checked on rows with matching hashes and does not become a sort key.
        join_conditions.append(
            left_col.between(right_col, right_col)
            if key in (text_id, "_salt")
            else left_col == right_col
        )
    reordered = salted.select(*join_keys, *salted.drop(*join_keys).columns)
    return reordered.join(
        replicated.withColumnsRenamed(aliases), join_conditions, how
    ).drop("_salt", *aliases.values())


def balanced_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: Column | str,
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    text_id: str | None = None,
) -> DataFrame:
    """Detect hot keys in ``rows``, or in a cheaper-to-scan ``keys_from`` with the same keys, then run ``salted_join``.

    The scan and salting are skipped if ``lookup_df`` is small enough to broadcast, since ``rows`` is not shuffled.
    """
    if can_broadcast(lookup_df):
        return (
            lookup_join(rows, lookup_df, on, how, match_nulls)
            if match_nulls
            else rows.join(lookup_df, list(on), how)
        )
    (hot_keys,) = find_hot_keys(rows if keys_from is None else keys_from, on)
    return salted_join(rows, lookup_df, hot_keys, row_id, how, match_nulls, text_id)


def aggregate_by_label(
    rows: DataFrame, column: str, labels: Sequence[str], agg_expr: Column
) -> Column:
    """Return an integer aggregate over the ``rows`` that share the current row's label (one of ``labels``, or null).

    The few results are collected and inlined as literals. A join would shuffle the whole table into one task per label.
    """
    label = F.col(column)
    totals = (
        rows.filter(label.isin(*labels) | label.isNull())
        .groupBy(column)
        .agg(agg_expr)
        .collect()
    )
    return F.coalesce(
        *(F.when(label.eqNullSafe(name), value) for name, value in totals), F.lit(None)
    ).cast("bigint")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, using null-safe equality."""
    return lookup_join(rows, keys, keys.columns, "left_semi", match_nulls=True)


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a predicate that covers every value in the first column of ``keys``, which must not contain nulls.

    It consists of a few ranges, so Parquet can skip the files, row groups and pages of a sorted table outside them.
    """
    key_col = F.col(keys.columns[0])
    partitioned = (
        keys.select(key_col)
        .repartitionByRange(MAX_KEY_RANGES, key_col)
        .withColumn("_range", F.spark_partition_id())
    )
    bounds = partitioned.groupBy("_range").agg(F.min(key_col), F.max(key_col)).collect()
    return reduce(
        or_,
        (key_col.between(F.lit(low), F.lit(high)) for _, low, high in bounds),
        F.lit(False),
    )


def pruned_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run ``semi_join`` on a large stored table, pushing down a key range filter to skip data that cannot match."""
    return semi_join(rows.filter(build_key_range_filter(keys)), keys)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, using null-safe equality."""
    return lookup_join(rows, keys, keys.columns, "left_anti", match_nulls=True)


def replace_by_key(
    target: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Delete the target rows matching ``keys`` and insert ``replacements``, which may have any number of rows."""
    return anti_join(target, keys).unionByName(replacements)


def update_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching target rows with the values in ``changes``, including nulls. No rows are inserted.

    ``changes`` must have at most one row per key.
    """
    update_cols = [name for name in changes.columns if name != key]
    change_structs = changes.select(key, F.struct(*update_cols).alias("_change"))
    change = F.col("_change")
    updates = {
        name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        target.join(change_structs, key, "left")
        .withColumns(updates)
        .select(target.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
