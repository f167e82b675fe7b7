"""Per-vendor baseline amounts with iterative outlier removal (sigma clipping).

A vendor with few payments is trimmed in a single row, as an array of its amounts, so all passes share one
shuffle. A vendor with many is never collected into an array: its retained amounts form a range, so its state is
that range and three exact sums, and each pass subtracts an aggregate of the newly excluded amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions import moments
from remitwatch.functions.numbers import coalesce_zero
from remitwatch.operators.joins import lookup_join, union_all, semi_join, anti_join
from remitwatch.sources.scratch import materialize

# Maximum number of amounts collected into a single row.
MAX_ARRAY_LENGTH = 50_000


def compute_trimmed_baselines(
    payments_df: DataFrame,
    num_stddevs: float = 3.0,
    max_passes: int = 5,
    max_array_length: int = MAX_ARRAY_LENGTH,
) -> DataFrame:
    """Return each vendor's mean and stddev after iteratively dropping amounts over ``num_stddevs`` from the mean."""
    cents = moments.to_cents("amount").alias("cents")
    amounts_df = payments_df.dropna(subset=["vendor_id", "amount"]).select(
        "vendor_id", cents
    )
    large_vendors_df = materialize(
        amounts_df.groupBy("vendor_id")
        .count()
        .filter(F.col("count") > max_array_length)
        .drop("count")
    )
    result_dfs = [
        _trim_in_arrays(
            anti_join(amounts_df, large_vendors_df), num_stddevs, max_passes
        )
    ]
    if not large_vendors_df.isEmpty():
        result_dfs += _trim_by_ranges(
            materialize(semi_join(amounts_df, large_vendors_df)),
            num_stddevs,
            max_passes,
        )
    trimmed_df = union_all(
        df.select("vendor_id", "dropped_count", "rounds", *moments.SUM_COLUMNS)
        for df in result_dfs
    )
    return trimmed_df.select(
        "vendor_id",
        F.col("amount_count").alias("kept_count"),
        "dropped_count",
        "rounds",
        moments.mean_amount().alias("mean_amount"),
        moments.amount_stddev().alias("stddev_amount"),
    )


def _init_trim_state(amounts_df: DataFrame, **extra_aggs) -> DataFrame:
    aggregates = [
        *moments.amount_sums(F.col("cents")),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    ]
    counters = {"dropped_count": F.lit(0).cast("bigint"), "rounds": F.lit(0)}
    return amounts_df.groupBy("vendor_id").agg(*aggregates).withColumns(counters)


def _subtract_dropped(state_df: DataFrame) -> DataFrame:
    """Subtract the sums in ``dropped`` from each vendor's totals, and increment ``rounds`` if anything was dropped."""
    num_dropped = coalesce_zero("dropped.amount_count")
    has_dropped = (num_dropped > 0).cast("int")
    sums = {
        name: F.col(name) - coalesce_zero(f"dropped.{name}")
        for name in moments.SUM_COLUMNS
    }
    counters = {
        "dropped_count": F.col("dropped_count") + num_dropped,
        "rounds": F.col("rounds") + has_dropped,
    }
    return state_df.withColumns({**sums, **counters}).drop("dropped")


def _trim_in_arrays(
    amounts_df: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    bounds = dict(
        zip(("lowest", "highest"), moments.outlier_bounds(num_stddevs), strict=True)
    )
    lower_bound, upper_bound = map(F.col, bounds)
    trim_columns = {
        "dropped": moments.array_amount_sums(
            F.filter("kept", lambda cents: ~cents.between(lower_bound, upper_bound))
        ),
        "kept": F.filter("kept", lambda cents: cents.between(lower_bound, upper_bound)),
    }
    state_df = _init_trim_state(
        amounts_df, kept=F.collect_list(F.col("cents").cast("bigint"))
    )
    for _ in range(max_passes):
        state_df = _subtract_dropped(
            state_df.withColumns(bounds).withColumns(trim_columns)
        )
    return state_df


def _trim_by_ranges(
    amounts_df: DataFrame, num_stddevs: float, max_passes: int
) -> list[DataFrame]:
    """Return the vendors that converged in each pass, followed by those still dropping amounts in the last pass."""
    cents = F.col("cents")
    lower_bound, upper_bound = moments.outlier_bounds(num_stddevs)
    new_bounds = {
        "new_lowest": F.greatest(lower_bound, "lowest"),
        "new_highest": F.least(upper_bound, "highest"),
    }
    is_new_outlier = cents.between(F.col("lowest"), F.col("highest")) & ~cents.between(
        *map(F.col, new_bounds)
    )

    active_df = materialize(
        _init_trim_state(amounts_df, lowest=F.min(cents), highest=F.max(cents))
    )
    converged_dfs = []
    while len(converged_dfs) < max_passes and not active_df.isEmpty():
        ranges_df = active_df.withColumns(new_bounds)
        outliers_df = lookup_join(amounts_df, ranges_df, ["vendor_id"], "inner").filter(
            is_new_outlier
        )
        dropped_df = outliers_df.groupBy("vendor_id").agg(
            F.struct(*moments.amount_sums(cents)).alias("dropped")
        )
        trimmed_df = materialize(
            _subtract_dropped(ranges_df.join(dropped_df, "vendor_id", "left"))
            .drop("lowest", "highest")
            .withColumnsRenamed({"new_lowest": "lowest", "new_highest": "highest"})
        )
        has_dropped = F.col("rounds") > len(converged_dfs)
        active_df = trimmed_df.filter(has_dropped)
        converged_dfs.append(trimmed_df.filter(~has_dropped))
    return [*converged_dfs, active_df]
