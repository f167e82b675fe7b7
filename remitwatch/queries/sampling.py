"""Audit sampling and synthetic fraud injection. Results are deterministic per seed, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitwatch.operators import planting, sampling
from remitwatch.operators.staging import filter_payable_invoices
from remitwatch.policy import SEED
from remitwatch.sources.tables import read_table


def _read_payable_invoices(
    spark: SparkSession, data_dir: str, *further: str
) -> DataFrame:
    invoices = read_table(spark, data_dir, "invoices")
    return filter_payable_invoices(invoices).select(
        "invoice_id", "vendor_id", "amount", *further
    )


def sample_payable_invoices(
    spark: SparkSession, data_dir: str, count: int = 180, seed: int = SEED
) -> DataFrame:
    """Return an audit sample of exactly ``count`` paid or overdue invoices."""
    return sampling.sample_rows(
        _read_payable_invoices(spark, data_dir, "due_date", "status"),
        "invoice_id",
        count,
        seed,
    )


def resample_payable_invoices(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a bootstrap sample of paid or overdue invoices, drawn with replacement at the full population size."""
    return sampling.sample_with_replacement(
        _read_payable_invoices(spark, data_dir), "invoice_id", seed=seed
    )


def sample_invoices_per_vendor(
    spark: SparkSession,
    data_dir: str,
    count: int = 12,
    min_size: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``count`` paid or overdue invoices from each vendor that has at least ``min_size`` of them."""
    return sampling.sample_eligible_groups(
        _read_payable_invoices(spark, data_dir),
        "vendor_id",
        "invoice_id",
        count,
        min_size,
        seed,
    )


def inject_velocity_spikes(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate labelled test payments in which 15 vendors each have up to 12 real invoices paid on one day."""
    return planting.inject_velocity_spikes(
        read_table(spark, data_dir, "invoices"), seed=seed
    )


def inject_round_amounts(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate labelled test payments with large round amounts for 180 real invoices."""
    return planting.inject_round_amounts(
        read_table(spark, data_dir, "invoices"), seed=seed
    )


def inject_bursts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate labelled test payments in which 20 vendors each have five real invoices paid within three days."""
    return planting.inject_bursts(read_table(spark, data_dir, "invoices"), seed=seed)
