"""Inject labelled synthetic fraud based on real invoices to evaluate detectors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch import policy
from remitwatch.functions.randomness import lot, uniform_integer
from remitwatch.operators.joins import union_all
from remitwatch.operators.sampling import (
    sample_up_to_n_per_group,
    sample_keys,
    sample_rows,
)
from remitwatch.operators.staging import filter_payable_invoices
from remitwatch.schemas import MONEY, PAYMENTS

# Inclusive date ranges for spike dates and burst start dates.
SPIKE_PERIOD = (date(2023, 6, 1), date(2024, 3, 31))
BURST_PERIOD = (date(2024, 1, 1), date(2024, 5, 31))
# Minimum and maximum number of payments in a spike.
SPIKE_SIZE_RANGE = (10, 12)
# Ranges for round payments: the amount in thousands, and the delay in days after the due date.
ROUND_THOUSANDS_RANGE = (50, 500)
ROUND_DELAY_DAYS = (0, 5)


def _add_random_days(
    start_date: Column, day_range: tuple[int, int], random_value: Column
) -> Column:
    return F.date_add(start_date, uniform_integer(*day_range, random_value).cast("int"))


def _random_date_in_period(period: tuple[date, date], random_value: Column) -> Column:
    start_date, end_date = period
    return _add_random_days(
        F.lit(start_date), (0, (end_date - start_date).days), random_value
    )


def _to_synthetic_payments(
    invoices: DataFrame, anomaly_type: str, payment_date: Column, amount: Column
) -> DataFrame:
    return invoices.select(
        "invoice_id",
        "vendor_id",
        payment_date.alias("payment_date"),
        amount.cast(MONEY).alias("amount"),
        F.lit(False).alias("is_disputed"),
        F.lit(anomaly_type).alias("injected_type"),
    )


def _sample_vendor_invoices(
    invoices: DataFrame,
    anomaly_type: str,
    vendors: int,
    size_range: tuple[int, int],
    seed: int,
) -> DataFrame:
    payable_invoices, (min_invoices, max_invoices) = (
        filter_payable_invoices(invoices),
        size_range,
    )
    sampled_vendors = sample_keys(
        payable_invoices,
        "vendor_id",
        vendors,
        min_invoices,
        seed,
        f"{anomaly_type} vendors",
    )
    # Safe to broadcast: the sample has at most ``vendors`` IDs, regardless of the table size.
    vendor_invoices = payable_invoices.join(
        F.broadcast(sampled_vendors), "vendor_id", "left_semi"
    )
    return sample_up_to_n_per_group(
        vendor_invoices,
        "vendor_id",
        "invoice_id",
        max_invoices,
        seed,
        f"{anomaly_type} invoices",
    )


def inject_velocity_spikes(
    invoices: DataFrame,
    vendors: int = 15,
    period: tuple[date, date] = SPIKE_PERIOD,
    seed: int = policy.SEED,
) -> DataFrame:
    """Generate full payments for up to 12 invoices on a single day for each sampled vendor."""
    sampled_invoices = _sample_vendor_invoices(
        invoices, policy.VELOCITY_SPIKE, vendors, SPIKE_SIZE_RANGE, seed
    )
    spike_date = _random_date_in_period(period, lot(seed, "spike day", "vendor_id"))
    return _to_synthetic_payments(
        sampled_invoices, policy.VELOCITY_SPIKE, spike_date, F.col("amount")
    )


def inject_round_amounts(
    invoices: DataFrame, count: int = 180, seed: int = policy.SEED
) -> DataFrame:
    """Generate a large round payment for each sampled invoice, on or shortly after its due date."""
    sampled_invoices = sample_rows(
        filter_payable_invoices(invoices), "invoice_id", count, seed, "round invoices"
    )
    amount = (
        uniform_integer(*ROUND_THOUSANDS_RANGE, lot(seed, "round amount", "invoice_id"))
        * policy.ROUND_AMOUNT_STEP
    )
    payment_date = _add_random_days(
        F.col("due_date"), ROUND_DELAY_DAYS, lot(seed, "round delay", "invoice_id")
    )
    return _to_synthetic_payments(
        sampled_invoices, policy.ROUND_NUMBER, payment_date, amount
    )


def inject_bursts(
    invoices: DataFrame,
    vendors: int = 20,
    period: tuple[date, date] = BURST_PERIOD,
    seed: int = policy.SEED,
) -> DataFrame:
    """Generate full payments for five invoices within three days per sampled vendor. No prior dormancy is simulated."""
    size_range = (policy.BURST_MIN_PAYMENTS, policy.BURST_MIN_PAYMENTS)
    sampled_invoices = _sample_vendor_invoices(
        invoices, policy.DORMANT_BURST, vendors, size_range, seed
    )
    start_date = _random_date_in_period(period, lot(seed, "burst start", "vendor_id"))
    payment_date = _add_random_days(
        start_date,
        (0, policy.BURST_WINDOW_DAYS - 1),
        lot(seed, "burst day", "invoice_id"),
    )
    return _to_synthetic_payments(
        sampled_invoices, policy.DORMANT_BURST, payment_date, F.col("amount")
    )


def union_payments(payments: DataFrame, *synthetic_dfs: DataFrame) -> DataFrame:
    """Union real and synthetic payments, prefixing each ID with its label so real and synthetic IDs cannot collide."""
    real_payments = payments.select(
        *PAYMENTS.columns, F.lit("none").alias("injected_type")
    )
    all_payments = union_all(
        [
            real_payments,
            *(df.withColumn("payment_id", F.col("invoice_id")) for df in synthetic_dfs),
        ]
    )
    return all_payments.withColumn(
        "payment_id", F.concat_ws("/", "injected_type", "payment_id")
    )
