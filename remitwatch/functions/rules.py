"""Business rules for grading vendor risk and classifying fraud patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch import policy


def _count_exceeded_thresholds(metric: Column, thresholds: Sequence[float]) -> Column:
    return sum(F.when(metric > threshold, 1).otherwise(0) for threshold in thresholds)


def signal_points(
    avg_days_late: Column, dispute_rate: Column, days_idle: Column, tier: Column
) -> dict[str, Column]:
    """Return the risk points for each of the four signals, keyed by signal name."""
    points = (
        _count_exceeded_thresholds(avg_days_late, policy.LATENESS_THRESHOLDS),
        _count_exceeded_thresholds(dispute_rate, policy.DISPUTE_RATE_THRESHOLDS),
        _count_exceeded_thresholds(days_idle, [policy.RECENCY_THRESHOLD_DAYS]),
        tier.eqNullSafe(policy.WORST_TIER).cast("int"),
    )
    return dict(zip(policy.RULE_SIGNALS, points, strict=True))


def rule_risk_label(points: Column) -> Column:
    """Map total risk points to a risk label."""
    return (
        F.when(points >= policy.HIGH_RISK_POINTS, policy.HIGH)
        .when(points >= policy.MEDIUM_RISK_POINTS, policy.MEDIUM)
        .otherwise(policy.LOW)
    )


def encode_credit_tier(tier: Column) -> Column:
    """Encode the best tier as 0, the worst as 2, and anything else (including null) as 1."""
    return (
        F.when(tier == policy.CREDIT_TIERS[0], 0)
        .when(tier == policy.WORST_TIER, 2)
        .otherwise(1)
    )


def is_round_amount(amount: Column) -> Column:
    # A double is precise enough to identify whole amounts, and modulo is much cheaper on doubles than on decimals.
    return (amount >= policy.ROUND_AMOUNT_FLOOR) & (
        amount.cast("double") % policy.ROUND_AMOUNT_STEP == 0
    )


def anomaly_type(
    daily_count: Column, amount: Column, in_burst: Column | bool = True
) -> Column:
    """Return the first fraud pattern that matches a payment, or null if none does.

    Model-detected outliers always need a type, so the last pattern is the fallback unless ``in_burst`` is given.
    """
    return (
        F.when(daily_count >= policy.SPIKE_MIN_PAYMENTS, policy.VELOCITY_SPIKE)
        .when(is_round_amount(amount), policy.ROUND_NUMBER)
        .when(F.lit(in_burst), policy.DORMANT_BURST)
    )
