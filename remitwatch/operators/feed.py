"""Apply a change feed of new and corrected payments.

Each message contains a payment's full state and may be late or duplicated. Updates are driven by the output of
``compute_payment_changes``, which is no larger than the feed, so the payments table is filtered but never rebuilt
with a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.numbers import money_sum, coalesce_zero
from remitwatch.operators.joins import semi_join
from remitwatch.operators.ordering import first_per_group
from remitwatch.operators.staging import fill_defaults
from remitwatch.schemas import MONEY_TOTAL, PAYMENTS

STATE_COLUMNS = [name for name in PAYMENTS.columns if name != PAYMENTS.key]


def get_messages_without_key(feed: DataFrame) -> DataFrame:
    """Return the distinct messages with a null ``payment_id``."""
    return feed.filter(F.col("payment_id").isNull()).distinct()


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each payment by ``changed_at``, breaking ties by highest ``message_id``."""
    newest_first = [F.desc("changed_at"), F.desc("message_id")]
    return first_per_group(
        feed.dropna(subset="payment_id"), ["payment_id"], newest_first
    )


def find_duplicate_payment_keys(feed: DataFrame) -> DataFrame:
    """Find payment IDs duplicated in the feed, with counts that distinguish redeliveries from corrections."""
    messages = (
        feed.dropna(subset="payment_id")
        .groupBy("payment_id", "message_id", *STATE_COLUMNS)
        .count()
    )
    return (
        messages.groupBy("payment_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("message_count"),
            F.count_distinct(F.struct(*STATE_COLUMNS)).alias("state_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def compute_payment_changes(payments: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the new state of each inserted or updated payment, with its ``action`` and previous vendor and date."""
    latest_messages = get_latest_messages(feed)
    existing = payments.join(
        feed.select("payment_id").distinct(), "payment_id", "left_semi"
    ).select("payment_id", F.struct(*STATE_COLUMNS).alias("before"), "loaded_at")
    before = F.col("before")
    return (
        latest_messages.join(existing, "payment_id", "left")
        .filter(~before.eqNullSafe(F.struct(*STATE_COLUMNS)))
        .select(
            *PAYMENTS.columns,
            F.coalesce("loaded_at", "sent_at").alias("loaded_at"),
            F.when(before.isNull(), "inserted").otherwise("updated").alias("action"),
            F.when(before.isNull(), F.col("vendor_id"))
            .otherwise(before["vendor_id"])
            .alias("previous_vendor_id"),
            F.when(before.isNull(), F.col("payment_date"))
            .otherwise(before["payment_date"])
            .alias("previous_date"),
        )
    )


def upsert_payments(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of ``compute_payment_changes`` into the payments table."""
    return payments.join(changes, "payment_id", "left_anti").unionByName(
        changes.select(payments.columns)
    )


def get_affected_vendors(changes: DataFrame) -> DataFrame:
    """Return the distinct current and previous vendor IDs of the changed payments, including null."""
    return changes.select(
        F.explode(F.array("vendor_id", "previous_vendor_id")).alias("vendor_id")
    ).distinct()


def vendor_totals(payments: DataFrame) -> DataFrame:
    return (
        payments.dropna(subset="vendor_id")
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if("is_disputed").alias("disputed_count"),
            money_sum("amount").alias("amount_total"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )


def recompute_vendor_totals(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute totals for the affected vendors only, with zeros for those that have no payments left.

    Totals are recomputed rather than adjusted incrementally because a delta cannot roll back the last payment date,
    and recomputing is idempotent.
    """
    affected_vendors = get_affected_vendors(changes).dropna()
    totals = vendor_totals(
        semi_join(upsert_payments(payments, changes), affected_vendors)
    )
    defaults = {"payment_count": 0, "disputed_count": 0, "amount_total": 0}
    return fill_defaults(affected_vendors.join(totals, "vendor_id", "left"), defaults)


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    previous_totals = before.select(
        "vendor_id", F.struct("payment_count", "amount_total").alias("before")
    )
    return after.join(previous_totals, "vendor_id", "left").select(
        *after.columns,
        (F.col("payment_count") - coalesce_zero("before.payment_count")).alias(
            "count_change"
        ),
        (F.col("amount_total") - coalesce_zero("before.amount_total"))
        .cast(MONEY_TOTAL)
        .alias("amount_change"),
    )


def compare_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the payments whose flag was raised, cleared or changed to another anomaly type."""
    old_flags = before.select("payment_id", F.col("anomaly_type").alias("old_type"))
    new_flags = after.select("payment_id", F.col("anomaly_type").alias("new_type"))
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change = (
        F.when(old_type.isNull(), "raised")
        .when(new_type.isNull(), "cleared")
        .otherwise("retyped")
    )
    return (
        old_flags.join(new_flags, "payment_id", "full")
        .filter(~old_type.eqNullSafe(new_type))
        .withColumn("change", change)
    )
