"""Incremental updates of stored tables from the payment feed. Each job is safe to rerun on the same feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.dates import month_start
from remitwatch.operators import feed as messages
from remitwatch.operators.joins import replace_by_key, semi_join
from remitwatch.operators.patterns import rule_flags
from remitwatch.plans.names import QUARANTINE
from remitwatch.schemas import PAYMENTS
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import PartitionedWrite, Snapshot, TableStore

MERGE_ACTIONS = "merge_actions"
VENDOR_TOTALS = "vendor_totals"
RULE_FLAGS = "rule_flags"


def _month_partition() -> Column:
    return F.coalesce(month_start("payment_date").cast("string"), F.lit("undated"))


@scratch_scope()
def merge_payment_feed(
    payments: DataFrame, feed: DataFrame, store: TableStore
) -> Snapshot:
    """Upsert the feed into the stored payments, publish the merge actions and quarantine messages with no payment id.

    The stored table is initialized from ``payments`` and partitioned by month. Later merges rewrite only the old and
    new partitions of each changed payment.
    """
    snapshot = store.latest()
    target = snapshot.read(PAYMENTS.name) if PAYMENTS.name in snapshot else payments
    changes = materialize(messages.compute_payment_changes(target, feed))
    affected_months = None
    if PAYMENTS.name in snapshot:
        affected_dates = changes.select(
            F.explode(F.array("payment_date", "previous_date")).alias("payment_date")
        )
        affected_months = {
            month
            for (month,) in affected_dates.select(_month_partition())
            .distinct()
            .collect()
        }
        target = snapshot.read_parts(PAYMENTS.name, affected_months)
    return store.publish(
        replace={
            PAYMENTS.name: PartitionedWrite(
                messages.upsert_payments(target, changes),
                _month_partition(),
                affected_months,
            ),
            MERGE_ACTIONS: changes.select("payment_id", "action"),
            QUARANTINE: messages.get_messages_without_key(feed),
        }
    )


@scratch_scope()
def update_vendor_totals(
    payments: DataFrame, feed: DataFrame, store: TableStore
) -> Snapshot:
    """Recompute and upsert the stored totals of the vendors affected by the feed."""
    updated_totals = materialize(
        messages.recompute_vendor_totals(
            payments, materialize(messages.compute_payment_changes(payments, feed))
        )
    )
    totals = replace_by_key(
        store.read(VENDOR_TOTALS), updated_totals.select("vendor_id"), updated_totals
    )
    return store.publish(replace={VENDOR_TOTALS: totals})


@scratch_scope()
def update_rule_flags(
    payments: DataFrame, feed: DataFrame, store: TableStore
) -> Snapshot:
    """Replace the stored rule flags of the vendors affected by the feed. Every rule is evaluated per vendor."""
    changes = materialize(messages.compute_payment_changes(payments, feed))
    affected_vendors = messages.get_affected_vendors(changes)
    updated_flags = rule_flags(
        semi_join(messages.upsert_payments(payments, changes), affected_vendors)
    )
    return store.publish(
        replace={
            RULE_FLAGS: replace_by_key(
                store.read(RULE_FLAGS), affected_vendors, updated_flags
            )
        }
    )
