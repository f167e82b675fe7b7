"""Streaming queries over the payment feed. No watermark is set, so late messages are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitwatch.functions.numbers import money_sum, coalesce_zero
from remitwatch.models.isolation_forest import IsolationForestModel
from remitwatch.operators.features import (
    attach_vendor_moments,
    impute_payment_features,
    vendor_amount_moments,
)
from remitwatch.operators.feed import get_latest_messages
from remitwatch.operators.joins import balanced_lookup, union_all, pruned_semi_join
from remitwatch.operators.ordering import add_running_total
from remitwatch.operators.patterns import VENDOR_DAY_KEYS
from remitwatch.operators.warehouse import enrich_payment_microbatch
from remitwatch.schemas import MONEY, MONEY_TOTAL, TABLE_SCHEMAS
from remitwatch.sources.scratch import materialize
from remitwatch.sources.store import TableStore
from remitwatch.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    SinkTable,
    MicroBatch,
    Trigger,
    start_stream,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

LANDED_MESSAGES = SinkTable(
    "landed_messages",
    f"message_id bigint, payment_id string, vendor_id string, payment_date date, amount {MONEY}, "
    "changed_at timestamp_ntz, days_late int, sent_late boolean",
)
QUARANTINED_MESSAGES = SinkTable("quarantine", TABLE_SCHEMAS["payment_feed"])

PAYMENT_STATES = SinkTable(
    "payment_states",
    f"payment_id string, message_id bigint, changed_at timestamp_ntz, payment_date date, amount {MONEY}, "
    "is_disputed boolean",
    key=("payment_id",),
)
DAILY_TOTALS = SinkTable(
    "daily_totals",
    f"payment_date date, payment_count bigint, disputed_count bigint, amount_total {MONEY_TOTAL}",
)

SEEN_PAYMENTS = SinkTable(
    "payment_sightings", "payment_date date, vendor_id string, payment_id string"
)
SCORED_MESSAGES = SinkTable(
    "scored_messages",
    "message_id bigint, payment_id string, amount_zscore double, daily_payment_count bigint, "
    "raw_score double, is_outlier boolean",
)


def _deduplicate_messages(batch: MicroBatch, *sink_tables: SinkTable) -> DataFrame:
    """Deduplicate the batch and drop messages that an earlier batch wrote to any of the ``sink_tables``.

    The sink tables are the only record of processed messages, so executors hold no state. Duplicates are collapsed
    before the shuffle, and because message IDs increase, the lookup skips all but the latest files.
    """
    batch_ids = batch.rows.select("message_id").distinct()
    processed_ids = union_all(
        table.read(batch.before, batch_ids).select("message_id")
        for table in sink_tables
    )
    return materialize(
        batch.rows.distinct().join(processed_ids, "message_id", "left_anti")
    )


def ingest_feed(
    feed: DataFrame,
    invoices: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Ingest each message once, with days late relative to its invoice. Quarantine messages without a payment ID."""

    def ingest_batch(batch: MicroBatch) -> None:
        messages = _deduplicate_messages(batch, LANDED_MESSAGES, QUARANTINED_MESSAGES)
        has_payment_id = F.col("payment_id").isNotNull()
        sent_late = F.col("sent_at") > F.col("changed_at") + F.expr(
            LATE_ARRIVAL_THRESHOLD
        )
        enriched_df = enrich_payment_microbatch(
            messages.filter(has_payment_id), invoices
        )
        batch.write(LANDED_MESSAGES, enriched_df.withColumn("sent_late", sent_late))
        batch.write(QUARANTINED_MESSAGES, messages.filter(~has_payment_id))

    return start_stream(feed, store, ingest_batch, trigger)


def maintain_daily_totals(
    feed: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally update totals per payment date. A correction retracts the payment's previous contribution.

    Spark's streaming aggregation does not support retractions, so each payment's current state is stored in a table.
    """

    def compute_deltas(states: DataFrame, sign: int) -> DataFrame:
        return states.select(
            "payment_date",
            F.lit(sign).alias("payment_count"),
            F.when(F.col("is_disputed"), sign).otherwise(0).alias("disputed_count"),
            (F.col("amount") * sign).alias("amount_total"),
        )

    def update_totals(batch: MicroBatch) -> None:
        previous_states = PAYMENT_STATES.read(
            batch.before, batch.rows.select("payment_id").distinct()
        )
        updated_states = get_latest_messages(
            batch.rows.select(previous_states.columns).unionByName(previous_states)
        )
        totals = (
            DAILY_TOTALS.read(batch.before)
            .unionByName(compute_deltas(updated_states, 1))
            .unionByName(compute_deltas(previous_states, -1))
            .groupBy("payment_date")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                F.sum("disputed_count").alias("disputed_count"),
                money_sum("amount_total").alias("amount_total"),
            )
        )
        batch.write(PAYMENT_STATES, updated_states)
        batch.replace(DAILY_TOTALS, totals.filter(F.col("payment_count") > 0))

    input_df = feed.dropna(subset="payment_id").drop(
        "invoice_id", "vendor_id", "sent_at"
    )
    return start_stream(input_df, store, update_totals, trigger)


def score_feed(
    feed: DataFrame,
    payments: DataFrame,
    invoices: DataFrame,
    model: IsolationForestModel,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score each message once with a trained model, using the vendor's history in ``payments`` as the baseline.

    A message's daily count is the number of distinct payments for its vendor and date, across ``payments`` and
    all messages up to and including it. Apart from redeliveries, messages must arrive in ID order.
    """
    moments = materialize(
        vendor_amount_moments(payments).sortWithinPartitions("vendor_id")
    )
    payment_keys = [*VENDOR_DAY_KEYS, "payment_id"]

    def score_batch(batch: MicroBatch) -> None:
        messages = _deduplicate_messages(batch, SCORED_MESSAGES)
        keyed_messages = messages.dropna(subset=VENDOR_DAY_KEYS)
        history = payments.select(*payment_keys).unionByName(
            SEEN_PAYMENTS.read(batch.before)
        )
        known_payments = materialize(
            pruned_semi_join(
                history, keyed_messages.select("payment_date", "vendor_id").distinct()
            )
        )
        first_messages = keyed_messages.groupBy(*payment_keys).agg(
            F.min("message_id").alias("message_id")
        )
        new_payment_flags = first_messages.join(
            known_payments, payment_keys, "left_anti"
        ).select("message_id", F.lit(1).alias("novel"))
        flagged_df = materialize(
            enrich_payment_microbatch(messages, invoices).join(
                new_payment_flags, "message_id", "left"
            )
        )

        prior_counts = known_payments.groupBy(*VENDOR_DAY_KEYS).agg(
            F.count("*").alias("known_before")
        )
        batch_vendor_moments = pruned_semi_join(
            moments, messages.select("vendor_id").dropna().distinct()
        )
        with_stats = balanced_lookup(
            attach_vendor_moments(flagged_df, batch_vendor_moments),
            prior_counts,
            VENDOR_DAY_KEYS,
            "message_id",
        )
        with_running_count = add_running_total(
            materialize(with_stats),
            coalesce_zero("novel"),
            VENDOR_DAY_KEYS,
            "message_id",
            "novel_so_far",
        )
        daily_count = F.col("novel_so_far") + coalesce_zero("known_before")
        features = impute_payment_features(
            with_running_count.withColumn("daily_payment_count", daily_count)
        )
        batch.write(SCORED_MESSAGES, model.transform(features))
        batch.write(SEEN_PAYMENTS, flagged_df.dropna(subset="novel"))

    return start_stream(feed.dropna(subset="payment_id"), store, score_batch, trigger)
