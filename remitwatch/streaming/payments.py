"""Streaming queries over incoming payments. No watermark is set, so late payments are never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitwatch.functions.numbers import coalesce_zero
from remitwatch.operators.grading import grade_from_partial_aggs
from remitwatch.operators.ordering import top_n_per_group
from remitwatch.operators.patterns import (
    VENDOR_DAY_KEYS,
    merge_activity_intervals,
    aggregate_vendor_days,
)
from remitwatch.operators.warehouse import (
    enrich_payment_microbatch,
    payment_merge_aggs,
    payment_partial_aggs,
)
from remitwatch.policy import SPIKE_MIN_PAYMENTS
from remitwatch.schemas import MONEY_TOTAL, SCORE
from remitwatch.sources.scratch import materialize
from remitwatch.sources.store import TableStore
from remitwatch.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    SinkTable,
    MicroBatch,
    Trigger,
    start_stream,
)

# Incoming payments cluster in time, so sorting state by date first lets reads skip most of it.
DATE_VENDOR_KEY = ("payment_date", "vendor_id")

_DAILY_TOTALS_SCHEMA = f"vendor_id string, payment_date date, payment_count bigint, amount_total {MONEY_TOTAL}"
VENDOR_DAY_STATES = SinkTable(
    "vendor_day_states",
    f"{_DAILY_TOTALS_SCHEMA}, earliest array<struct<loaded_at:timestamp_ntz,payment_id:string>>",
    key=DATE_VENDOR_KEY,
)
VELOCITY_ALERTS = SinkTable(
    "velocity_alerts",
    f"{_DAILY_TOTALS_SCHEMA}, trigger_payment_id string, alerted_at timestamp_ntz",
    DATE_VENDOR_KEY,
)
VENDOR_RUNNING_TOTALS = SinkTable(
    "vendor_tallies",
    "vendor_id string, payment_count bigint, lateness_total bigint, lateness_count bigint, disputed_count bigint, "
    "last_payment_date date",
    key=("vendor_id",),
)
VENDOR_GRADES = SinkTable(
    "vendor_grades",
    f"vendor_id string, payment_count bigint, avg_days_late decimal(8,2), dispute_rate {SCORE}, "
    "days_since_last_payment int, risk_points int, risk_label string",
    key=("vendor_id",),
)
ACTIVITY_SESSIONS = SinkTable(
    "activity_spells",
    f"vendor_id string, first_date date, last_date date, payment_count bigint, amount_total {MONEY_TOTAL}, "
    "silent_days int",
    key=("vendor_id",),
)


def raise_velocity_alerts(
    payments: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert one alert per vendor and date with a payment spike, identifying the payment that reached the threshold.

    State per vendor and date is a count, a sum and the first few payments, so it stays bounded regardless of volume.
    """
    load_order = ["loaded_at", "payment_id"]

    def update_alerts(batch: MicroBatch) -> None:
        earliest_payments = (
            top_n_per_group(batch.rows, VENDOR_DAY_KEYS, load_order, SPIKE_MIN_PAYMENTS)
            .groupBy(*VENDOR_DAY_KEYS)
            .agg(F.collect_list(F.struct(*load_order)).alias("earliest"))
        )
        batch_totals = aggregate_vendor_days(batch.rows)
        previous_states = VENDOR_DAY_STATES.read(
            batch.before, batch_totals.select(*DATE_VENDOR_KEY)
        )
        earliest_candidates = F.coalesce(
            F.concat("earliest", "old.earliest"), "earliest"
        )
        updated_states = materialize(
            batch_totals.join(earliest_payments, VENDOR_DAY_KEYS)
            .join(
                previous_states.select(*VENDOR_DAY_KEYS, F.struct("*").alias("old")),
                VENDOR_DAY_KEYS,
                "left",
            )
            .withColumns(
                {
                    name: F.col(name) + coalesce_zero(f"old.{name}")
                    for name in ("payment_count", "amount_total")
                }
            )
            .withColumn(
                "earliest",
                F.slice(F.sort_array(earliest_candidates), 1, SPIKE_MIN_PAYMENTS),
            )
            .drop("old")
        )
        trigger_payment = F.element_at("earliest", SPIKE_MIN_PAYMENTS)
        alerts = updated_states.filter(
            F.col("payment_count") >= SPIKE_MIN_PAYMENTS
        ).withColumns(
            {
                "trigger_payment_id": trigger_payment["payment_id"],
                "alerted_at": trigger_payment["loaded_at"],
            }
        )
        batch.write(VENDOR_DAY_STATES, updated_states)
        batch.write(VELOCITY_ALERTS, alerts)

    input_df = payments.dropna(subset=VENDOR_DAY_KEYS).select(
        *VENDOR_DAY_KEYS, "amount", *load_order
    )
    return start_stream(input_df, store, update_alerts, trigger)


def maintain_vendor_grades(
    payments: DataFrame,
    invoices: DataFrame,
    vendors: DataFrame,
    as_of: date,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update each vendor's rule-based grade by merging every batch into five running aggregates.

    The aggregates are stored in a table because a stream-static join would shuffle all invoices for every batch
    and could not salt the invoice IDs that are skewed in that batch.
    """

    def update_grades(batch: MicroBatch) -> None:
        batch_totals = (
            enrich_payment_microbatch(batch.rows, invoices)
            .groupBy("vendor_id")
            .agg(*payment_partial_aggs())
        )
        previous_totals = VENDOR_RUNNING_TOTALS.read(
            batch.before, batch.rows.select("vendor_id").distinct()
        )
        merge_exprs = (
            agg_expr.alias(name) for name, agg_expr in payment_merge_aggs().items()
        )
        updated_totals = materialize(
            previous_totals.unionByName(batch_totals)
            .groupBy("vendor_id")
            .agg(*merge_exprs)
        )
        batch.write(VENDOR_RUNNING_TOTALS, updated_totals)
        batch.write(
            VENDOR_GRADES, grade_from_partial_aggs(updated_totals, vendors, as_of)
        )

    input_df = payments.dropna(subset="vendor_id").drop("loaded_at")
    return start_stream(input_df, store, update_grades, trigger)


def track_activity_spells(
    payments: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally sessionize vendor activity. The output table doubles as state, and late data can merge two sessions."""

    def update_sessions(batch: MicroBatch) -> None:
        payment_date = F.col("payment_date")
        daily_intervals = (
            aggregate_vendor_days(batch.rows)
            .withColumns({"first_date": payment_date, "last_date": payment_date})
            .drop("payment_date")
        )
        previous_sessions = ACTIVITY_SESSIONS.read(
            batch.before, daily_intervals.select("vendor_id").distinct()
        ).drop("silent_days")
        batch.write(
            ACTIVITY_SESSIONS,
            merge_activity_intervals(previous_sessions.unionByName(daily_intervals)),
        )

    return start_stream(
        payments.select(*VENDOR_DAY_KEYS, "amount"), store, update_sessions, trigger
    )
