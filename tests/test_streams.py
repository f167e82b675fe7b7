"""Tests for streaming queries with multiple micro-batches, out-of-order data, restarts and batch replay."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitwatch.models.registry import ANOMALY_DETECTOR, ModelRegistry
from remitwatch.queries import streams, streams_sql
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_ledger, stream_table
from remitwatch.streaming import feed, payments, sink
from tests.ledgers import (
    AS_OF,
    create_arrow_table,
    day,
    message,
    money,
    make_payment,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    run_sql,
    collect_sorted_tuples,
)

NUM_BATCHES = 5


class FailAfterPublishStore(TableStore):
    """Store that fails after publishing batch 1 but before Spark commits it, forcing a replay on restart."""

    def publish(self, *tables):
        if super().publish(*tables).notes["batch_id"] == 1:
            raise ConnectionError("stopped on purpose")


@pytest.fixture
def ledger(spark, awkward_dir):
    return read_ledger(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "FOLD_EVERY", 2)

    def run(table_name, start_query, shuffled=True):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        if shuffled:
            source_table = source_table.take(
                random.Random(1).sample(
                    range(source_table.num_rows), source_table.num_rows
                )
            )
        batch_size = -(-source_table.num_rows // NUM_BATCHES)
        for batch_id in range(NUM_BATCHES):
            write_batch_file(
                tmp_path,
                table_name,
                batch_id,
                source_table.slice(batch_id * batch_size, batch_size),
            )

        def read_stream():
            return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

        with pytest.raises(Exception, match="stopped on purpose"):
            start_query(
                read_stream(), FailAfterPublishStore(spark, f"{tmp_path}/out")
            ).awaitTermination()
        store = TableStore(spark, f"{tmp_path}/out")
        start_query(read_stream(), store).awaitTermination()
        assert store.latest().number == NUM_BATCHES
        return store.latest()

    return run


def write_batch_file(
    data_dir: Path, table_name: str, batch_id: int, arrow_table
) -> None:
    path = data_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table, path)
    os.utime(path, (1_700_000_000 + batch_id,) * 2)


def test_ingests_each_message_exactly_once(awkward_dir, ledger, run_with_a_stop):
    release = run_with_a_stop(
        "payment_feed",
        lambda stream, store: feed.ingest_feed(stream, ledger.invoices, store),
    )
    assert_same_rows(
        feed.LANDED_MESSAGES.read(release),
        run_sql(awkward_dir, streams_sql.STREAM_FEED_INGEST),
    )
    null_id_messages = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM payment_feed WHERE payment_id IS NULL"
    )
    assert_same_rows(feed.QUARANTINED_MESSAGES.read(release), null_id_messages)
    assert not Path(
        release.store.root, "_checkpoint", "state"
    ).exists(), "no executor holds the ids that were seen"


@pytest.mark.parametrize(
    ("source", "start", "table", "sql"),
    [
        (
            "payment_feed",
            feed.maintain_daily_totals,
            feed.DAILY_TOTALS,
            streams_sql.STREAM_DAILY_TOTALS,
        ),
        (
            "payments",
            payments.raise_velocity_alerts,
            payments.VELOCITY_ALERTS,
            streams_sql.STREAM_VELOCITY_ALERTS,
        ),
        (
            "payments",
            payments.track_activity_spells,
            payments.ACTIVITY_SESSIONS,
            streams_sql.STREAM_ACTIVITY_SESSIONS,
        ),
    ],
    ids=["daily totals", "velocity alerts", "activity spells"],
)
def test_results_are_independent_of_batch_boundaries_and_arrival_order(
    awkward_dir, run_with_a_stop, source, start, table, sql
):
    assert_same_rows(
        table.read(run_with_a_stop(source, start)), run_sql(awkward_dir, sql)
    )


def test_streaming_vendor_grades_match_batch(awkward_dir, ledger, run_with_a_stop):
    def start_query(stream, store):
        return payments.maintain_vendor_grades(
            stream, ledger.invoices, ledger.vendor_master, AS_OF, store
        )

    grades_df = payments.VENDOR_GRADES.read(run_with_a_stop("payments", start_query))
    assert_same_rows(grades_df, run_sql(awkward_dir, streams_sql.STREAM_VENDOR_GRADES))


def test_streaming_scores_match_batch(
    spark, awkward_dir, ledger, run_with_a_stop, tmp_path
):
    single_run_df = streams.stream_anomaly_scoring(
        spark, awkward_dir, f"{tmp_path}/at_once"
    )
    detector = ModelRegistry(spark, f"{tmp_path}/at_once/models").load(ANOMALY_DETECTOR)
    features_df = spark.createDataFrame(
        run_sql(awkward_dir, streams_sql.MESSAGE_FEATURES)
    )
    assert_same_rows(
        single_run_df, detector.transform(features_df).select(single_run_df.columns)
    )

    def start_query(stream, store):
        return feed.score_feed(
            stream, ledger.payments, ledger.invoices, detector, store
        )

    assert_same_rows(
        feed.SCORED_MESSAGES.read(
            run_with_a_stop("payment_feed", start_query, shuffled=False)
        ),
        single_run_df,
    )


def test_zscore_treats_zero_stddev_as_one(spark, tmp_path):
    history = {
        "single": [100],
        "equal": [50, 50],
        "varied": [10, 20, 30],
        "no amount": [None],
        "unknown": [],
    }
    payment_rows = [
        make_payment(f"{vendor_id}{n}", vendor_id, amount=amount)
        for vendor_id in history
        for n, amount in enumerate(history[vendor_id])
    ]
    messages = [
        message(number, make_payment(f"new{number}", vendor_id, amount=130))
        for number, vendor_id in enumerate(history)
    ]
    scored_df = streams.stream_anomaly_scoring(
        spark, write_tables(tmp_path, payments=payment_rows, payment_feed=messages)
    )
    assert [
        zscore
        for _, zscore in collect_sorted_tuples(
            scored_df.select("message_id", "amount_zscore")
        )
    ] == [30, 80, 11, 0, 0]


def test_key_lookup_scans_small_fraction_of_state(spark, tmp_path):
    table = sink.SinkTable("state", "key bigint, value bigint", ("key",))
    store = TableStore(spark, str(tmp_path))
    unsorted_keys = spark.range(1_000_000, numPartitions=2).select(
        (F.col("id") * 7919 % 1_000_003).alias("key")
    )
    batch = sink.MicroBatch(0, rows=None, before=store.latest())
    batch.write(table, unsorted_keys.withColumn("value", -F.col("key")))
    release = store.publish(append=batch.appended)

    matched_df = table.read(release, spark.range(0, 900_000, 7919 * 50).toDF("key"))
    assert collect_sorted_tuples(matched_df) == [
        (key, -key) for key in range(0, 900_000, 7919 * 50)
    ]
    assert count_scanned_rows(matched_df) < 200_000


def test_late_arriving_payment_merges_two_sessions(spark, tmp_path):
    def process_batch(batch_id, *payment_dates):
        write_batch_file(
            tmp_path,
            "payments",
            batch_id,
            create_arrow_table(
                "payments",
                [
                    make_payment(payment_date, "V1", payment_date, 1)
                    for payment_date in payment_dates
                ],
            ),
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                streams.stream_activity_sessions(
                    spark, str(tmp_path), f"{tmp_path}/out"
                )
            )
        ]

    first_date = day("2024-01-01")
    last_date = day("2024-03-01")
    separate_sessions = [
        (first_date, first_date, 1, money(1), None),
        (last_date, last_date, 1, money(1), 60),
    ]
    assert process_batch(0, "2024-01-01", "2024-03-01") == separate_sessions
    assert process_batch(1, "2024-01-02") == [
        (first_date, last_date, 3, money(3), None)
    ]


def test_rejects_store_ahead_of_checkpoint(spark, awkward_dir, tmp_path):
    TableStore(spark, str(tmp_path)).publish(notes={"batch_id": 7})
    with pytest.raises(Exception, match="checkpoint is at batch 0"):
        streams.stream_daily_totals(spark, awkward_dir, str(tmp_path))


def test_compaction_bounds_append_count_in_long_stream():
    num_appends = 0
    for batch_id in range(100_000):
        num_appends += (
            1 - sink.MicroBatch(batch_id, rows=None, before=None).folded_appends
        )
        assert 1 <= num_appends <= 4 * sink.FOLD_EVERY
