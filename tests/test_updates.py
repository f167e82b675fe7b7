"""Idempotency tests for updates to stored tables."""

import pytest

from remitwatch.plans import feed as jobs
from remitwatch.plans.names import QUARANTINE
from remitwatch.queries import feed, feed_sql, flags_sql, grades
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_table
from tests.ledgers import day, create_df, message, make_payment
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def messages(spark, awkward_dir):
    return read_table(spark, awkward_dir, "payment_feed")


@pytest.fixture(scope="module")
def merged(spark, awkward_dir, messages, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("merged")))
    return jobs.merge_payment_feed(
        read_table(spark, awkward_dir, "payments"), messages, store
    )


def test_messages_with_null_payment_id_are_deduplicated_and_quarantined(
    awkward_dir, merged
):
    expected = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM payment_feed WHERE payment_id IS NULL"
    )
    assert expected.num_rows
    assert_same_rows(merged.read(QUARANTINE), expected)


def test_merge_payment_feed_is_idempotent(messages, merged):
    rerun_snapshot = jobs.merge_payment_feed(
        merged.read("payments"), messages, merged.store
    )
    assert rerun_snapshot.read(jobs.MERGE_ACTIONS).isEmpty()
    assert_same_rows(rerun_snapshot.read("payments"), merged.read("payments"))


def test_incremental_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    def merge_updates(*updates):
        feed_df = create_df(
            spark,
            "payment_feed",
            [message(seq, payment) for seq, payment in enumerate(updates)],
        )
        return jobs.merge_payment_feed(
            payments_df, feed_df, TableStore(spark, str(tmp_path))
        )

    payment_dates = {
        "Y1": "2024-01-05",
        "Y2": "2024-02-05",
        "Y3": "2024-03-05",
        "Y4": None,
    }
    payments_df = create_df(
        spark,
        "payments",
        [make_payment(key, "V1", date) for key, date in payment_dates.items()],
    )
    before = merge_updates()
    after = merge_updates(
        make_payment("Y2", "V1", "2024-03-09"), make_payment("Y5", "V1", "2024-05-01")
    )

    unchanged_partitions = set(before.folders("payments")) & set(
        after.folders("payments")
    )
    assert {path.rpartition("=")[2] for path in unchanged_partitions} == {
        "2024-01-01",
        "undated",
    }
    expected_dates = {**payment_dates, "Y2": "2024-03-09", "Y5": "2024-05-01"}
    stored_df = after.read("payments").select("payment_id", "payment_date")
    assert collect_sorted_tuples(stored_df) == [
        (key, day(date)) for key, date in expected_dates.items()
    ]


def test_update_vendor_totals_is_idempotent(
    spark, awkward_dir, messages, merged, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    feed.incremental_vendor_totals(spark, awkward_dir, store.root)
    totals_df = store.read(jobs.VENDOR_TOTALS)
    assert not totals_df.filter("payment_count = 0").isEmpty()
    for payments_df in (
        read_table(spark, awkward_dir, "payments"),
        merged.read("payments"),
    ):
        assert_same_rows(
            jobs.update_vendor_totals(payments_df, messages, store).read(
                jobs.VENDOR_TOTALS
            ),
            totals_df,
        )


def test_stored_flags_match_full_recompute_after_merge(spark, awkward_dir, tmp_path):
    changes_df = feed.flag_changes_after_feed(spark, awkward_dir, str(tmp_path))
    assert {row.change for row in changes_df.collect()} == {
        "raised",
        "cleared",
        "retyped",
    }
    recompute_sql = f"WITH payments AS ({feed_sql.MERGE_PAYMENT_FEED}) {flags_sql.PAYMENT_RULE_FLAGS}"
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read(jobs.RULE_FLAGS),
        run_sql(awkward_dir, recompute_sql),
    )


def test_update_summary_grades_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        grades.update_summary_grades(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert first_df.inputFiles() != second_df.inputFiles()
    assert_same_rows(first_df, second_df)
