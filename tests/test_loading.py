"""Tests for repeated loads of file drops, CSV I/O and JDBC I/O. All file content is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from remitwatch.plans import loading
from remitwatch.plans.names import QUALITY_REPORT, QUARANTINE, SUMMARY
from remitwatch.schemas import MONEY, PAYMENTS, VENDORS
from remitwatch.sources import csv_files, jdbc
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_ledger
from tests.ledgers import (
    RUN_TIME,
    VALID_FILES,
    day,
    drop,
    create_df,
    money,
    make_payment,
    make_vendor,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    settings,
    collect_sorted_tuples,
)


def test_reloaded_drop_overwrites_only_its_own_rows_and_only_if_valid(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def publish_drops(*drops):
        return loading.publish_gated_summaries(
            create_df(spark, "drop_lines", sum(drops, [])), store, RUN_TIME
        )

    publish_drops(drop(1), drop(2), drop(3), drop(4), drop(5))
    release = publish_drops(
        drop(1, payments=VALID_FILES["payments"][:2]),
        drop(2, {"payments": [",oops,Y3,,V1,,"]}),
        drop(
            3, {"vendors": ["V3,Stray Tier,Freight,D,,,"], "payments": [",1,Y3,,V1,,"]}
        ),
        drop(4),
    )

    outcomes = dict(collect_sorted_tuples(loading.get_drop_outcomes(release)))
    assert outcomes == {1: "published", 2: "rejected", 3: "blocked", 4: "published"}
    raw_counts_df = (
        loading.read_raw_ledger(release)
        .payments.groupBy("drop_id", "loaded_at")
        .count()
    )
    assert collect_sorted_tuples(raw_counts_df) == [
        (2, RUN_TIME, 2),
        (3, RUN_TIME, 3),
        (4, RUN_TIME, 2),
        (5, RUN_TIME, 2),
    ]
    summary_df = (
        release.read(SUMMARY)
        .groupBy("drop_id")
        .agg(F.count("*"), F.sum("payment_count"))
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 2, 0),
        (2, 2, 2),
        (3, 2, 2),
        (4, 2, 2),
        (5, 2, 2),
    ]
    assert collect_sorted_tuples(
        release.read(QUALITY_REPORT).groupBy("drop_id").count()
    ) == [(1, 23), (3, 23), (4, 23)]
    assert collect_sorted_tuples(release.read(QUARANTINE)) == [
        (2, "payments.csv", 6, "malformed", ",oops,Y3,,V1,,")
    ]


def test_failed_load_leaves_all_tables_unchanged(spark, tmp_path):
    class FailingStore(TableStore):
        def _write(self, df, folder):
            if folder.startswith("invoices"):
                raise OSError("disk full")
            return super()._write(df, folder)

    store = TableStore(spark, str(tmp_path))
    loading.load_drops(create_df(spark, "drop_lines", drop(1)), store, RUN_TIME)
    larger_drop_df = create_df(
        spark,
        "drop_lines",
        drop(1, {"vendors": ["V3,New,Freight,A,,,"], "payments": [",1,Y3,,V3,,"]}),
    )
    with pytest.raises(OSError, match="disk full"):
        loading.load_drops(larger_drop_df, FailingStore(spark, str(tmp_path)), RUN_TIME)
    assert [df.count() for df in loading.read_raw_ledger(store.latest())] == [
        2,
        1,
        1,
        2,
    ]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines = drop(7, {"payments": [f",1,P{i},,V1,," for i in range(500)]}) + drop(8)
    for row in lines:
        path = tmp_path / f"drop_id={row['drop_id']}" / row["file_name"]
        path.parent.mkdir(exist_ok=True)
        with path.open("a", newline="") as file:
            file.write(row["line"] + "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            csv_files.read_drop_files(spark, str(tmp_path)),
            create_df(spark, "drop_lines", lines),
        )


def test_large_file_is_read_once_in_parallel(spark, tmp_path):
    extra_lines = [f",1,P{i},,V1,," for i in range(2000)]
    for name, lines in {
        **VALID_FILES,
        "payments": VALID_FILES["payments"] + extra_lines,
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            csv_files.read_csv_table(
                spark, f"{tmp_path}/payments.csv", PAYMENTS
            ).rdd.getNumPartitions()
            > 5
        )
        assert (
            len(csv_files.read_ledger_files(spark, str(tmp_path)).inputFiles()) > 5
        ), "each task stores its lines"
    ledger = loading.load_ledger_files(spark, str(tmp_path), RUN_TIME)
    (tmp_path / "payments.csv").write_text("")
    assert [df.count() for df in ledger] == [2, 1, 1, 2002]


def test_csv_columns_are_read_by_name(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("\n".join(VALID_FILES["payments"]))
    assert collect_sorted_tuples(
        csv_files.read_csv_table(spark, f"{tmp_path}/payments.csv", PAYMENTS)
    ) == [
        ("Y1", "I1", "V1", day("2024-02-05"), money(10), None),
        ("Y2", None, "V1", day("2024-02-06"), money(20.25), True),
    ]


def test_csv_reader_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "vendors.csv").write_bytes(
        "\r\n".join([*VALID_FILES["vendors"], ""]).encode()
    )
    vendors_df = csv_files.read_csv_table(spark, f"{tmp_path}/vendors.csv", VENDORS)
    assert collect_sorted_tuples(vendors_df.select("vendor_id", "contact_email")) == [
        ("V1", None),
        ("V2", "desk@cedar.example"),
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (None, "PATH_NOT_FOUND"),
        (["payment_id,amount", "Y1,1"], "lacks the columns"),
        ([*VALID_FILES["payments"], ",1e3,Y3,,V1,,"], "Malformed amount"),
    ],
    ids=["missing file", "missing column", "malformed value"],
)
def test_missing_or_invalid_csv_file_raises(spark, tmp_path, lines, complaint):
    if lines:
        (tmp_path / "payments.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        csv_files.read_csv_table(spark, f"{tmp_path}/payments.csv", PAYMENTS).collect()


def test_export_round_trips_special_characters_and_overwrites_previous_export(
    spark, small_dir, tmp_path
):
    rng = random.Random(1)
    special_tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        "null",
        "\\N",
    ]
    texts = sorted(
        {"".join(rng.choices(special_tokens, k=rng.randint(1, 4))) for _ in range(1500)}
    )
    ledger = read_ledger(
        spark,
        write_tables(
            tmp_path / "in", vendor_master=[make_vendor(*[text] * 5) for text in texts]
        ),
    )

    csv_files.export_ledger(read_ledger(spark, small_dir), f"{tmp_path}/out")
    repartitioned_ledger = ledger._replace(
        vendor_master=ledger.vendor_master.repartition(3)
    )
    export = csv_files.export_ledger(repartitioned_ledger, f"{tmp_path}/out")

    assert_same_rows(export.read(VENDORS.name), ledger.vendor_master.drop("loaded_at"))
    assert export.read(PAYMENTS.name).isEmpty()
    headers = [
        path.read_text().split("\n")[0]
        for path in Path(*export.folders(VENDORS.name)).glob("*.csv")
    ]
    assert headers == [",".join(VENDORS.columns)] * 3


def test_csv_table_round_trips_regardless_of_column_order(spark, small_dir, tmp_path):
    payments_df = read_ledger(spark, small_dir).payments.drop("loaded_at")
    csv_files.write_csv_table(
        payments_df.select(payments_df.columns[::-1]).repartition(2), f"{tmp_path}/out"
    )
    assert_same_rows(
        csv_files.read_csv_table(spark, f"{tmp_path}/out", PAYMENTS), payments_df
    )


def test_jdbc_write_overwrites_table_atomically(spark):
    def create_payments_df(*rows):
        return create_df(spark, "payments", rows).drop("loaded_at")

    database = jdbc.get_default_database(spark)
    expected_df = create_payments_df(
        make_payment("Y1", "Ébène 😀", "2022-01-01", "-9999999999.99"),
        make_payment("Y1 ", "Ébène 😀", "2022-01-01", "-9999999999.99"),
        make_payment("Y2", "", "2024-01-01", 0.01, "I1", True),
        make_payment("Y3", None, None, None, None, None),
        make_payment("Y" * 40_000, "longer than any text of the first load"),
    )
    jdbc.write_jdbc(create_payments_df(make_payment("old", "V1")), database, "replaced")
    jdbc.write_jdbc(expected_df, database, "replaced")
    failing_df = create_payments_df(make_payment("Y4", "V1")).withColumn(
        "amount", F.raise_error("made to fail").cast(MONEY)
    )
    with pytest.raises(Exception, match="made to fail"):
        jdbc.write_jdbc(
            create_payments_df(make_payment("Y5", "V1")).union(failing_df),
            database,
            "replaced",
        )

    actual_df = jdbc.read_jdbc(spark, database, "replaced", "payment_date")
    assert actual_df.rdd.getNumPartitions() == database.max_connections
    assert collect_by_key(actual_df, "payment_id") == collect_by_key(
        expected_df, "payment_id"
    )


@pytest.mark.parametrize(
    ("addition", "is_swapped"),
    [
        (None, True),
        ('CREATE INDEX by_id ON loaded ("id")', False),
        ("CREATE VIEW v AS SELECT * FROM loaded", False),
    ],
    ids=["bare", "indexed", "under a view"],
)
def test_jdbc_write_swaps_table_by_rename_unless_it_has_dependent_objects(
    spark, addition, is_swapped
):
    def get_table_ids():
        catalog_query = (
            "SELECT tableid FROM sys.systables WHERE tablename LIKE 'LOADED%'"
        )
        return database.reader(spark).load(query=catalog_query).collect()

    database = jdbc.get_default_database(spark)
    jdbc.write_jdbc(spark.range(3), database, "loaded")
    if addition:
        with database.transaction(spark) as statement:
            statement.executeUpdate(addition)
    original_ids = get_table_ids()
    jdbc.write_jdbc(spark.range(5, 7), database, "loaded")
    assert collect_sorted_tuples(jdbc.read_jdbc(spark, database, "loaded", "id")) == [
        (5,),
        (6,),
    ]
    assert len(get_table_ids()) == 1 and (get_table_ids() != original_ids) == is_swapped


def test_jdbc_write_deduplicates_rows_staged_by_task_retries(spark):
    class RetryingDatabase(jdbc.Database):
        def writer(self, df):
            return super().writer(df.union(df.limit(2)))

    database = RetryingDatabase(jdbc.get_default_database(spark).url)
    payments_df = create_df(
        spark,
        "payments",
        [make_payment(payment_id, None) for payment_id in ("Y1", "Y1 ", "y1")],
    ).drop("loaded_at")
    jdbc.write_jdbc(payments_df, database, "retried")
    assert_same_rows(
        jdbc.read_jdbc(spark, database, "retried", "payment_date"), payments_df
    )
