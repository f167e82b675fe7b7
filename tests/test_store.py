"""Tests for atomic multi-table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from remitwatch.sources import files
from remitwatch.sources.scratch import (
    iterate_until,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from remitwatch.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_publish_replaces_appends_and_preserves_other_tables(spark, store):
    first_release = store.publish(
        replace=dict.fromkeys(["replaced", "grown", "kept"], spark.range(2)),
        notes={"a": 1},
    )
    store.publish(
        replace={"replaced": spark.range(5, 6)},
        append={"grown": spark.range(2, 3)},
        notes={"b": 2},
    )

    latest_release = store.latest()
    assert [
        ids(latest_release.read(name)) for name in ("replaced", "grown", "kept")
    ] == [[5], [0, 1, 2], [0, 1]]
    assert latest_release.notes == {"a": 1, "b": 2}
    assert ids(first_release.read("replaced")) == [
        0,
        1,
    ], "a reader of the earlier release is not disturbed"


def test_publish_is_atomic_on_write_failure(spark, store):
    store.publish(replace={"sound": spark.range(1), "broken": spark.range(1)})
    failing_df = spark.range(3).filter(
        F.assert_true(F.col("id") < 2, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        store.publish(replace={"sound": spark.range(9), "broken": failing_df})
    assert ids(store.read("sound")) == ids(store.read("broken")) == [0]


def test_latest_returns_most_recent_release(store):
    for number in range(1, 20):
        store.publish(notes={"number": number})
        assert (store.latest().number, store.latest().notes) == (
            number,
            {"number": number},
        )


def test_raises_on_missing_table_or_schema_mismatch(spark, store):
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")
    store.publish(append={"log": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        store.publish(append={"log": spark.range(1).toDF("other")})


def test_atomic_json_create_does_not_overwrite(spark, tmp_path):
    files.create_json_atomically(spark, f"{tmp_path}/note.json", {"text": "é"})
    with pytest.raises(FileExistsError):
        files.create_json_atomically(spark, f"{tmp_path}/note.json", {})
    assert files.read_json(spark, f"{tmp_path}/note.json") == {"text": "é"}


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope():
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (scoped_path, unscoped_path)
    )


def test_iterate_until_retains_only_latest_checkpoint(spark):
    def has_converged(df):
        checkpoint_dirs.append(Path(df.inputFiles()[0].removeprefix("file://")).parent)
        return df.count() < 3

    checkpoint_dirs = []
    result_df = iterate_until(
        spark.range(8),
        lambda df: df.select(F.floor(df.id / 2).alias("id")).distinct(),
        has_converged,
    )
    assert ids(result_df) == [0, 1]
    assert [path.exists() for path in checkpoint_dirs] == [False, False, True]


def test_discard_removes_only_tables_written_by_same_instance(spark, store):
    TableStore(spark, store.root).publish(replace={"earlier": spark.range(1)})
    (table_dir,) = store.publish(
        replace={"own": spark.range(2), "kept": spark.range(3)}
    ).folders("own")
    release = store.discard(["earlier", "own"])
    assert "own" not in release and not Path(table_dir).exists()
    assert (ids(release.read("earlier")), ids(release.read("kept"))) == ([0], [0, 1, 2])


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
