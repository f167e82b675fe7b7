"""Test that model fits run concurrently up to the executor memory limit, regardless of the caller."""

import threading
from functools import partial

import pytest
from pyspark.ml.classification import RandomForestClassifier

from remitwatch.models import cache_room
from remitwatch.models.risk_forest import RiskForest
from remitwatch.schemas import VENDOR_FEATURES
from remitwatch.session import run_concurrently, create_local_df


def test_storage_memory_is_a_fraction_of_the_heap(spark):
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < cache_room.storage_bytes(spark) < heap_bytes


@pytest.mark.parametrize(
    ("room", "patience", "outcome"), [(1 << 30, 60, "together"), (1, 2, "alone")]
)
def test_fits_run_concurrently_only_with_enough_memory_and_release_it_on_failure(
    spark, tmp_path, monkeypatch, room, patience, outcome
):
    barrier = threading.Barrier(2)

    def wait_at_barrier(*_):
        try:
            barrier.wait(patience)
        except threading.BrokenBarrierError:
            raise InterruptedError("alone") from None
        raise InterruptedError("together")

    def fit(name: str) -> str:
        with pytest.raises(InterruptedError) as exc_info:
            RiskForest.fit(training_df, f"{tmp_path}/{name}")
        return str(exc_info.value)

    monkeypatch.setattr(cache_room, "storage_bytes", lambda _: room)
    monkeypatch.setattr(RandomForestClassifier, "_fit_java", wait_at_barrier)
    schema = ", ".join(
        [
            "vendor_id string",
            "risk_label string",
            *(f"{name} int" for name in VENDOR_FEATURES),
        ]
    )
    training_df = create_local_df(
        spark, [("V1", "low", *range(len(VENDOR_FEATURES)))], schema
    )
    assert run_concurrently(spark, [partial(fit, "first"), partial(fit, "second")]) == [
        outcome,
        outcome,
    ]
