"""Share executor storage memory between concurrent model fits."""

from __future__ import annotations

import statistics
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_reservations: list[int] = []
_reservations_changed = threading.Condition()


def storage_bytes(spark: SparkSession) -> int:
    """Return the total storage memory across all executors, in bytes."""
    statuses = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    sizes = [statuses.apply(index)._1() for index in range(statuses.size())]
    # On a cluster, one entry is the driver, which caches nothing. The executors are all the same size.
    return statistics.median_low(sizes) * max(len(sizes) - 1, 1)


@contextmanager
def cache_room(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of storage memory, blocking until available. A request over total capacity runs alone."""
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reservations
            or sum(_reservations) + size <= storage_bytes(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(size)
            _reservations_changed.notify_all()
