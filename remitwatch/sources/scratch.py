"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so losing an executor
only requires rerunning its active tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from remitwatch.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without it."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="remitwatch-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when the active ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    if (scope := _active_scope.get()) is not None:
        scope.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a ``with`` block or decorated job when it exits."""
    created_folders: list[TemporaryFolder] = []
    token = _active_scope.set(created_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the ``reader`` session if one is given.

    Besides truncating the lineage, this enables downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = reader or df.sparkSession
    return _store(df, create_scratch_folder(spark, "intermediate"), spark)


def _store(df: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return reader.read.schema(df.schema).parquet(f"{folder}/rows")


class RollingCheckpoint:
    """Checkpoints successive DataFrames in a loop or pipeline, deleting each once the next is written.

    The last checkpoint is retained until the ``scratch_scope`` in which this object was created exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = create_scratch_folder(spark, "relay")
        self._current: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = TemporaryFolder(self._spark, self._parent, "step")
        checkpointed_df = _store(df, folder.location, self._spark)
        if self._current:
            self._current.remove()
        self._current = folder
        return checkpointed_df


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` repeatedly until the ``until`` predicate holds, retaining only the latest iteration's checkpoint."""
    checkpoint = RollingCheckpoint(df.sparkSession)
    df = checkpoint.store(df)
    while not until(df):
        df = checkpoint.store(step(df))
    return df
