"""Exactly-once streaming sink for stored tables.

All tables that a micro-batch changes are committed atomically with the batch id, so a batch that Spark
replays after a restart is detected and skipped. Upserts are merge-on-read: they append rows for the changed
keys instead of rewriting the table, so write volume is proportional to batch size. Files are sorted by key
so that a batch can skip pages that cannot contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from remitwatch.operators.joins import pruned_semi_join
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import Snapshot, TableStore

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Tiered compaction factor: this many appends at one level are compacted into one at the next level.
FOLD_EVERY = 16

Trigger = Mapping[str, Any]


@dataclass(frozen=True)
class SinkTable:
    """A table maintained by a stream. If ``key`` is set, a batch's rows replace all earlier rows with the same key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    def read(self, snapshot: Snapshot, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys``. The result is empty before the first batch."""
        if self.name not in snapshot:
            return create_local_df(snapshot.store.spark, [], self.schema)
        df = (
            snapshot.read(self.name)
            if keys is None
            else pruned_semi_join(snapshot.read(self.name), keys)
        )
        return (self.newest(df) if len(snapshot.folders(self.name)) > 1 else df).drop(
            "_batch"
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        if not self.key:
            return versions
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


@dataclass
class MicroBatch:
    """A micro-batch's input rows, the table snapshot preceding it, and its pending writes."""

    batch_id: int
    rows: DataFrame
    before: Snapshot
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def folded_appends(self) -> int:
        """Number of earlier appends to compact into this batch's write. Zero except every ``FOLD_EVERY`` batches."""
        num_appends, count = 0, self.batch_id + 1
        while count % FOLD_EVERY == 0:
            num_appends = num_appends + FOLD_EVERY - 1
            count = count // FOLD_EVERY
        return num_appends

    def write(self, table: SinkTable, rows: DataFrame) -> None:
        """Append to an unkeyed table or upsert into a keyed one. Every batch must call this once per such table."""
        rows = self._stamped(table, rows)
        if self.folded_appends:
            rows = table.newest(
                self.before.read_last_writes(
                    table.name, self.folded_appends
                ).unionByName(rows)
            )
        self.appended[table.name] = rows.sortWithinPartitions(
            *table.key or rows.columns[:1]
        )

    def replace(self, table: SinkTable, rows: DataFrame) -> None:
        self.replaced[table.name] = self._stamped(table, rows)

    def _stamped(self, table: SinkTable, rows: DataFrame) -> DataFrame:
        columns = (
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(table.schema)
        )
        return rows.select(
            *columns, F.lit(self.batch_id).cast("bigint").alias("_batch")
        )


def start_stream(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[MicroBatch], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``store`` if there is one."""

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materialize the batch to move the work out of the streaming session, where AQE may be disabled.
            batch = MicroBatch(batch_id, materialize(rows, store.spark), store.latest())
            last_committed_id = batch.before.notes.get("batch_id", -1)
            if batch_id == last_committed_id + 1:
                apply_batch(batch)
                store.publish(
                    batch.replaced,
                    batch.appended,
                    {"batch_id": batch_id},
                    batch.folded_appends,
                )
            elif batch_id != last_committed_id:
                raise RuntimeError(
                    f"The checkpoint is at batch {batch_id}, but {store.root} is at batch {last_committed_id}"
                )

    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()
