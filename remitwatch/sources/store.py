"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so a job writes each table to a new folder and then commits a versioned
manifest that lists the current folders. Readers use the latest manifest: they see all of a job's
tables or none, and a failed job leaves the previous snapshot intact. Files are never overwritten,
and a job can delete only data it wrote itself. A store supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitwatch.session import run_concurrently
from remitwatch.sources import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its write and read options."""

    source: str
    write_options: Mapping[str, Any] = field(default_factory=dict)
    read_options: Mapping[str, Any] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
PARTITION_COLUMN = "part"


class PartitionedWrite(NamedTuple):
    """Rows to write partitioned by ``part``, a short string value such as a month.

    Overwrites the partitions listed in ``replaced`` and leaves the others unchanged; ``None`` overwrites them all.
    """

    rows: DataFrame
    part: Column
    replaced: Collection[str] | None = None


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{PARTITION_COLUMN}=")[2]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a store's tables, with writer-supplied metadata in ``notes``."""

    store: TableStore
    number: int
    tables: dict[str, dict]
    notes: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for non-Spark readers and retention policies."""
        return [
            f"{self.store.root}/{folder}"
            for folder in self.tables.get(name, {}).get("folders", [])
        ]

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self.folders(name))

    def read_last_writes(self, name: str, count: int = 1) -> DataFrame:
        """Read only the rows from a table's last ``count`` appends."""
        return self._scan(name, self.folders(name)[-count:])

    def read_parts(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read only the given partitions of a table written with ``PartitionedWrite``."""
        return self._scan(
            name,
            [
                folder
                for folder in self.folders(name)
                if _parse_partition_value(folder) in partitions
            ],
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"No table {name!r} has been published in {self.store.root}"
            )
        file_format = self.store.file_format
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.store.spark.read.load(
            folders, file_format.source, schema, **file_format.read_options
        )


@dataclass(frozen=True)
class TableStore:
    """A folder of named tables that are committed together atomically."""

    spark: SparkSession
    root: str
    file_format: FileFormat = PARQUET
    _written: dict[str, list[files.UniqueFolder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Read multiple tables from the same snapshot for a consistent view."""
        version = self._latest_number()
        manifest = (
            files.read_json(self.spark, self._release_file(version))
            if version
            else {"tables": {}, "notes": {}}
        )
        return Snapshot(self, version, **manifest)

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    def publish(
        self,
        replace: Mapping[str, DataFrame | PartitionedWrite] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        num_superseded: int = 0,
    ) -> Snapshot:
        """Overwrite some tables, append to others and update the ``notes`` metadata in one atomic commit.

        To compact a table, set ``num_superseded`` to the number of most recent appends that the appended rows replace.
        """
        previous, append = self.latest(), append or {}
        tables, write_tasks = dict(previous.tables), {}
        for name, data in {**(replace or {}), **append}.items():
            df = data.rows if isinstance(data, PartitionedWrite) else data
            existing_folders, retained_folders = (
                tables.get(name, {}).get("folders", []),
                [],
            )
            if name in append and name in previous:
                _require_same_schema(
                    name, StructType.fromJson(tables[name]["schema"]), df.schema
                )
                retained_folders = existing_folders[: -num_superseded or None]
            elif isinstance(data, PartitionedWrite) and data.replaced is not None:
                retained_folders = [
                    folder
                    for folder in existing_folders
                    if _parse_partition_value(folder) not in data.replaced
                ]
            tables[name] = {
                "folders": retained_folders,
                "schema": df.schema.jsonValue(),
            }
            write_tasks[name] = partial(
                self._write, data, self._new_folder(name, previous.number + 1)
            )
        for name, folders in zip(
            write_tasks,
            run_concurrently(self.spark, list(write_tasks.values())),
            strict=True,
        ):
            tables[name]["folders"] += folders
        return self._release(previous, tables, notes or {})

    def discard(self, names: Collection[str]) -> Snapshot:
        """Drop tables and delete the files this instance wrote for them. Tables it did not write are left in place."""
        previous = self.latest()
        owned_names = self._written.keys() & set(names)
        remaining_tables = {
            name: table
            for name, table in previous.tables.items()
            if name not in owned_names
        }
        snapshot = self._release(previous, remaining_tables, {})
        for name in owned_names:
            for folder in self._written.pop(name):
                folder.remove()
        return snapshot

    def _new_folder(self, name: str, version: int) -> str:
        folder = files.UniqueFolder(self.spark, f"{self.root}/{name}", f"{version:08d}")
        self._written.setdefault(name, []).append(folder)
        return folder.location.removeprefix(f"{self.root}/")

    def _write(self, data: DataFrame | PartitionedWrite, folder: str) -> list[str]:
        """Write ``data`` and return the folders containing its files, relative to the store root."""
        location = f"{self.root}/{folder}"
        source = self.file_format.source
        options = self.file_format.write_options
        if not isinstance(data, PartitionedWrite):
            data.write.save(location, source, **options)
            return [folder]
        partitioned_df = data.rows.withColumn(PARTITION_COLUMN, data.part).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.save(
            location, source, partitionBy=PARTITION_COLUMN, **options
        )
        return [
            f"{folder}/{partition}"
            for partition in files.list_subfolders(self.spark, location)
        ]

    def _release(
        self, previous: Snapshot, tables: dict[str, dict], notes: Mapping[str, Any]
    ) -> Snapshot:
        manifest = {"tables": tables, "notes": {**previous.notes, **notes}}
        files.create_json_atomically(
            self.spark, self._release_file(previous.number + 1), manifest
        )
        return Snapshot(self, previous.number + 1, **manifest)

    def _release_file(self, version: int) -> str:
        return f"{self.root}/_releases/{version:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._release_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _require_same_schema(
    name: str, existing_schema: StructType, new_schema: StructType
) -> None:
    if existing_schema.simpleString() != new_schema.simpleString():
        raise ValueError(
            f"Cannot append {new_schema.simpleString()} to {name}, which is {existing_schema.simpleString()}"
        )
