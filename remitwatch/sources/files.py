"""Helpers for small metadata files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def generate_unique_name(prefix: str) -> str:
    """Return a file or folder name with a UUID suffix, so separate attempts never collide."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way in every session."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, location)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )


def read_json(spark: SparkSession, location: str) -> Any:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, location: str, content: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. Raise ``FileExistsError`` rather than overwrite."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, generate_unique_name(f"{location}.draft")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


class UniqueFolder:
    """A new, uniquely named folder under ``parent``. These are the only folders that are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{generate_unique_name(prefix)}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)
