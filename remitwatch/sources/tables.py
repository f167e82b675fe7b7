"""Readers for the input tables, each a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitwatch.schemas import RAW_TABLES, TABLE_SCHEMAS, Ledger
from remitwatch.sources.files import exists

MAX_BATCH_BYTES = 16 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema, which avoids a Spark job for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger(*(read_table(spark, data_dir, table.name) for table in RAW_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, oldest first. Any backlog is processed in micro-batches of bounded size."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**rate_limit_options)
    # The file source requires a plain path to be a folder; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
