"""CSV files with headers: reading columns by name and exporting tables losslessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.functions.csv_fields import parse_value
from remitwatch.operators.joins import lookup_join
from remitwatch.schemas import RAW_TABLES, Ledger, RawTable
from remitwatch.sources.files import exists
from remitwatch.sources.scratch import materialize
from remitwatch.sources.store import FileFormat, Snapshot, TableStore

# Spark's defaults would escape with backslashes, trim whitespace and end a record at a quoted newline.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Files with quoted newlines are not splittable, so cap each at a size that one task can read.
        "maxRecordsPerFile": 2_000_000,
    },
    read_options={**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"},
)


def read_csv_table(
    spark: SparkSession, path: str, table: RawTable, multi_line: bool = False
) -> DataFrame:
    """Read a table's columns by header name, in any order. Extra columns are dropped and empty values become null.

    A missing file, missing column or malformed value raises an error. To report errors per line instead, load
    the files as a file drop. Files are split across tasks unless ``multi_line`` is set to allow quoted newlines.
    """
    raw_df = spark.read.options(**CSV.read_options).csv(
        path, enforceSchema=False, multiLine=multi_line
    )
    missing_columns = [name for name in table.columns if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")

    def parse_column(name: str, data_type: str) -> Column:
        parse_error = F.raise_error(
            F.concat(F.lit(f"Malformed {name} in {path}: "), raw_df[name])
        )
        return F.when(
            raw_df[name].isNotNull(),
            F.coalesce(parse_value(raw_df[name], data_type), parse_error),
        ).alias(name)

    return raw_df.select(
        *(parse_column(name, data_type) for name, data_type in table.columns.items())
    )


def read_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files in the ``root/drop_id=N`` partitions as numbered lines, with the ``drop_lines`` schema."""
    return _add_line_numbers(spark.read.text(root), F.col("drop_id"))


def read_ledger_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``vendors.csv`` and the other three ledger files in a directory as the numbered lines of one file drop."""
    paths = [
        path
        for table in RAW_TABLES
        if exists(spark, path := f"{directory}/{table.file_name}")
    ]
    if not paths:
        raise FileNotFoundError(
            f"{directory} holds none of {[table.file_name for table in RAW_TABLES]}"
        )
    return _add_line_numbers(spark.read.text(paths), F.lit(0))


def _add_line_numbers(text_df: DataFrame, drop_id: Column) -> DataFrame:
    """Number each file's lines in one parallel scan, offsetting per-task row IDs by cumulative block line counts."""
    file_keys = ["drop_id", "file_name"]
    block_keys = ["drop_id", "file_name", "file_block_start"]
    lines = materialize(
        text_df.select(
            drop_id.cast("bigint").alias("drop_id"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("counted"),
            F.col("value").alias("line"),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*file_keys).orderBy("file_block_start")
    )
    offsets = lines.groupBy(*block_keys).agg(
        (cumulative_count - F.max("counted")).alias("shift")
    )
    return lookup_join(lines, offsets, block_keys).select(
        *file_keys, (F.col("counted") + F.col("shift")).alias("line_no"), "line"
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame as CSV to a new directory, with a header in every file."""
    df.write.options(**CSV.write_options).csv(path)


def export_ledger(ledger: Ledger, root: str) -> Snapshot:
    """Export the four tables as CSV, one directory each, replacing the previous export."""
    export_dfs = {
        table.name: df.select(*table.columns)
        for table, df in zip(RAW_TABLES, ledger, strict=True)
    }
    return TableStore(ledger.payments.sparkSession, root, CSV).publish(
        replace=export_dfs
    )
