"""Parse and validate drops. A drop is a set of CSV files holding one business unit's full export.

Drops arrive as a table of lines. Each file has its own header, so headers are turned into a small lookup table
of column positions and joined to the lines. A single query plan then handles any number of drops of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.csv_fields import field_text, parse_value, split_fields
from remitwatch.operators.joins import lookup_join, union_all, anti_join
from remitwatch.schemas import RAW_TABLES, REQUIRED_COLUMNS, MAX_TEXT_LENGTHS, RawTable
from remitwatch.session import ensure_min_parallelism
from remitwatch.sources.scratch import materialize

FILE_KEY = ["drop_id", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]


class ParsedDrops(NamedTuple):
    """Parsed drops. ``files`` has one row per expected file in each drop; ``lines`` has one row per data line."""

    files: DataFrame
    lines: DataFrame

    def rows_of(self, table: RawTable) -> DataFrame:
        return self.lines.filter(F.col("file_name") == table.file_name).select(
            "drop_id", *table.columns
        )


def _lookup_by_file_name(
    tables: Iterable[RawTable], value_fn: Callable[[RawTable], Column]
) -> Column:
    """Return ``value_fn(table)`` for the table matching the row's ``file_name``, or null if none matches."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == table.file_name, value_fn(table))
            for table in tables
        )
    )


def _any_true(conditions: Iterable[Column]) -> Column:
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def extract_file_headers(
    lines: DataFrame, tables: Sequence[RawTable] = RAW_TABLES
) -> DataFrame:
    """Return ``header_line`` and column ``names`` per drop and expected file. Both are null if the file is missing."""

    def build_header_struct(table: RawTable) -> Column:
        is_candidate = (F.col("file_name") == table.file_name) & (F.col("line") != "")
        header = F.min(F.when(is_candidate, F.struct("line_no", "line")))
        return F.struct(
            F.lit(table.file_name).alias("file_name"), header.alias("header")
        )

    headers_by_drop = lines.groupBy("drop_id").agg(
        F.array(*map(build_header_struct, tables)).alias("files")
    )
    return headers_by_drop.select("drop_id", F.inline("files")).select(
        *FILE_KEY,
        F.col("header.line_no").alias("header_line"),
        F.transform(split_fields(F.col("header.line")), field_text).alias("names"),
    )


def _extract_raw_fields(
    lines: DataFrame,
    headers: DataFrame,
    tables: Sequence[RawTable],
    column_names: Sequence[str],
) -> DataFrame:
    """Split data lines into string columns. ``field_count`` flags lines whose field count differs from the header's."""
    expected_columns = _lookup_by_file_name(
        tables,
        lambda table: nested_literal(
            [name if name in table.columns else None for name in column_names]
        ),
    )
    positions = F.transform(
        expected_columns, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    layouts = headers.select(
        *FILE_KEY,
        "header_line",
        F.size("names").alias("width"),
        positions.alias("places"),
    )

    relevant_lines = lines.filter(
        F.col("file_name").isin([table.file_name for table in tables])
        & (F.col("line") != "")
    )
    # Unquote the whole array at once: doing it per column would generate a method too large for the JVM to compile.
    raw_values = F.transform(
        F.transform("places", lambda position: F.get("fields", position)), field_text
    )
    return (
        lookup_join(relevant_lines, layouts, FILE_KEY, "inner")
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("field_count", F.size("fields") != F.col("width"))
        .withColumn("texts", F.when(~F.col("field_count"), raw_values))
        .withColumns(
            {
                name: F.get("texts", position)
                for position, name in enumerate(column_names)
            }
        )
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, tables: Sequence[RawTable] = RAW_TABLES
) -> DataFrame:
    """Parse each data line into typed columns, with a violation flag for each row-level validation rule.

    Columns with the same name have the same type in every table, so all files fit one wide schema.
    """
    column_types = {
        name: dtype for table in tables for name, dtype in table.columns.items()
    }
    raw_df = _extract_raw_fields(lines, headers, tables, list(column_types))
    parsed_columns = {
        name: parse_value(F.col(name), dtype)
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    typed_df = raw_df.withColumns(
        {
            **parsed_columns,
            **{f"{name}_given": F.isnotnull(name) for name in parsed_columns},
        }
    )

    def is_missing_required(table: RawTable) -> Column:
        return _any_true(
            F.col(name).isNull()
            for name in table.columns
            if name in (table.key, *REQUIRED_COLUMNS)
        )

    return typed_df.select(
        *LINE_KEY,
        _lookup_by_file_name(tables, lambda table: F.col(table.key)).alias("key"),
        *column_types,
        "field_count",
        (
            ~F.col("field_count") & _lookup_by_file_name(tables, is_missing_required)
        ).alias("required"),
        _any_true(
            F.col(f"{name}_given") & F.isnull(name) for name in parsed_columns
        ).alias("malformed"),
        _any_true(
            F.length(name) > MAX_TEXT_LENGTHS[name]
            for name in column_types
            if name in MAX_TEXT_LENGTHS
        ).alias("too_long"),
    )


def parse_drop_table(lines: DataFrame, table: RawTable) -> DataFrame:
    """Parse one table's data lines from all drops, including invalid drops, and add an ``is_corrupt`` flag."""
    table_lines = lines.filter(F.col("file_name") == table.file_name)
    parsed_df = parse_lines(
        table_lines, extract_file_headers(table_lines, [table]), [table]
    )
    is_corrupt = F.col("field_count") | F.col("malformed")
    return parsed_df.select(
        "drop_id", "line_no", *table.columns, is_corrupt.alias("is_corrupt")
    )


def parse_drops(lines: DataFrame) -> ParsedDrops:
    """Parse all drops once and materialize the result, since both validation and loading read it."""
    files = materialize(extract_file_headers(lines))
    return ParsedDrops(
        files, materialize(parse_lines(ensure_min_parallelism(lines), files))
    )


def check_load_constraints(parsed_drops: ParsedDrops) -> DataFrame:
    """Return one row per rule violated by a file or line. A drop is loaded only if it has no violations."""
    lines = parsed_drops.lines
    violations = (
        _find_file_violations(parsed_drops.files),
        _find_line_violations(lines),
        _find_duplicate_keys(lines),
        _find_foreign_key_violations(lines),
    )
    return union_all(violations)


def _find_file_violations(files: DataFrame) -> DataFrame:
    missing_columns = _lookup_by_file_name(
        RAW_TABLES,
        lambda table: F.array_except(nested_literal(list(table.columns)), "names"),
    )
    rule = F.when(F.col("header_line").isNull(), "missing_file").when(
        F.size(missing_columns) > 0, "missing_column"
    )
    return files.select(
        *FILE_KEY,
        F.coalesce("header_line", F.lit(0)).alias("line_no"),
        rule.alias("rule"),
    ).dropna()


def _find_line_violations(lines: DataFrame) -> DataFrame:
    rules = ("field_count", "required", "malformed", "too_long")
    violated_rule = F.explode(F.array(*(F.when(F.col(rule), rule) for rule in rules)))
    return (
        lines.filter(_any_true(map(F.col, rules)))
        .select(*LINE_KEY, violated_rule.alias("rule"))
        .dropna()
    )


def _find_duplicate_keys(lines: DataFrame) -> DataFrame:
    key_columns = [*FILE_KEY, "key"]
    duplicate_keys = (
        lines.groupBy(*key_columns)
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    duplicate_lines = lookup_join(lines, duplicate_keys, key_columns, "inner").filter(
        F.col("line_no") > F.col("first_line")
    )
    return duplicate_lines.select(*LINE_KEY, F.lit("repeated_key").alias("rule"))


def _find_foreign_key_violations(lines: DataFrame) -> DataFrame:
    def build_foreign_keys(table: RawTable) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(parent.file_name).alias("parent"),
                    F.col(parent.key).alias("key"),
                )
                for parent in table.parents
            )
        )

    child_tables = [table for table in RAW_TABLES if table.parents]
    foreign_keys = lines.select(
        *LINE_KEY, F.inline(_lookup_by_file_name(child_tables, build_foreign_keys))
    ).dropna(subset="key")
    parent_files = sorted(
        {parent.file_name for table in child_tables for parent in table.parents}
    )
    parent_keys = lines.select(
        "drop_id", F.col("file_name").alias("parent"), "key"
    ).filter(F.col("parent").isin(parent_files))
    unmatched_df = anti_join(foreign_keys, parent_keys.distinct())
    return unmatched_df.select(
        *LINE_KEY, F.lit("unknown_reference").alias("rule")
    ).distinct()
