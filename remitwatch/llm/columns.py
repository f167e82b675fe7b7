"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words; null gives an empty array. Java splits on one character faster than it matches ``WORD_PATTERN``."""
    return F.array_remove(
        F.split(
            F.regexp_replace(F.coalesce(text, F.lit("")), "[\t\n\v\f\r]", " "), " "
        ),
        "",
    )


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def byte_count(text: Column) -> Column:
    """Return the UTF-8 length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a higher-order function, it would run per element."""
    return F.transform(F.array(value), body)[0]


def count_below(
    value: Column, sorted_values: Sequence, element_type: str = "long"
) -> Column:
    """Count the elements of an ascending list that are less than ``value``, using binary search."""
    elements = nested_literal(list(sorted_values), f"array<{element_type}>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(elements, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def pack_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so their names cannot collide with the helper columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items()),
    )


def unpack_rows(packed_df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``pack_rows``, keeping ``added_columns``, which replace any original columns of the same name."""
    original_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *added_columns
    )


def evaluate_struct_once(packed_df: DataFrame, struct_expr: Column) -> DataFrame:
    """Return the packed rows with the fields of an expensive struct expression as their only helper columns.

    The fields are produced by a generator, which stops the optimizer from inlining the expression into each later use.
    """
    return packed_df.select("row", struct_expr.alias("result")).select(
        "row", F.inline(F.array("result"))
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns."""
    packed_df = evaluate_struct_once(pack_rows(df, result=struct_expr), F.col("result"))
    return unpack_rows(packed_df, *packed_df.columns[1:])


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive condition, evaluating it once per row and only on rows that pass cheaper filters."""
    return unpack_rows(
        evaluate_struct_once(pack_rows(df, keep=condition), F.struct("keep")).filter(
            "keep"
        )
    )
