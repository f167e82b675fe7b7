"""Display formatting and vendor name tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.functions.numbers import as_column

MIN_NAME_TOKEN_LENGTH = 4


def _round_half_even(value: Column | str, scale: int) -> Column:
    """Round half to even, using a decimal type to avoid negative zero."""
    return F.bround(as_column(value).cast("decimal(32,10)"), scale)


def format_fixed(value: Column | str, scale: int) -> Column:
    """Format a number with ``scale`` decimal places, e.g. ``1234.5``."""
    return _round_half_even(value, scale).cast("string")


def format_signed(value: Column | str, scale: int = 3) -> Column:
    """Format a number with an explicit sign, e.g. ``+1.250`` or ``-0.031``."""
    return F.concat(
        F.when(_round_half_even(value, scale) >= 0, "+").otherwise(""),
        format_fixed(value, scale),
    )


def format_percent(fraction: Column | str, scale: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. ``4.2%`` for 0.042."""
    return F.concat(format_fixed(as_column(fraction) * 100, scale), F.lit("%"))


def format_money(amount: Column | str) -> Column:
    """Format an amount in whole units with thousands separators, e.g. ``-1,250,000``."""
    return F.format_number(_round_half_even(amount, 0), 0)


def prefix_label(label: str, value: Column | str) -> Column:
    """Prefix a value with a label. A null value returns null so that ``concat_ws`` skips it."""
    return F.concat(F.lit(label), as_column(value).cast("string"))


def format_list(entries: Column | str, separator: str = ", ") -> Column:
    """Join an array into a string, or return ``none`` if it is null or empty."""
    return F.when(F.size(entries) > 0, F.array_join(entries, separator)).otherwise(
        "none"
    )


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each run of line breaks with a space, covering all seven Unicode line terminators."""
    return F.regexp_replace(text, r"[\x0A-\x0D\x85\u2028\u2029]+", " ")


def format_counts(counts: Column) -> Column:
    """Format an array of ``name`` and ``total`` structs as strings like ``round_number=3``, omitting zero counts."""
    nonzero_counts = F.filter(counts, lambda entry: entry["total"] > 0)
    return F.transform(
        nonzero_counts,
        lambda entry: F.concat_ws("=", entry["name"], entry["total"].cast("string")),
    )


def name_tokens(name: Column | str) -> Column:
    """Tokenize a vendor name for mention matching: lowercase it, split on hyphens and drop short tokens."""
    tokens = F.split(F.lower(F.coalesce(name, F.lit(""))), "-")
    return F.filter(tokens, lambda token: F.length(token) >= MIN_NAME_TOKEN_LENGTH)
