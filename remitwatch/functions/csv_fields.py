"""CSV field splitting and strict type parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.schemas import MONEY

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Valid format for each data type. A plain cast would also accept ' 1e3', '2024-1-5' or 'yes'.
_VALUE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    MONEY: r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z",
    "boolean": r"(?i)\A(true|false)\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike ``from_csv``, this needs no fixed field count."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as the given data type, returning null if it is malformed."""
    return (
        text
        if data_type == "string"
        else F.when(text.rlike(_VALUE_PATTERNS[data_type]), text.try_cast(data_type))
    )
