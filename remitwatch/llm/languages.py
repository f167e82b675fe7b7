"""Limit on the number of languages, which keeps per-language models small enough to broadcast to all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

MAX_LANGUAGES = 256


def collect_languages(per_language_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per language, raising ``ValueError`` if it exceeds ``MAX_LANGUAGES`` rows."""
    rows = per_language_df.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The language column has more than {MAX_LANGUAGES} different values"
        )
    return rows
