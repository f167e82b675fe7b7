"""Typed staging views of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.policy import PAYABLE_STATUSES
from remitwatch.schemas import RAW_TABLES, Ledger, RawTable


def stage_table(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Select and cast a raw table's columns. Nothing is trimmed, filtered or deduplicated."""
    column_types = {**table.columns, "loaded_at": "timestamp_ntz"}
    return raw_df.select(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def stage_ledger(raw_ledger: Ledger) -> Ledger:
    return Ledger(
        *(
            stage_table(df, table)
            for df, table in zip(raw_ledger, RAW_TABLES, strict=True)
        )
    )


def filter_payable_invoices(invoices_df: DataFrame) -> DataFrame:
    """Return the invoices for which a payment is expected."""
    return invoices_df.filter(F.col("status").isin(*PAYABLE_STATUSES))


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls and NaNs with ``defaults``, preserving column types and ignoring columns not in ``df``."""
    return df.fillna(
        {name: value for name, value in defaults.items() if name in df.columns}
    )
