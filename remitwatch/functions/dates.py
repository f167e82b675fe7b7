"""Date arithmetic that is independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.policy import PAYMENT_TERMS_DAYS


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would shift the value by the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def days_late(paid_on: Column | str, due_on: Column | str) -> Column:
    """Return the signed number of days from the due date to the payment date, or null if either is null."""
    return F.datediff(paid_on, due_on)


def days_since(start_date: Column | str, as_of: Column | date) -> Column:
    """Return the number of days from ``start_date`` to ``as_of``, negative if ``start_date`` is later."""
    return F.datediff(F.lit(as_of), start_date)


def due_date(
    invoice_date: Column | str, terms_days: int = PAYMENT_TERMS_DAYS
) -> Column:
    return F.date_add(invoice_date, terms_days)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
