"""Fixed schemas of the input tables, and the feature lists of the two models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
SCORE = "decimal(6,4)"


@dataclass(frozen=True)
class RawTable:
    """Definition of one of the four business tables. The first column is the primary key."""

    name: str
    file_name: str
    columns: dict[str, str]
    money_column: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def delivered_schema(self) -> str:
        """The DDL schema of the columns provided by the source system."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table, including the load timestamp."""
        return f"{self.delivered_schema}, loaded_at timestamp_ntz"

    @property
    def parents(self) -> list[RawTable]:
        """The tables this table references. Each foreign key has the same name as its parent's primary key."""
        return [
            table
            for table in RAW_TABLES
            if table is not self and table.key in self.columns
        ]


VENDORS = RawTable(
    "vendor_master",
    "vendors.csv",
    {
        "vendor_id": "string",
        "vendor_name": "string",
        "category": "string",
        "credit_tier": "string",
        "registration_date": "date",
        "is_active": "boolean",
        "contact_email": "string",
    },
)
PURCHASE_ORDERS = RawTable(
    "purchase_orders",
    "purchase_orders.csv",
    {
        "po_id": "string",
        "vendor_id": "string",
        "po_date": "date",
        "total_amount": MONEY,
        "status": "string",
        "department": "string",
    },
    money_column="total_amount",
)
INVOICES = RawTable(
    "invoices",
    "invoices.csv",
    {
        "invoice_id": "string",
        "po_id": "string",
        "vendor_id": "string",
        "invoice_date": "date",
        "amount": MONEY,
        "due_date": "date",
        "status": "string",
    },
    money_column="amount",
)
PAYMENTS = RawTable(
    "payments",
    "payments.csv",
    {
        "payment_id": "string",
        "invoice_id": "string",
        "vendor_id": "string",
        "payment_date": "date",
        "amount": MONEY,
        "is_disputed": "boolean",
    },
    money_column="amount",
)
RAW_TABLES = (VENDORS, PURCHASE_ORDERS, INVOICES, PAYMENTS)

# Maximum length, in characters, of each string column in the source files.
MAX_TEXT_LENGTHS = {
    "vendor_id": 50,
    "po_id": 50,
    "invoice_id": 50,
    "payment_id": 50,
    "status": 50,
    "vendor_name": 200,
    "contact_email": 200,
    "category": 100,
    "department": 100,
    "credit_tier": 10,
}
# Columns that must be non-null, in addition to each table's primary key.
REQUIRED_COLUMNS = ("vendor_name",)

TABLE_SCHEMAS = {
    **{table.name: table.schema for table in RAW_TABLES},
    "payment_feed": f"message_id bigint, {PAYMENTS.delivered_schema}, changed_at timestamp_ntz, sent_at timestamp_ntz",
    "drop_lines": "drop_id bigint, file_name string, line_no bigint, line string",
    "chat_turns": "chat_id bigint, turn bigint, role string, content string",
    "digest_log": (
        "id bigint, narrative string, run_date date, model_version string, provider string, created_at timestamp_ntz"
    ),
}

FLAG_SCHEMA = (
    f"payment_id string, vendor_id string, payment_date date, amount {MONEY}, "
    f"anomaly_score {SCORE}, anomaly_type string, flagged_at timestamp_ntz"
)

# Model inputs. Saved models reference features by position, so the order must not change.
PAYMENT_FEATURES = (
    "amount",
    "days_late",
    "is_disputed_int",
    "payment_to_invoice_ratio",
    "amount_zscore",
    "daily_payment_count",
)
VENDOR_FEATURES = (
    "avg_days_late",
    "payment_count",
    "dispute_rate",
    "days_since_last_payment",
    "po_to_payment_ratio",
    "stddev_payment_amount",
    "credit_tier_encoded",
    "category_encoded",
)


class Ledger(NamedTuple):
    """The four business tables, named and ordered as in ``RAW_TABLES``."""

    vendor_master: DataFrame
    purchase_orders: DataFrame
    invoices: DataFrame
    payments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()
