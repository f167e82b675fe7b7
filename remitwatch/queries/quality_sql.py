"""SQL definitions of the data quality checks."""

from collections.abc import Iterable

from remitwatch.queries.warehouse_sql import (
    BUILD_WAREHOUSE,
    ENRICH_PAYMENTS,
    VENDOR_PAYMENT_STATS,
)


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


_PRIMARY_KEYS = {
    "vendor_master": "vendor_id",
    "purchase_orders": "po_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
}
_CHILD_TABLES = ("purchase_orders", "invoices", "payments")
_REQUIRED_COLUMNS = [
    ("vendor_master", "category"),
    *((table, "vendor_id") for table in _CHILD_TABLES),
]
_FOREIGN_KEYS = [
    *((table, "vendor_master") for table in _CHILD_TABLES),
    ("invoices", "purchase_orders"),
    ("payments", "invoices"),
]
_CHECKED_KEYS = [
    *_PRIMARY_KEYS.items(),
    ("enriched", "payment_id"),
    ("stats", "vendor_id"),
    ("summary", "vendor_id"),
]


def _failure_count_sql(relation: str, column: str, check_type: str, clause: str) -> str:
    return f"""SELECT '{relation}' AS relation, '{column}' AS column_name, '{check_type}' AS check_type, count(*) AS failures
        FROM (SELECT {column} FROM {relation} {clause})"""


_ORPHAN_VENDOR_CLAUSE = (
    "ANTI JOIN vendor_master USING (vendor_id) WHERE vendor_id IS NOT NULL"
)
_FAILURE_COUNT_QUERIES = [
    *(
        _failure_count_sql(r, c, "unique", f"GROUP BY {c} HAVING count({c}) > 1")
        for r, c in _CHECKED_KEYS
    ),
    *(
        _failure_count_sql(r, c, "not_null", f"WHERE {c} IS NULL")
        for r, c in [*_CHECKED_KEYS, *_REQUIRED_COLUMNS]
    ),
    *(
        _failure_count_sql(table, "vendor_id", "relationship", _ORPHAN_VENDOR_CLAUSE)
        for table in _CHILD_TABLES
    ),
    _failure_count_sql(
        "vendor_master",
        "credit_tier",
        "accepted_values",
        "WHERE credit_tier NOT IN ('A', 'B', 'C') GROUP BY 1",
    ),
    _failure_count_sql(
        "enriched", "days_late", "range", "WHERE days_late < -5 OR days_late > 365"
    ),
]

QUALITY_GATE = f"""
WITH enriched AS ({ENRICH_PAYMENTS}), stats AS ({VENDOR_PAYMENT_STATS}), summary AS ({BUILD_WAREHOUSE})
SELECT *, bool_and(status <> 'error') OVER () AS gate_open
FROM (SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN check_type = 'range' THEN 'warn' ELSE 'error' END AS status
      FROM ({union_all(_FAILURE_COUNT_QUERIES)}))
"""

_LATEST_LOADS = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, max(loaded_at) AS newest_loaded_at FROM {table}"
    for table in _PRIMARY_KEYS
)

TABLE_ROW_COUNTS = f"SELECT table_name, row_count FROM ({_LATEST_LOADS})"

SOURCE_FRESHNESS = f"""
SELECT *, date_sub('second', newest_loaded_at, TIMESTAMP '2024-06-30 06:00:00') AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM ({_LATEST_LOADS})
"""

DUPLICATE_PAYMENT_KEYS = """
SELECT payment_id, count(*) AS row_count, count(DISTINCT message_id) AS message_count,
       count(DISTINCT struct_pack(invoice_id, vendor_id, payment_date, amount, is_disputed)) AS state_count
FROM payment_feed GROUP BY payment_id HAVING count(payment_id) > 1
"""

MISSING_REQUIRED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id, '{column}' AS column_name, loaded_at
        FROM {table} WHERE {column} IS NULL"""
    for table, column in _REQUIRED_COLUMNS
)

ORPHAN_REFERENCES = union_all(
    f"""SELECT '{child}' AS table_name, {_PRIMARY_KEYS[child]} AS row_id, '{_PRIMARY_KEYS[parent]}' AS column_name,
               {_PRIMARY_KEYS[parent]} AS missing_id
        FROM {child} ANTI JOIN {parent} USING ({_PRIMARY_KEYS[parent]}) WHERE missing_id IS NOT NULL"""
    for child, parent in _FOREIGN_KEYS
)

UNACCEPTED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count
        FROM {table} WHERE {column} NOT IN {allowed} GROUP BY {column}"""
    for table, column, allowed in [
        ("vendor_master", "credit_tier", "('A', 'B', 'C')"),
        ("purchase_orders", "status", "('open', 'closed', 'cancelled')"),
        ("invoices", "status", "('pending', 'paid', 'overdue')"),
    ]
)

LATENESS_WARNINGS = f"""
SELECT payment_id, vendor_id, invoice_id, days_late FROM ({ENRICH_PAYMENTS}) WHERE days_late < -5 OR days_late > 365
"""

_QUARANTINE_REASON_QUERIES = [
    "SELECT 'vendor_master' AS table_name, vendor_id AS row_id, reason FROM judged",
    *(
        f"""SELECT '{table}', {_PRIMARY_KEYS[table]},
                   CASE WHEN t.vendor_id IS NULL THEN 'missing_vendor' WHEN j.vendor_id IS NULL THEN 'unknown_vendor'
                        WHEN reason IS NOT NULL THEN 'vendor_set_aside' END
            FROM {table} t LEFT JOIN judged j ON t.vendor_id = j.vendor_id"""
        for table in _CHILD_TABLES
    ),
]

QUARANTINED_ROWS = f"""
WITH judged AS (
    SELECT vendor_id, CASE WHEN category IS NULL THEN 'missing_category'
                           WHEN credit_tier NOT IN ('A', 'B', 'C') THEN 'unaccepted_credit_tier' END AS reason
    FROM vendor_master
)
SELECT * FROM ({union_all(_QUARANTINE_REASON_QUERIES)}) WHERE reason IS NOT NULL
"""
