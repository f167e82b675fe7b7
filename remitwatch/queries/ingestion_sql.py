"""SQL equivalents of the parsing, validation, load and export queries."""

from remitwatch.queries.warehouse_sql import (
    money_total,
    payment_measures,
    rounded_quotient,
)
from remitwatch.schemas import RAW_TABLES, MAX_TEXT_LENGTHS, RawTable


def _column_rules_sql(table: RawTable, column: str) -> str:
    parent_file = next(
        (f"'{parent.file_name}'" for parent in table.parents if parent.key == column),
        "NULL",
    )
    max_length = MAX_TEXT_LENGTHS.get(column, "NULL")
    return f"('{table.file_name}', '{column}', '{table.columns[column]}', {column == table.key}, {max_length}, {parent_file})"


_COLUMN_RULES = ", ".join(
    _column_rules_sql(table, column) for table in RAW_TABLES for column in table.columns
)

# Unpivot the file drops into ``cells`` (one row per data line and schema column) and collect their rule violations.
_VALIDATED_DROPS_CTES = f"""
rules AS (SELECT * FROM (VALUES {_COLUMN_RULES}) t(file_name, name, kind, is_key, max_length, parent)),
expected AS (
    SELECT drop_id, unnest({[table.file_name for table in RAW_TABLES]}) AS file_name
    FROM (SELECT DISTINCT drop_id FROM drop_lines)
), split AS (
    SELECT drop_id, file_name, line_no, min(line_no) OVER (PARTITION BY drop_id, file_name) AS header_line,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM drop_lines SEMI JOIN rules USING (file_name) WHERE line <> ''
), headers AS (SELECT drop_id, file_name, line_no, fields AS names FROM split WHERE line_no = header_line),
data_lines AS (
    SELECT s.*, names, len(fields) = len(names) AS fits
    FROM split s JOIN headers USING (drop_id, file_name) WHERE s.line_no > header_line
), cells AS (
    SELECT drop_id, d.file_name, line_no, fits, name, is_key, max_length, parent, kind LIKE 'decimal%' AS is_money,
           CASE WHEN fits THEN fields[list_position(names, name)] END AS text,
           CASE WHEN CASE kind
                WHEN 'string' THEN true
                WHEN 'boolean' THEN lower(text) IN ('true', 'false')
                WHEN 'date' THEN try_cast(text AS DATE)::VARCHAR = text AND length(text) = 10
                ELSE regexp_full_match(text, '-?[0-9]{{1,10}}([.][0-9][0-9]?)?') END THEN text END AS sound
    FROM data_lines d JOIN rules USING (file_name)
), violations AS (
    SELECT drop_id, file_name, 0::BIGINT AS line_no, 'missing_file' AS rule
    FROM expected ANTI JOIN headers USING (drop_id, file_name)
    UNION SELECT drop_id, file_name, line_no, 'missing_column'
          FROM headers JOIN rules USING (file_name) WHERE list_position(names, name) IS NULL
    UNION SELECT drop_id, file_name, line_no, 'field_count' FROM data_lines WHERE NOT fits
    UNION SELECT drop_id, file_name, line_no, 'required'
          FROM cells WHERE fits AND text IS NULL AND (is_key OR name = 'vendor_name')
    UNION SELECT drop_id, file_name, line_no, 'malformed' FROM cells WHERE text IS NOT NULL AND sound IS NULL
    UNION SELECT drop_id, file_name, line_no, 'too_long' FROM cells WHERE length(text) > max_length
    UNION (SELECT drop_id, file_name, line_no, 'repeated_key' FROM cells WHERE is_key AND text IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY drop_id, file_name, text ORDER BY line_no) > 1)
    UNION SELECT drop_id, file_name, line_no, 'unknown_reference'
          FROM cells c WHERE parent IS NOT NULL AND text IS NOT NULL AND NOT EXISTS (
              FROM cells k WHERE k.is_key AND k.drop_id = c.drop_id AND k.file_name = c.parent AND k.text = c.text)
)"""


def _delivered_table_cte(table: RawTable) -> str:
    select_list = ", ".join(
        f"max(sound) FILTER (name = '{column}')::{data_type} AS {column}"
        for column, data_type in table.columns.items()
    )
    return f"""delivered_{table.name} AS (
        SELECT drop_id, line_no, {select_list}, bool_or(NOT fits OR text IS DISTINCT FROM sound) AS is_corrupt
        FROM cells WHERE file_name = '{table.file_name}' GROUP BY drop_id, line_no)"""


_DROPS_WITH_CLAUSE = (
    f"WITH {_VALIDATED_DROPS_CTES}, {', '.join(map(_delivered_table_cte, RAW_TABLES))}"
)

READ_PAYMENT_FILES = f"{_DROPS_WITH_CLAUSE} SELECT * FROM delivered_payments"

LOAD_VIOLATIONS = f"{_DROPS_WITH_CLAUSE} SELECT * FROM violations"

LOAD_RAW_DROPS = f"""
{_DROPS_WITH_CLAUSE}
SELECT drop_id, file_name, CASE WHEN is_valid THEN 'loaded' ELSE 'rejected' END AS status,
       count(DISTINCT line_no) AS rows_read, count(DISTINCT line_no) FILTER (is_valid) AS rows_loaded,
       {money_total("CASE WHEN is_valid AND is_money THEN sound END::DECIMAL(12, 2)")} AS amount_loaded
FROM (SELECT *, drop_id NOT IN (SELECT drop_id FROM violations) AS is_valid FROM expected)
LEFT JOIN cells USING (drop_id, file_name) GROUP BY ALL
"""

FILES_TO_GATED_SUMMARY = f"""
{_DROPS_WITH_CLAUSE}, blocked AS (
    SELECT drop_id FROM cells
    WHERE name IN ('category', 'vendor_id') AND text IS NULL OR name = 'credit_tier' AND text NOT IN ('A', 'B', 'C')
), outcomes AS (
    SELECT DISTINCT drop_id, CASE WHEN drop_id IN (SELECT drop_id FROM violations) THEN 'rejected'
                                  WHEN drop_id IN (FROM blocked) THEN 'blocked' ELSE 'published' END AS status
    FROM expected
), paid AS (
    SELECT drop_id, vendor_id, {payment_measures()}
    FROM (SELECT p.*, payment_date - due_date AS days_late
          FROM delivered_payments p LEFT JOIN delivered_invoices USING (drop_id, invoice_id))
    GROUP BY drop_id, vendor_id
), ordered AS (SELECT drop_id, vendor_id, count(*) AS n FROM delivered_purchase_orders GROUP BY ALL),
summary AS (
    SELECT drop_id, vendor_id, 'published' AS status, vendor_name, coalesce(paid.payment_count, 0) AS payment_count,
           coalesce(avg_days_late, 0.00) AS avg_days_late, coalesce(dispute_rate, 0.0000) AS dispute_rate,
           coalesce(days_since_last_payment, 999) AS days_since_last_payment,
           CASE WHEN paid.payment_count IS NULL THEN 0.0000
                ELSE {rounded_quotient("coalesce(n, 0)", "paid.payment_count", 8, 4)} END AS po_to_payment_ratio
    FROM delivered_vendor_master LEFT JOIN paid USING (drop_id, vendor_id) LEFT JOIN ordered USING (drop_id, vendor_id)
)
SELECT drop_id, vendor_id, status, vendor_name, payment_count, avg_days_late, dispute_rate, days_since_last_payment,
       po_to_payment_ratio
FROM outcomes LEFT JOIN summary USING (drop_id, status)
"""

EXPORT_TABLES_CSV = f"""
SELECT vendor_id, nullif(vendor_name, '') AS vendor_name, nullif(category, '') AS category,
       nullif(credit_tier, '') AS credit_tier, registration_date, is_active, nullif(contact_email, '') AS contact_email,
       (SELECT {money_total("total_amount")} FROM purchase_orders WHERE vendor_id = v.vendor_id) AS order_total,
       (SELECT {money_total("amount")} FROM invoices WHERE vendor_id = v.vendor_id) AS invoice_total,
       (SELECT {money_total("amount")} FROM payments WHERE vendor_id = v.vendor_id) AS payment_total
FROM vendor_master v
"""

LOAD_PAYMENTS_DATABASE = f"""
SELECT date_trunc('month', payment_date)::DATE AS month, count(*) AS payment_count,
       count(DISTINCT vendor_id) AS vendor_count, count(*) FILTER (is_disputed) AS disputed_count,
       count(*) - count(amount) AS null_amounts, {money_total("amount")} AS amount_total
FROM payments GROUP BY ALL
"""
