"""SQL equivalents of the accounts-payable reports."""

from remitwatch.queries.warehouse_sql import (
    ENRICH_PAYMENTS,
    money_total,
    rounded_quotient,
)

PAYABLE_INVOICE_BALANCES = f"""
SELECT *, (amount - paid_total)::DECIMAL(22, 2) AS balance,
       CASE WHEN amount > paid_total AND due_date < DATE '2024-06-30' THEN DATE '2024-06-30' - due_date ELSE 0 END::INT
           AS days_overdue
FROM (SELECT i.invoice_id, i.vendor_id, status, i.amount, coalesce(i.due_date, invoice_date + 30) AS due_date,
             count(payment_id) AS payment_count, {money_total("p.amount")} AS paid_total
      FROM invoices i LEFT JOIN payments p USING (invoice_id) WHERE status IN ('paid', 'overdue') GROUP BY ALL)
"""

ORDER_RECONCILIATION = f"""
WITH billed AS (
    SELECT o.po_id, o.vendor_id, total_amount, count(invoice_id) AS invoice_count,
           {money_total("amount")} AS invoiced_total, count(*) FILTER (i.vendor_id <> o.vendor_id) AS other_billers
    FROM purchase_orders o LEFT JOIN invoices i USING (po_id) GROUP BY ALL
), paid AS (
    SELECT o.po_id, count(payment_id) AS payment_count, {money_total("p.amount")} AS paid_total,
           count(*) FILTER (p.vendor_id <> o.vendor_id) AS other_payees
    FROM purchase_orders o LEFT JOIN invoices i USING (po_id) LEFT JOIN payments p USING (invoice_id) GROUP BY ALL
)
SELECT po_id, vendor_id, total_amount, invoice_count, invoiced_total, payment_count, paid_total,
       coalesce(invoiced_total > total_amount, false) AS over_invoiced, paid_total > invoiced_total AS over_paid,
       other_billers + other_payees > 0 AS vendor_mismatch
FROM billed JOIN paid USING (po_id)
"""

CATEGORY_DISPUTE_RANKING = f"""
SELECT *, {rounded_quotient("disputed_count", "payment_count", 6, 4)} AS dispute_rate,
       row_number() OVER (ORDER BY disputed_count DESC, category NULLS LAST)::INT AS position
FROM (SELECT category, count(DISTINCT p.vendor_id) AS vendor_count, count(*) AS payment_count,
             count(*) FILTER (is_disputed) AS disputed_count,
             {money_total("CASE WHEN is_disputed THEN amount END")} AS disputed_total
      FROM payments p LEFT JOIN vendor_master USING (vendor_id) GROUP BY category)
"""

APPROX_LATENESS_QUANTILES = f"""
SELECT category, date_trunc('month', payment_date)::DATE AS month, count(*) AS payment_count,
       quantile_disc(days_late, 0.5) AS p50, quantile_disc(days_late, 0.9) AS p90, quantile_disc(days_late, 0.99) AS p99
FROM ({ENRICH_PAYMENTS}) LEFT JOIN vendor_master USING (vendor_id) WHERE days_late IS NOT NULL GROUP BY ALL
"""

# Exact distinct counts that ``approx_active_vendors`` estimates.
EXACT_ACTIVE_VENDORS = """
SELECT day::DATE AS day, count(vendor_id) AS payment_count, count(DISTINCT vendor_id) AS active_vendors
FROM generate_series(DATE '2022-01-01', DATE '2024-06-30', INTERVAL 1 DAY) t(day)
LEFT JOIN payments ON payment_date BETWEEN day::DATE - 90 AND day::DATE GROUP BY ALL
"""

LINKED_VENDOR_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT vendor_id, 'name' AS kind, lower(trim(vendor_name, ' ')) AS trait FROM vendor_master
    UNION ALL SELECT vendor_id, 'address', lower(trim(contact_email, ' ')) FROM vendor_master
), links AS (
    SELECT a.vendor_id AS here, b.vendor_id AS there FROM traits a JOIN traits b USING (kind, trait) WHERE trait <> ''
), reached AS (
    SELECT vendor_id, vendor_id AS other FROM vendor_master
    UNION SELECT vendor_id, there FROM reached JOIN links ON other = here
), members AS (SELECT vendor_id, min(other) AS group_id FROM reached GROUP BY vendor_id)
SELECT * FROM members
JOIN (SELECT group_id, count(DISTINCT m.vendor_id) AS group_size, count(payment_id) AS group_payment_count,
             {money_total("amount")} AS group_amount_total
      FROM members m LEFT JOIN payments USING (vendor_id) GROUP BY group_id) USING (group_id)
"""
