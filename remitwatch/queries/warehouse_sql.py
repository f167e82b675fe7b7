"""SQL definitions of the warehouse layers and model features."""

from remitwatch import schemas


def rounded_quotient(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero using integer arithmetic."""
    unscaled_value = f"sign({dividend}) * ((2 * {10**scale} * abs({dividend})::HUGEINT + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"try_cast(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def money_total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def deviation(amount: str) -> str:
    return (
        f"CASE WHEN min({amount}) < max({amount}) THEN stddev_samp({amount}) ELSE 0 END"
    )


def payment_measures(as_of: str = "DATE '2024-06-30'") -> str:
    """Return SQL aggregates over enriched payments for the four metrics used in vendor grades and summaries."""
    return f"""
        count(*) AS payment_count,
        coalesce({rounded_quotient("sum(days_late)", "count(days_late)", 8, 2)}, 0.00) AS avg_days_late,
        {rounded_quotient("count(*) FILTER (is_disputed)", "count(*)", 6, 4)} AS dispute_rate,
        coalesce({as_of} - max(payment_date), 999)::INT AS days_since_last_payment"""


STAGE_VENDORS = "SELECT * FROM vendor_master"
STAGE_PURCHASE_ORDERS = "SELECT * FROM purchase_orders"
STAGE_INVOICES = "SELECT * FROM invoices"
STAGE_PAYMENTS = "SELECT * FROM payments"

ENRICH_PAYMENTS = """
SELECT p.payment_id, p.vendor_id, p.invoice_id, p.payment_date, p.amount, p.is_disputed,
       i.due_date, i.invoice_date, i.status AS invoice_status,
       (p.payment_date - i.due_date)::INT AS days_late,
       p.amount::DOUBLE / nullif(i.amount, 0)::DOUBLE AS payment_to_invoice_ratio
FROM payments p LEFT JOIN invoices i ON p.invoice_id = i.invoice_id
"""

VENDOR_PAYMENT_STATS = f"""
WITH paid AS (
    SELECT vendor_id, {payment_measures()},
           coalesce(avg(amount), 0)::DOUBLE AS avg_payment_amount,
           {deviation("amount")} AS stddev_payment_amount,
           max(payment_date) AS last_payment_date
    FROM ({ENRICH_PAYMENTS}) GROUP BY vendor_id
), ordered AS (SELECT vendor_id, count(*) AS n FROM purchase_orders GROUP BY vendor_id)
SELECT paid.vendor_id, payment_count, avg_days_late, dispute_rate, avg_payment_amount, stddev_payment_amount,
       last_payment_date, days_since_last_payment, coalesce(n, 0) AS po_count,
       coalesce(n, 0) / payment_count AS po_to_payment_ratio
FROM paid LEFT JOIN ordered USING (vendor_id)
"""

BUILD_WAREHOUSE = f"""
SELECT v.vendor_id, vendor_name, category, credit_tier,
       coalesce(avg_days_late, 0.00) AS avg_days_late, coalesce(s.payment_count, 0) AS payment_count,
       coalesce(dispute_rate, 0.0000) AS dispute_rate,
       coalesce(days_since_last_payment, 999) AS days_since_last_payment,
       {rounded_quotient("coalesce(po_count, 0)", "coalesce(s.payment_count, 1)", 8, 4)} AS po_to_payment_ratio,
       NULL::DECIMAL(6, 4) AS risk_score, NULL::VARCHAR AS risk_label, NULL::DECIMAL(6, 4) AS anomaly_score,
       NULL::VARCHAR AS shap_values, NULL::TIMESTAMP AS scored_at
FROM vendor_master v LEFT JOIN ({VENDOR_PAYMENT_STATS}) s USING (vendor_id)
"""

ASSIGN_SEQUENTIAL_PAYMENT_IDS = """
SELECT *, printf('PAY-%06d', seq) AS sequential_id
FROM (SELECT payment_id, payment_date, row_number() OVER (ORDER BY payment_date NULLS LAST, payment_id) AS seq
      FROM payments)
"""

VENDOR_AMOUNT_MOMENTS = f"""
SELECT vendor_id, avg(amount)::DOUBLE AS vendor_mean, {deviation("amount")} AS vendor_deviation
FROM payments WHERE vendor_id IS NOT NULL AND amount IS NOT NULL GROUP BY vendor_id
"""

PAYMENT_FEATURES = f"""
WITH measured AS (
    SELECT e.*, (amount::DOUBLE - vendor_mean) / nullif(vendor_deviation, 0) AS z,
           count(*) OVER (PARTITION BY e.vendor_id, payment_date) AS same_day
    FROM ({ENRICH_PAYMENTS}) e LEFT JOIN ({VENDOR_AMOUNT_MOMENTS}) USING (vendor_id)
)
SELECT payment_id, coalesce(amount::DOUBLE, 0) AS amount, coalesce(days_late, 0) AS days_late,
       coalesce(is_disputed::INT, 0) AS is_disputed_int,
       coalesce(payment_to_invoice_ratio, 1) AS payment_to_invoice_ratio,
       CASE WHEN abs(z) >= 1e-9 THEN z ELSE 0 END AS amount_zscore,
       CASE WHEN vendor_id IS NULL OR payment_date IS NULL THEN 0 ELSE same_day END AS daily_payment_count
FROM measured
"""


def _standardize_sql(feature: str) -> str:
    zscore = f"({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()"
    has_variance = f"min({feature}) OVER () < max({feature}) OVER ()"
    return f"CASE WHEN {has_variance} AND abs({zscore}) >= 1e-9 THEN {zscore} ELSE 0 END AS {feature}"


STANDARDIZE_PAYMENT_FEATURES = f"""
SELECT payment_id, {", ".join(map(_standardize_sql, schemas.PAYMENT_FEATURES))} FROM ({PAYMENT_FEATURES})
"""

VENDOR_FEATURES = f"""
SELECT s.vendor_id, avg_days_late, payment_count, dispute_rate, days_since_last_payment, po_to_payment_ratio,
       stddev_payment_amount, CASE credit_tier WHEN 'A' THEN 0 WHEN 'C' THEN 2 ELSE 1 END AS credit_tier_encoded,
       CASE WHEN category IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY category NULLS LAST) - 1 END::INT
           AS category_encoded
FROM ({VENDOR_PAYMENT_STATS}) s LEFT JOIN vendor_master USING (vendor_id)
WHERE s.vendor_id IS NOT NULL
"""

# SQL equivalent of the query that ``query_warehouse_by_name`` runs against the views.
VENDOR_ACTIVITY = """
SELECT vendor_id, vendor_name,
       (SELECT count(*) FROM purchase_orders o WHERE o.vendor_id = v.vendor_id) AS order_count,
       (SELECT count(*) FROM invoices i WHERE i.vendor_id = v.vendor_id) AS invoice_count,
       coalesce(paid, 0)::DECIMAL(22, 2) AS paid_total, max_days_late, last_payment_date
FROM vendor_master v LEFT JOIN (
    SELECT p.vendor_id, sum(p.amount) AS paid, max(payment_date - due_date)::INT AS max_days_late,
           max(payment_date) AS last_payment_date
    FROM payments p LEFT JOIN invoices USING (invoice_id) GROUP BY p.vendor_id
) USING (vendor_id)
"""
