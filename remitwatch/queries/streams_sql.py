"""SQL definitions of the streaming output tables after all available input has been processed."""

from remitwatch.queries.feed_sql import LATEST_MESSAGES
from remitwatch.queries.grades_sql import VENDOR_RULE_GRADES
from remitwatch.queries.warehouse_sql import VENDOR_AMOUNT_MOMENTS, money_total

_DISTINCT_MESSAGES = "SELECT DISTINCT * FROM payment_feed WHERE payment_id IS NOT NULL"
_DATED_PAYMENTS = (
    "SELECT * FROM payments WHERE vendor_id IS NOT NULL AND payment_date IS NOT NULL"
)

STREAM_FEED_INGEST = f"""
SELECT message_id, payment_id, m.vendor_id, payment_date, m.amount, changed_at,
       (payment_date - due_date)::INT AS days_late, sent_at > changed_at + INTERVAL 24 HOUR AS sent_late
FROM ({_DISTINCT_MESSAGES}) m LEFT JOIN invoices USING (invoice_id)
"""

STREAM_DAILY_TOTALS = f"""
SELECT payment_date, count(*) AS payment_count, count(*) FILTER (is_disputed) AS disputed_count,
       {money_total("amount")} AS amount_total
FROM ({LATEST_MESSAGES}) GROUP BY payment_date
"""

STREAM_VELOCITY_ALERTS = f"""
SELECT vendor_id, payment_date, count(*) AS payment_count, {money_total("amount")} AS amount_total,
       list(payment_id ORDER BY loaded_at, payment_id)[8] AS trigger_payment_id,
       list(loaded_at ORDER BY loaded_at)[8] AS alerted_at
FROM ({_DATED_PAYMENTS}) GROUP BY vendor_id, payment_date HAVING count(*) >= 8
"""

STREAM_VENDOR_GRADES = f"""
SELECT vendor_id, payment_count, avg_days_late, dispute_rate, days_since_last_payment, risk_points, risk_label
FROM ({VENDOR_RULE_GRADES})
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH gaps AS (
    SELECT *, payment_date - lag(payment_date) OVER (PARTITION BY vendor_id ORDER BY payment_date) AS gap
    FROM ({_DATED_PAYMENTS})
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 60) OVER (PARTITION BY vendor_id ORDER BY payment_date) AS spell FROM gaps
)
SELECT vendor_id, min(payment_date) AS first_date, max(payment_date) AS last_date, count(*) AS payment_count,
       {money_total("amount")} AS amount_total, (max(gap) FILTER (gap >= 60))::INT AS silent_days
FROM numbered GROUP BY vendor_id, spell
"""

# The features that ``stream_anomaly_scoring`` uses to score each message.
MESSAGE_FEATURES = f"""
WITH messages AS ({_DISTINCT_MESSAGES}), seen AS (
    SELECT vendor_id, payment_date, payment_id, NULL AS message_id FROM payments
    UNION ALL SELECT vendor_id, payment_date, payment_id, message_id FROM messages
)
SELECT message_id, payment_id, coalesce(m.amount::DOUBLE, 0) AS amount,
       coalesce(payment_date - due_date, 0)::INT AS days_late, coalesce(is_disputed::INT, 0) AS is_disputed_int,
       coalesce(m.amount::DOUBLE / nullif(i.amount, 0)::DOUBLE, 1) AS payment_to_invoice_ratio,
       coalesce((m.amount::DOUBLE - vendor_mean) / coalesce(nullif(vendor_deviation, 0), 1), 0) AS amount_zscore,
       (SELECT count(DISTINCT payment_id) FROM seen s
        WHERE s.vendor_id = m.vendor_id AND s.payment_date = m.payment_date
          AND coalesce(s.message_id <= m.message_id, true)) AS daily_payment_count
FROM messages m LEFT JOIN invoices i USING (invoice_id)
LEFT JOIN ({VENDOR_AMOUNT_MOMENTS}) v ON v.vendor_id = m.vendor_id
"""
