"""Reference SQL for the payment feed queries, each written as a full recomputation."""

from remitwatch.queries.flags_sql import PAYMENT_RULE_FLAGS
from remitwatch.queries.warehouse_sql import money_total

_PAYMENT_COLUMNS = (
    "payment_id, invoice_id, vendor_id, payment_date, amount, is_disputed"
)

LATEST_MESSAGES = f"""
SELECT {_PAYMENT_COLUMNS} FROM payment_feed WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, message_id DESC) = 1
"""

MERGE_PAYMENT_FEED = f"""
WITH changed AS (({LATEST_MESSAGES}) EXCEPT SELECT {_PAYMENT_COLUMNS} FROM payments)
SELECT *, CASE WHEN payment_id IN (SELECT payment_id FROM payments) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT {_PAYMENT_COLUMNS}, 'unchanged' FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM changed)
"""

INCREMENTAL_VENDOR_TOTALS = f"""
SELECT vendor_id, count(*) FILTER (side = 1) AS payment_count,
       count(*) FILTER (side = 1 AND is_disputed) AS disputed_count,
       {money_total("CASE WHEN side = 1 THEN amount END")} AS amount_total,
       max(payment_date) FILTER (side = 1) AS last_payment_date,
       sum(side)::BIGINT AS count_change, {money_total("side * amount")} AS amount_change
FROM (SELECT {_PAYMENT_COLUMNS}, 1 AS side FROM ({MERGE_PAYMENT_FEED}) UNION ALL SELECT {_PAYMENT_COLUMNS}, -1 FROM payments)
WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""

FLAG_CHANGES_AFTER_FEED = f"""
WITH merged AS ({MERGE_PAYMENT_FEED})
SELECT payment_id, o.anomaly_type AS old_type, n.anomaly_type AS new_type,
       CASE WHEN old_type IS NULL THEN 'raised' WHEN new_type IS NULL THEN 'cleared' ELSE 'retyped' END AS change
FROM ({PAYMENT_RULE_FLAGS}) o
FULL JOIN ({PAYMENT_RULE_FLAGS.replace(" payments", " merged")}) n USING (payment_id)
WHERE o.anomaly_type IS DISTINCT FROM n.anomaly_type
"""
