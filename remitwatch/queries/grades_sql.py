"""SQL equivalents of the rule-based grading queries and reports."""

from remitwatch.queries.warehouse_sql import (
    ENRICH_PAYMENTS,
    money_total,
    payment_measures,
    rounded_quotient,
)


def _grades_sql(payments_sql: str) -> str:
    """Return SQL that computes one grade per vendor and ``as_of`` date from a query of enriched payments."""
    return f"""
    SELECT m.*,
           CASE WHEN avg_days_late > 30 THEN 2 WHEN avg_days_late > 15 THEN 1 ELSE 0 END AS lateness_points,
           CASE WHEN dispute_rate > 0.08 THEN 2 WHEN dispute_rate > 0.04 THEN 1 ELSE 0 END AS dispute_points,
           CASE WHEN days_since_last_payment > 90 THEN 1 ELSE 0 END AS recency_points,
           CASE WHEN credit_tier = 'C' THEN 1 ELSE 0 END AS tier_points,
           lateness_points + dispute_points + recency_points + tier_points AS risk_points,
           CASE WHEN risk_points >= 4 THEN 'high' WHEN risk_points >= 2 THEN 'medium' ELSE 'low' END AS risk_label
    FROM (SELECT vendor_id, as_of, {payment_measures("as_of")}
          FROM ({payments_sql}) WHERE vendor_id IS NOT NULL GROUP BY vendor_id, as_of) m
    LEFT JOIN vendor_master USING (vendor_id)"""


VENDOR_RULE_GRADES = f"""
SELECT * EXCLUDE (as_of) FROM ({_grades_sql(f"SELECT *, DATE '2024-06-30' AS as_of FROM ({ENRICH_PAYMENTS})")})
"""

YEAR_END_GRADES = _grades_sql(
    f"SELECT *, DATE '2023-12-31' AS as_of FROM ({ENRICH_PAYMENTS}) WHERE payment_date <= as_of"
)

GRADED_VENDORS = f"""
SELECT v.vendor_id, vendor_name, category, g.* EXCLUDE (vendor_id)
FROM vendor_master v LEFT JOIN ({VENDOR_RULE_GRADES}) g ON v.vendor_id = g.vendor_id
"""

HIGH_RISK_VENDORS = f"""
SELECT vendor_id, vendor_name, category, payment_count, avg_days_late, dispute_rate, days_since_last_payment,
       risk_points
FROM ({GRADED_VENDORS}) WHERE risk_label = 'high'
"""

VENDOR_RULE_DRIVERS = f"""
WITH signals AS (
    SELECT vendor_id, unnest([1, 2, 3, 4]) AS place, unnest(['lateness', 'dispute', 'recency', 'tier']) AS signal,
           unnest([lateness_points, dispute_points, recency_points, tier_points]) AS points
    FROM ({VENDOR_RULE_GRADES})
), totals AS (SELECT signal, count(*) AS n, sum(points) AS total FROM signals GROUP BY signal),
attributed AS (
    SELECT *, {rounded_quotient("points * n - total", "n", 7, 6)} AS attribution FROM signals JOIN totals USING (signal)
)
SELECT vendor_id, signal, points, attribution,
       CASE WHEN attribution > 0 THEN 'increases' ELSE 'decreases' END AS direction,
       row_number() OVER (PARTITION BY vendor_id ORDER BY abs(attribution) DESC, place)::INT AS driver_rank
FROM attributed
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT vendor_id, risk_label, count(*) OVER (PARTITION BY risk_label) AS class_size,
       count(*) OVER () / count(DISTINCT risk_label) OVER () / class_size AS weight
FROM ({VENDOR_RULE_GRADES})
"""

GRADE_DISTRIBUTION = f"""
SELECT l.risk_label, position, count(vendor_id) AS vendor_count,
       count(vendor_id) / nullif((SELECT count(*) FROM vendor_master), 0) AS vendor_share,
       avg(risk_points) AS mean_points
FROM (VALUES ('high', 1), ('medium', 2), ('low', 3), ('ungraded', 4), ('all', 5)) l(risk_label, position)
LEFT JOIN ({GRADED_VENDORS}) g ON l.risk_label IN ('all', coalesce(g.risk_label, 'ungraded'))
GROUP BY l.risk_label, position
"""

RANK_VENDORS = f"""
SELECT vendor_id, vendor_name, category, risk_points, risk_label, coalesce(avg_days_late, 0.00) AS avg_days_late,
       coalesce(dispute_rate, 0.0000) AS dispute_rate, coalesce(payment_count, 0) AS payment_count,
       row_number() OVER (ORDER BY risk_points DESC NULLS LAST, avg_days_late DESC, vendor_id) AS risk_rank,
       row_number() OVER (PARTITION BY risk_label ORDER BY risk_points DESC, avg_days_late DESC, vendor_id)
           AS label_rank
FROM ({GRADED_VENDORS})
"""

VENDOR_SHORTLISTS = f"""
SELECT risk_label,
       CASE WHEN risk_label = 'low'
            THEN row_number() OVER (PARTITION BY risk_label ORDER BY risk_points, avg_days_late, vendor_id)
            ELSE row_number() OVER (PARTITION BY risk_label ORDER BY risk_points DESC, avg_days_late DESC, vendor_id)
       END::INT AS position,
       vendor_id, vendor_name, category, risk_points, avg_days_late, dispute_rate, payment_count
FROM ({GRADED_VENDORS}) WHERE risk_label IS NOT NULL QUALIFY position <= 5
"""

DEPARTMENT_RISK_EXPOSURE = f"""
SELECT *, open_total::DOUBLE / nullif(sum(open_total) OVER (PARTITION BY department), 0)::DOUBLE AS department_share
FROM (SELECT department, coalesce(g.risk_label, 'ungraded') AS risk_label, count(*) AS order_count,
             count(DISTINCT o.vendor_id) AS vendor_count, {money_total("total_amount")} AS open_total
      FROM purchase_orders o LEFT JOIN ({VENDOR_RULE_GRADES}) g USING (vendor_id)
      WHERE status = 'open' GROUP BY 1, 2)
"""

_PAYMENTS_BY_MONTH_END = f"""
SELECT * FROM ({ENRICH_PAYMENTS})
JOIN (SELECT last_day(m) AS as_of FROM generate_series(DATE '2022-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m))
ON payment_date <= as_of
"""

MONTHLY_VENDOR_GRADES = f"""
SELECT vendor_id, as_of, payment_count, avg_days_late, dispute_rate, days_since_last_payment, risk_points, risk_label,
       lag(risk_label) OVER (PARTITION BY vendor_id ORDER BY as_of) AS previous_label
FROM ({_grades_sql(_PAYMENTS_BY_MONTH_END)})
"""

GRADE_MIGRATION = f"""
WITH moves AS (
    SELECT n.vendor_id, coalesce(o.risk_label, 'new') AS from_label, n.risk_label AS to_label
    FROM ({VENDOR_RULE_GRADES}) n LEFT JOIN ({YEAR_END_GRADES}) o USING (vendor_id)
), cells AS (
    SELECT from_label, unnest(['high', 'medium', 'low']) AS to_label
    FROM (SELECT unnest(['high', 'medium', 'low', 'new']) AS from_label)
)
SELECT from_label, to_label, count(vendor_id) AS vendor_count,
       coalesce(count(vendor_id) / nullif(sum(count(vendor_id)) OVER (PARTITION BY from_label), 0), 0) AS from_share
FROM cells LEFT JOIN moves USING (from_label, to_label) GROUP BY from_label, to_label
"""

UPDATE_SUMMARY_GRADES = f"""
WITH changes AS (
    SELECT *, DATE '2024-06-30' AS as_of FROM ({VENDOR_RULE_GRADES})
    WHERE vendor_id IN (SELECT vendor_id FROM payments WHERE payment_date > DATE '2023-12-31')
)
SELECT v.vendor_id, vendor_name, coalesce(n.risk_points, o.risk_points) AS risk_points,
       coalesce(n.risk_label, o.risk_label) AS risk_label, coalesce(n.as_of, o.as_of) AS graded_on
FROM vendor_master v LEFT JOIN ({YEAR_END_GRADES}) o USING (vendor_id) LEFT JOIN changes n USING (vendor_id)
"""
