"""SQL equivalents of the rule-based anomaly flag and amount outlier queries."""

from remitwatch.queries.warehouse_sql import (
    VENDOR_AMOUNT_MOMENTS,
    deviation,
    money_total,
    rounded_quotient,
)


def round_half_even_sql(value: str, places: int) -> str:
    """Return SQL that rounds a decimal half to even. Scaling first keeps ties exactly representable as doubles."""
    return f"(round_even(({value} * {10**places})::DOUBLE, 0)::BIGINT * {10**-places:.{places}f})"


VELOCITY_SPIKES = f"""
SELECT vendor_id, payment_date, count(*) AS payment_count, count(DISTINCT invoice_id) AS invoice_count,
       {money_total("amount")} AS amount_total, avg(count(*)) OVER (PARTITION BY vendor_id) AS usual_daily_count
FROM payments WHERE vendor_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY vendor_id, payment_date QUALIFY count(*) >= 8
"""

DORMANT_BURSTS = f"""
WITH returns AS (
    SELECT vendor_id, payment_date AS burst_date,
           (payment_date - lag(payment_date) OVER (PARTITION BY vendor_id ORDER BY payment_date))::INT AS gap_days
    FROM (SELECT DISTINCT vendor_id, payment_date FROM payments) QUALIFY gap_days >= 60
)
SELECT r.vendor_id, burst_date, gap_days, count(*) AS payment_count, {money_total("amount")} AS amount_total
FROM returns r JOIN payments p ON p.vendor_id = r.vendor_id AND payment_date BETWEEN burst_date AND burst_date + 2
GROUP BY ALL HAVING count(*) >= 5
"""

PAYMENT_RULE_FLAGS = f"""
SELECT payment_id, p.vendor_id, p.payment_date, amount,
       CASE WHEN s.vendor_id IS NOT NULL THEN 'velocity_spike'
            WHEN amount >= 50000 AND amount % 1000 = 0 THEN 'round_number'
            WHEN b.vendor_id IS NOT NULL THEN 'dormant_burst' END AS anomaly_type
FROM payments p
LEFT JOIN ({VELOCITY_SPIKES}) s ON s.vendor_id = p.vendor_id AND s.payment_date = p.payment_date
LEFT JOIN ({DORMANT_BURSTS}) b ON b.vendor_id = p.vendor_id AND p.payment_date BETWEEN burst_date AND burst_date + 2
WHERE anomaly_type IS NOT NULL
"""

ROUND_AMOUNT_VENDORS = f"""
SELECT vendor_id, count(*) AS payment_count, count(round_amount) AS round_count,
       {money_total("round_amount")} AS round_total, count(round_amount) / count(*) AS round_share,
       count(round_amount) FILTER (billed IS NULL) AS unbilled_count,
       {money_total("greatest(round_amount - billed, 0)")} AS excess_total
FROM (SELECT p.vendor_id, i.amount AS billed,
             CASE WHEN p.amount >= 50000 AND p.amount % 1000 = 0 THEN p.amount END AS round_amount
      FROM payments p LEFT JOIN invoices i USING (invoice_id))
WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING round_count > 0
"""

DUPLICATE_PAYMENTS = """
SELECT payment_id, invoice_id, vendor_id, amount, first_value(payment_id) OVER copies AS first_payment_id,
       row_number() OVER copies AS copy_no, (payment_date - first_value(payment_date) OVER copies)::INT AS days_after
FROM payments WHERE invoice_id IS NOT NULL AND amount > 0
WINDOW copies AS (PARTITION BY invoice_id, amount ORDER BY payment_date NULLS LAST, payment_id)
QUALIFY copy_no > 1
"""

FLAG_TYPE_COUNTS = f"""
WITH counted AS (
    SELECT t.anomaly_type, count(payment_id) AS flag_count, count(DISTINCT vendor_id) AS vendor_count,
           {money_total("amount")} AS amount_total, (SELECT greatest(count(*), 1) FROM payments) AS n
    FROM (VALUES ('velocity_spike'), ('round_number'), ('dormant_burst'), ('all')) t(anomaly_type)
    LEFT JOIN ({PAYMENT_RULE_FLAGS}) f ON t.anomaly_type IN ('all', f.anomaly_type) GROUP BY t.anomaly_type
)
SELECT anomaly_type,
       (row_number() OVER (ORDER BY anomaly_type <> 'all', flag_count DESC, anomaly_type) - 1)::INT AS position,
       flag_count, vendor_count, amount_total, {rounded_quotient("flag_count", "n", 6, 4)} AS flag_rate
FROM counted
"""

_COUNTS_PER_TYPE = """
    count(anomaly_type) AS flag_count, count(*) FILTER (anomaly_type = 'velocity_spike') AS velocity_count,
    count(*) FILTER (anomaly_type = 'round_number') AS round_count,
    count(*) FILTER (anomaly_type = 'dormant_burst') AS burst_count"""

FLAGS_PER_DAY = f"""
SELECT p.payment_date, {_COUNTS_PER_TYPE}, count(*) AS payment_count
FROM payments p LEFT JOIN ({PAYMENT_RULE_FLAGS}) USING (payment_id)
WHERE p.payment_date IS NOT NULL GROUP BY p.payment_date HAVING flag_count > 0
"""

VENDOR_FLAG_MIX = f"""
SELECT *, CASE nullif(greatest(velocity_count, round_count, burst_count), 0)
          WHEN burst_count THEN 'dormant_burst' WHEN round_count THEN 'round_number'
          WHEN velocity_count THEN 'velocity_spike' END AS main_type
FROM (SELECT v.vendor_id, vendor_name, {_COUNTS_PER_TYPE}
      FROM vendor_master v LEFT JOIN ({PAYMENT_RULE_FLAGS}) USING (vendor_id) GROUP BY v.vendor_id, vendor_name)
"""

FLAG_REVIEW_QUEUE = f"""
SELECT payment_id, row_number() OVER (ORDER BY amount DESC NULLS LAST, payment_id) AS position, vendor_name,
       payment_date, amount, format('{{:,}}', {round_half_even_sql("amount", 0)}) AS amount_text, anomaly_type
FROM ({PAYMENT_RULE_FLAGS}) LEFT JOIN vendor_master USING (vendor_id)
WHERE anomaly_type IN ('round_number', 'dormant_burst')
"""

OUTLIER_SCORES = f"""
SELECT payment_id, p.vendor_id, amount,
       coalesce(round(abs(amount::DOUBLE - vendor_mean) / nullif(vendor_deviation, 0), 6), 0) AS outlier_score
FROM payments p LEFT JOIN ({VENDOR_AMOUNT_MOMENTS}) USING (vendor_id)
"""

AMOUNT_OUTLIERS = f"""
WITH scores AS ({OUTLIER_SCORES})
SELECT * FROM (SELECT *, (SELECT quantile_cont(outlier_score, 0.95) FROM scores) AS cutoff FROM scores)
WHERE outlier_score > cutoff
"""

VENDOR_WORST_OUTLIER = f"""
WITH worst AS (
    SELECT vendor_id, payment_id,
           (outlier_score - min(outlier_score) OVER ())
               / nullif(max(outlier_score) OVER () - min(outlier_score) OVER (), 0) AS scaled
    FROM ({OUTLIER_SCORES})
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY outlier_score DESC, payment_id) = 1
)
SELECT v.vendor_id, coalesce(scaled, 0) AS worst_score, payment_id AS worst_payment_id
FROM vendor_master v LEFT JOIN worst USING (vendor_id)
"""


def _trim_step_sql(step: int) -> str:
    """Return the CTE for one 3-sigma clipping step. The condition is squared and cross-multiplied to stay integer."""
    return f"""kept_{step} AS MATERIALIZED (
        SELECT vendor_id, amount, cents, {step} AS step FROM kept_{step - 1}
        JOIN (SELECT vendor_id, count(*)::HUGEINT AS n, sum(cents) AS s, sum(cents * cents) AS q
              FROM kept_{step - 1} GROUP BY vendor_id) USING (vendor_id)
        WHERE (n * cents - s) * (n * cents - s) * (n - 1) <= 9 * n * (n * q - s * s))"""


TRIMMED_AMOUNT_BASELINES = f"""
WITH kept_0 AS (
    SELECT vendor_id, amount, (amount * 100)::HUGEINT AS cents, 0 AS step
    FROM payments WHERE vendor_id IS NOT NULL AND amount IS NOT NULL
), {", ".join(_trim_step_sql(step) for step in range(1, 6))},
sizes AS (
    SELECT vendor_id, step, count(*) AS n
    FROM ({" UNION ALL ".join(f"FROM kept_{step}" for step in range(6))}) GROUP BY ALL
)
SELECT * FROM (SELECT vendor_id, min(n) AS kept_count, max(n) - min(n) AS dropped_count,
                      (count(DISTINCT n) - 1)::INT AS rounds FROM sizes GROUP BY vendor_id)
JOIN (SELECT vendor_id, avg(amount)::DOUBLE AS mean_amount, {deviation("amount")} AS stddev_amount
      FROM kept_5 GROUP BY vendor_id) USING (vendor_id)
"""
