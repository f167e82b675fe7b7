"""SQL for the data underlying briefs, prompts and chats. The surrounding template text is left to the tests."""

from remitwatch.queries.flags_sql import (
    PAYMENT_RULE_FLAGS,
    VENDOR_FLAG_MIX,
    round_half_even_sql,
)
from remitwatch.queries.grades_sql import (
    RANK_VENDORS,
    VENDOR_RULE_DRIVERS,
    VENDOR_RULE_GRADES,
)
from remitwatch.queries.warehouse_sql import VENDOR_PAYMENT_STATS

DIGEST_HISTORY = """
SELECT id, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, position = 1 AS is_latest,
       run_date, upper(provider) AS provider, model_version, narrative
FROM digest_log
"""

MATCH_VENDOR_MENTIONS = f"""
WITH tokens AS (SELECT *, unnest(string_split(lower(vendor_name), '-')) AS token FROM ({RANK_VENDORS}))
SELECT chat_id, turn, vendor_id, vendor_name, risk_label
FROM (SELECT chat_id, turn, lower(content) AS question FROM chat_turns WHERE role = 'user')
LEFT JOIN tokens ON length(token) > 3 AND contains(question, token)
QUALIFY row_number() OVER (PARTITION BY chat_id, turn ORDER BY risk_rank) = 1
"""

CONVERSATION_MESSAGES = """
WITH asked AS (SELECT chat_id, max(turn) AS last_turn FROM chat_turns WHERE role = 'user' GROUP BY chat_id)
SELECT chat_id, unnest([1, 2, 3]) AS position, unnest(['system', 'user', 'assistant']) AS role,
       unnest(['You assess vendor payment risk.', 'Snapshot of 2024-06-30.', 'Noted.']) AS content
FROM asked
UNION ALL
SELECT chat_id, 3 + row_number() OVER (PARTITION BY chat_id ORDER BY turn)::INT, role, content
FROM chat_turns JOIN asked USING (chat_id) WHERE role IN ('user', 'assistant') AND turn <= last_turn
"""

BATCH_GENERATE_TEXT = r"""
SELECT chat_id, turn, regexp_replace('Re: ' || content, '[\t-\r\x85\pZ]+$', '') AS reply,
       CASE WHEN content IS NOT NULL THEN 'echo-1' END AS model_version,
       CASE WHEN content IS NOT NULL THEN 'local' END AS provider
FROM chat_turns WHERE role = 'user'
"""

VENDOR_BRIEF_FACTS = f"""
WITH drivers AS (
    SELECT vendor_id, list(signal || CASE WHEN shown >= 0 THEN '=+' ELSE '=' END || shown ORDER BY driver_rank) AS texts
    FROM (SELECT *, {round_half_even_sql("attribution", 3)} AS shown FROM ({VENDOR_RULE_DRIVERS})) GROUP BY vendor_id
)
SELECT vendor_id, risk_label, flag_count, {round_half_even_sql("dispute_rate * 100", 1)} || '%' AS dispute_text,
       {round_half_even_sql("avg_days_late", 1)}::VARCHAR AS late_text,
       array_to_string(texts[:CASE risk_label WHEN 'high' THEN 3 WHEN 'medium' THEN 2 END], ', ') AS drivers_text
FROM ({VENDOR_RULE_GRADES}) JOIN ({VENDOR_FLAG_MIX}) USING (vendor_id) JOIN drivers USING (vendor_id)
"""

VENDOR_DEEP_DIVE_FACTS = f"""
WITH ranked AS (SELECT vendor_id, list(signal ORDER BY driver_rank) AS names FROM ({VENDOR_RULE_DRIVERS}) GROUP BY ALL),
mix AS (
    SELECT vendor_id, list(anomaly_type || '=' || n ORDER BY n DESC, anomaly_type) AS entries
    FROM (SELECT vendor_id, anomaly_type, count(*) AS n FROM ({PAYMENT_RULE_FLAGS}) GROUP BY ALL) GROUP BY ALL
)
SELECT vendor_id, risk_label, r.payment_count, r.avg_days_late, r.dispute_rate,
       coalesce(days_since_last_payment, 999) AS days_since_last_payment,
       coalesce(po_to_payment_ratio, 0) AS po_to_payment_ratio,
       coalesce(stddev_payment_amount, 0) AS stddev_payment_amount,
       coalesce(names, []) AS drivers, coalesce(entries, []) AS flag_mix
FROM ({RANK_VENDORS}) r LEFT JOIN ({VENDOR_PAYMENT_STATS}) USING (vendor_id)
LEFT JOIN ranked USING (vendor_id) LEFT JOIN mix USING (vendor_id)
"""

DIGEST_FACTS = f"""
WITH ranked AS ({RANK_VENDORS}), flags AS ({PAYMENT_RULE_FLAGS})
SELECT (SELECT count(*) FROM ranked) AS vendor_total,
       (SELECT list(name || '=' || n ORDER BY name)
        FROM (SELECT coalesce(risk_label, 'ungraded') AS name, count(*) AS n FROM ranked GROUP BY ALL)) AS label_counts,
       (SELECT count(*) FROM flags) AS flag_total,
       (SELECT coalesce(list(anomaly_type || '=' || n ORDER BY n DESC, anomaly_type), [])
        FROM (SELECT anomaly_type, count(*) AS n FROM flags GROUP BY ALL)) AS type_counts,
       list(vendor_id ORDER BY label_rank) AS top_vendor_ids
FROM ranked WHERE risk_label = 'high' AND label_rank <= 5 HAVING count(*) > 0
"""

QUESTION_FACTS = f"""
SELECT chat_id, turn, m.vendor_id, flag_count AS vendor_flag_count,
       (SELECT count(*) FROM vendor_master) AS vendor_total,
       (SELECT count(*) FROM ({RANK_VENDORS}) WHERE risk_label = 'high') AS high_total,
       (SELECT count(*) FROM ({PAYMENT_RULE_FLAGS})) AS flag_total
FROM ({MATCH_VENDOR_MENTIONS}) m LEFT JOIN ({VENDOR_FLAG_MIX}) USING (vendor_id)
QUALIFY turn = max(turn) OVER (PARTITION BY chat_id)
"""
