"""Reference SQL (DuckDB dialect) for jobs that read both topics."""

from cardsentry.sources.transactions_sql import CLASSIFIED_MESSAGES_CTE

ROUTE_TOPICS_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE},
am AS (SELECT DISTINCT seq, msg_value FROM alarm_messages)
SELECT 'raw_transactions' AS topic, seq, reason IS NULL AS valid FROM classified
UNION ALL
SELECT 'alarms' AS topic, seq,
       coalesce(json_valid(msg_value) AND json_type(msg_value) = 'OBJECT', false) AS valid
FROM am
"""
