"""Reference SQL (DuckDB dialect) for the merged alarm history."""

from cardsentry import schemas as S
from cardsentry.operators.reports_sql import ALARM_HISTORY_SQL
from cardsentry.sources.alarms_sql import DECODE_ALARMS_SQL
from cardsentry.sources.transactions_sql import iso_instant_sql

_FIELDS = ", ".join(["alarm_type", "card_id", "event_time", *S.DETAIL_NAMES])

MERGED_HISTORY_SQL = f"""
WITH sides AS (
  SELECT {_FIELDS}, 1 AS stored, 0 AS sent FROM ({ALARM_HISTORY_SQL})
  UNION ALL SELECT {_FIELDS}, 0, 1 FROM ({DECODE_ALARMS_SQL})
), merged AS (
  SELECT {_FIELDS}, sum(stored) AS stored_copies, sum(sent) AS topic_copies
  FROM sides GROUP BY {_FIELDS}
), timed AS (
  SELECT *, {iso_instant_sql("event_time")} AS ts FROM merged
)
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS alarm_date FROM timed
"""
