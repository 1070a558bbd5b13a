"""Reference SQL (DuckDB dialect) for the alarm-topic decoders and alarm reports."""

from cardsentry.sources.transactions_sql import iso_instant_sql

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _double(path: str, name: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN {_NUM} "
            f"THEN CAST(json_extract(j, '{path}') AS DOUBLE) END AS {name}")


def _int(path: str, name: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '{path}') AS INTEGER) END AS {name}")


def _string(path: str, name: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '{path}') END AS {name}")


_DETAILS = ",\n         ".join([
    _double("$.details.attempted_amount", "attempted_amount"),
    _double("$.details.available_limit", "available_limit"),
    _double("$.details.amount", "amount"),
    _double("$.details.window_mean", "window_mean"),
    _double("$.details.window_std", "window_std"),
    _double("$.details.z_score", "z_score"),
    _int("$.details.window_size", "window_size"),
    _int("$.details.transaction_count", "transaction_count"),
    _double("$.details.time_window_seconds", "time_window_seconds"),
    _double("$.details.speed_kmh", "speed_kmh"),
    _double("$.details.previous_location.lat", "prev_lat"),
    _double("$.details.previous_location.lon", "prev_lon"),
    _double("$.details.current_location.lat", "cur_lat"),
    _double("$.details.current_location.lon", "cur_lon"),
    _int("$.details.frequent_locations", "frequent_locations"),
    _string("$.details.note", "note"),
])

# Every distinct raw alarm message, readable or not, with its decoded columns.
CLASSIFIED_ALARMS_CTE = rf"""
am AS (
  SELECT DISTINCT seq, msg_value FROM alarm_messages
), ap AS (
  SELECT seq, msg_value,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
              THEN msg_value END AS j
  FROM am
), att AS (
  SELECT *, {_string("$.timestamp", "event_time")} FROM ap
), alarms_classified AS (
  SELECT seq, msg_value, j IS NOT NULL AS valid,
         {_string("$.alarm_type", "alarm_type")},
         {_string("$.card_id", "card_id")},
         event_time,
         {iso_instant_sql("event_time")} AS ts,
         {_DETAILS}
  FROM att
), decoded_alarms AS (
  SELECT seq, alarm_type, card_id, event_time, ts,
         CAST(ts AT TIME ZONE 'UTC' AS DATE) AS alarm_date,
         attempted_amount, available_limit, amount, window_mean, window_std, z_score,
         window_size, transaction_count, time_window_seconds, speed_kmh,
         prev_lat, prev_lon, cur_lat, cur_lon, frequent_locations, note
  FROM alarms_classified WHERE valid
)
"""

DECODE_ALARMS_SQL = f"WITH {CLASSIFIED_ALARMS_CTE}\nSELECT * FROM decoded_alarms"

REJECTED_ALARMS_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT seq, msg_value FROM alarms_classified WHERE NOT valid
"""

MONEY_AT_RISK_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT coalesce(sum(coalesce(attempted_amount, amount, 0.0)), 0.0) AS money_at_risk
FROM decoded_alarms
"""

ALARMS_BY_TYPE_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT coalesce(alarm_type, 'UNKNOWN') AS alarm_type, count(*) AS alarm_count
FROM decoded_alarms GROUP BY 1
"""

MAX_ABS_ZSCORE_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT coalesce(max(abs(coalesce(z_score, 0.0)))
                FILTER (WHERE alarm_type = 'AMOUNT_ZSCORE_ANOMALY'), 0.0) AS max_abs_zscore
FROM decoded_alarms
"""

ALARM_TOTAL_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT count(*) AS alarm_count FROM decoded_alarms
"""

ALARM_METRICS_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT count(*) AS alarm_count,
       coalesce(sum(coalesce(attempted_amount, amount, 0.0)), 0.0) AS money_at_risk,
       coalesce(max(abs(coalesce(z_score, 0.0)))
                FILTER (WHERE alarm_type = 'AMOUNT_ZSCORE_ANOMALY'), 0.0) AS max_abs_zscore
FROM decoded_alarms
"""

LATEST_ALARMS_PER_TYPE_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE},
ranked AS (
  SELECT coalesce(alarm_type, 'UNKNOWN') AS alarm_type, seq, card_id, ts,
         CAST(row_number() OVER (PARTITION BY coalesce(alarm_type, 'UNKNOWN')
                                 ORDER BY seq DESC) AS INTEGER) AS rank
  FROM decoded_alarms
)
SELECT alarm_type, rank, seq, card_id, ts FROM ranked WHERE rank <= 20
"""

ALARMS_OF_TYPE_SQL = f"""
WITH {CLASSIFIED_ALARMS_CTE}
SELECT seq, alarm_type, card_id, event_time, ts FROM decoded_alarms
WHERE alarm_type = 'IMPOSSIBLE_TRAVEL'
"""
