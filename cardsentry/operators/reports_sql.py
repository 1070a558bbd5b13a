"""Reference SQL (DuckDB dialect) for the transaction and stored-history reports."""

from cardsentry.sources.transactions_sql import iso_instant_sql

TRANSACTION_COUNT_SQL = "SELECT count(DISTINCT seq) AS transaction_count FROM card_txns"

UNIQUE_CARDS_SQL = "SELECT count(DISTINCT card_id) AS unique_cards FROM card_txns"

UNIQUE_CARDS_ESTIMATE_SQL = """
SELECT CAST(count(DISTINCT card_id) AS DOUBLE) AS unique_cards_estimate FROM card_txns
"""

LABEL_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT seq, is_anomaly FROM card_txns)
SELECT count(*) FILTER (WHERE NOT coalesce(is_anomaly, false)) AS normal_count,
       count(*) FILTER (WHERE coalesce(is_anomaly, false)) AS anomaly_count
FROM t
"""

AMOUNT_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT seq, coalesce(amount, 0.0) AS amount FROM card_txns)
SELECT coalesce(sum(amount), 0.0) AS total_amount,
       coalesce(sum(amount) / nullif(count(*), 0), 0.0) AS mean_amount
FROM t
"""

TRANSACTION_MONITOR_SQL = """
WITH t AS (SELECT DISTINCT seq, card_id, is_anomaly, coalesce(amount, 0.0) AS amount
           FROM card_txns)
SELECT count(*) AS transaction_count, count(DISTINCT card_id) AS unique_cards,
       count(*) FILTER (WHERE NOT coalesce(is_anomaly, false)) AS normal_count,
       count(*) FILTER (WHERE coalesce(is_anomaly, false)) AS anomaly_count,
       coalesce(sum(amount) / nullif(count(*), 0), 0.0) AS mean_amount
FROM t
"""

LATEST_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT seq, card_id, amount, ts FROM card_txns)
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, card_id, amount, ts
FROM t ORDER BY seq DESC LIMIT 100
"""

FLATTEN_TRANSACTIONS_SQL = """
SELECT DISTINCT seq, card_id, user_id, location.lat AS location_lat,
       location.lon AS location_lon, amount, card_limit, ts, is_anomaly, anomaly_type
FROM card_txns
"""

STORED_ALARM_COUNT_SQL = "SELECT count(*) AS stored_alarm_count FROM alarm_docs"

STORED_ALARMS_BY_TYPE_SQL = """
SELECT alarm_type, count(*) AS stored_count FROM alarm_docs GROUP BY alarm_type
"""

SORTED_TYPE_COUNTS_SQL = """
WITH c AS (SELECT alarm_type, count(*) AS stored_count FROM alarm_docs GROUP BY alarm_type)
SELECT CAST(row_number() OVER (ORDER BY alarm_type ASC NULLS LAST) AS INTEGER) AS position,
       alarm_type, stored_count
FROM c
"""

_EVENT_TS = iso_instant_sql("event_time")

RECENT_ALARMS_SQL = f"""
WITH d AS (SELECT *, {_EVENT_TS} AS ts FROM alarm_docs)
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, stored_at DESC NULLS LAST,
                                        doc_id DESC) AS INTEGER) AS rank,
       doc_id, alarm_type, card_id, event_time, ts
FROM d ORDER BY ts DESC NULLS LAST, stored_at DESC NULLS LAST, doc_id DESC LIMIT 200
"""

ALARM_HISTORY_SQL = """
SELECT alarm_type, card_id, event_time,
       details.attempted_amount AS attempted_amount, details.available_limit AS available_limit,
       details.amount AS amount, details.window_mean AS window_mean,
       details.window_std AS window_std, details.z_score AS z_score,
       details.window_size AS window_size, details.transaction_count AS transaction_count,
       details.time_window_seconds AS time_window_seconds, details.speed_kmh AS speed_kmh,
       details.previous_location.lat AS prev_lat, details.previous_location.lon AS prev_lon,
       details.current_location.lat AS cur_lat, details.current_location.lon AS cur_lon,
       details.frequent_locations AS frequent_locations, details.note AS note
FROM alarm_docs
"""

AMOUNT_AT_RISK_SQL = """
SELECT doc_id, coalesce(details.attempted_amount, details.amount, 0.0) AS amount_at_risk
FROM alarm_docs
"""

STORED_MONEY_AT_RISK_SQL = """
SELECT coalesce(sum(coalesce(details.attempted_amount, details.amount, 0.0)), 0.0)
       AS money_at_risk
FROM alarm_docs
"""

REPEATED_STORED_ALARMS_SQL = """
SELECT alarm_type, card_id, event_time, count(*) AS copies,
       first(doc_id ORDER BY stored_at, doc_id) AS first_doc_id
FROM alarm_docs GROUP BY alarm_type, card_id, event_time, details
HAVING count(*) >= 2
"""

_DETAIL_TEXT = [
    ("details.attempted_amount", "details_attempted_amount"),
    ("details.available_limit", "details_available_limit"),
    ("details.amount", "details_amount"),
    ("details.window_mean", "details_window_mean"),
    ("details.window_std", "details_window_std"),
    ("details.z_score", "details_z_score"),
    ("details.window_size", "details_window_size"),
    ("details.transaction_count", "details_transaction_count"),
    ("details.time_window_seconds", "details_time_window_seconds"),
    ("details.speed_kmh", "details_speed_kmh"),
    ("details.previous_location.lat", "details_previous_location_lat"),
    ("details.previous_location.lon", "details_previous_location_lon"),
    ("details.current_location.lat", "details_current_location_lat"),
    ("details.current_location.lon", "details_current_location_lon"),
    ("details.frequent_locations", "details_frequent_locations"),
    ("details.note", "details_note"),
]

FLATTEN_ALARMS_SQL = "SELECT coalesce(alarm_type, '') AS alarm_type, " \
    "coalesce(card_id, '') AS card_id, coalesce(event_time, '') AS event_time, " + ", ".join(
        f"coalesce(CAST({src} AS VARCHAR), '') AS {name}" for src, name in _DETAIL_TEXT) + \
    " FROM alarm_docs"
