"""Reference SQL (DuckDB dialect) for the transaction-topic decoders.

Each constant is a complete query over the tables registered as views under
their own names; tests run it next to the Spark job and compare results.
"""

def iso_instant_sql(text: str) -> str:
    """The instant named by an ISO-8601 string column, or NULL: shape checked first,
    no zone read as UTC, impossible dates, times and offsets refused."""
    return rf"""CASE WHEN regexp_full_match({text},
                '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
                AND substr({text}, 12, 2) < '24'
                AND NOT regexp_matches({text}, '[+-](2[4-9]|[3-9]\d):\d{{2}}$|[+-]\d{{2}}:[6-9]\d$')
              THEN TRY_CAST(CASE WHEN regexp_matches({text}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {text}
                                 ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"""


# Every distinct raw message with its typed fields and rejection reason.
CLASSIFIED_MESSAGES_CTE = r"""
m AS (
  SELECT DISTINCT seq, msg_value, broker_ts FROM txn_messages
), p AS (
  SELECT seq, msg_value, broker_ts,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
              THEN msg_value END AS j
  FROM m
), t AS (
  SELECT *,
         json_type(j, '$.card_id') AS card_t,
         json_type(j, '$.timestamp') AS ts_t,
         json_extract_string(j, '$.timestamp') AS ts_s,
         json_type(j, '$.location') AS loc_t,
         json_type(j, '$.location.lat') AS lat_t,
         json_type(j, '$.location.lon') AS lon_t,
         coalesce(json_type(j, '$.amount'), 'NULL') AS amount_t,
         coalesce(json_type(j, '$.limit'), 'NULL') AS limit_t,
         coalesce(json_type(j, '$.is_anomaly'), 'NULL') AS anom_t,
         coalesce(json_type(j, '$.anomaly_type'), 'NULL') AS atype_t,
         coalesce(json_type(j, '$.user_id'), 'NULL') AS user_t
  FROM p
), c AS (
  SELECT *,
         CASE WHEN ts_t = 'VARCHAR' THEN {TS_EXPR} END AS ts
  FROM t
), classified AS (
  SELECT *,
         CASE
           WHEN j IS NULL THEN 'not_object'
           WHEN card_t IS DISTINCT FROM 'VARCHAR' THEN 'no_card'
           WHEN ts IS NULL THEN 'bad_timestamp'
           WHEN loc_t IS DISTINCT FROM 'OBJECT'
                OR coalesce(lat_t, '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR coalesce(lon_t, '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_location'
           WHEN amount_t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR limit_t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR anom_t NOT IN ('NULL', 'BOOLEAN')
                OR atype_t NOT IN ('NULL', 'VARCHAR')
                OR user_t NOT IN ('NULL', 'VARCHAR') THEN 'bad_field'
         END AS reason,
         json_extract_string(j, '$.card_id') AS card_id,
         CASE WHEN user_t = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
         CAST(json_extract(j, '$.location.lat') AS DOUBLE) AS lat,
         CAST(json_extract(j, '$.location.lon') AS DOUBLE) AS lon,
         CASE WHEN amount_t = 'NULL' THEN 0.0
              ELSE CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN limit_t = 'NULL' THEN 0.0
              ELSE CAST(json_extract(j, '$.limit') AS DOUBLE) END AS card_limit,
         CASE WHEN anom_t = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_anomaly') AS BOOLEAN)
              ELSE false END AS is_anomaly,
         CASE WHEN atype_t = 'VARCHAR' THEN json_extract_string(j, '$.anomaly_type')
              ELSE 'NONE' END AS anomaly_type
  FROM c
)
""".replace("{TS_EXPR}", iso_instant_sql("ts_s"))

DECODE_TRANSACTIONS_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE}
SELECT seq, card_id, user_id, lat, lon, amount, card_limit, ts, is_anomaly, anomaly_type
FROM classified WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE}
SELECT seq, msg_value, reason FROM classified WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE},
per_seq AS (SELECT DISTINCT seq, reason FROM classified),
counts AS (SELECT reason, count(*) AS messages FROM per_seq GROUP BY reason)
SELECT reason, messages, messages / (SELECT sum(messages) FROM counts) AS share
FROM counts WHERE reason IS NOT NULL
"""

TRANSACTION_METRICS_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE},
v AS (SELECT DISTINCT seq, amount, is_anomaly FROM classified WHERE reason IS NULL)
SELECT count(*) AS transaction_count,
       count(*) FILTER (WHERE NOT is_anomaly) AS normal_count,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       coalesce(sum(amount), 0.0) AS total_amount,
       coalesce(sum(amount) / nullif(count(*), 0), 0.0) AS mean_amount
FROM v
"""

STREAM_UNIQUE_CARDS_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE}
SELECT count(DISTINCT card_id) AS unique_cards FROM classified WHERE reason IS NULL
"""

LATEST_DECODED_TRANSACTIONS_SQL = f"""
WITH {CLASSIFIED_MESSAGES_CTE},
v AS (SELECT DISTINCT seq, card_id, amount, ts FROM classified WHERE reason IS NULL)
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, card_id, amount, ts
FROM v ORDER BY seq DESC LIMIT 100
"""

TRANSACTION_STREAM_SQL = """
SELECT DISTINCT seq, msg_key, msg_value, broker_ts FROM txn_messages
"""

