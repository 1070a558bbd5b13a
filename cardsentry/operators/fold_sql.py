"""Reference SQL (DuckDB dialect) for the order-dependent rules and the merged alarms.

The burst and place rules depend on their own earlier decisions, so the SQL
walks each card's rows one step at a time with recursive CTEs: one carries
the burst buffer, the other the ordered place list with visit counts. Both
start from a CTE named ``txns`` (seq, card_id, ts, lat, lon, amount,
card_limit; one row per seq) that the caller supplies.
"""

from cardsentry.operators.rules_sql import HISTORY_BODY, LEGS_BODY, TXNS_CTE, round2
from cardsentry.sources.transactions_sql import CLASSIFIED_MESSAGES_CTE


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    root = (f"sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1}))"
            f" * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END) * 6371.0)"


_NEAR = f"{_haversine('o.lat', 'o.lon', 'x.lat', 'x.lon')} <= 50.0"

SEQUENTIAL_BODY = f"""
ordered AS (
  SELECT *, epoch_us(ts) AS us, row_number() OVER (PARTITION BY card_id ORDER BY seq) AS rn
  FROM txns
), burst AS (
  SELECT card_id, rn, seq, 1 AS cnt, [us] AS buf FROM ordered WHERE rn = 1
  UNION ALL
  SELECT card_id, rn, seq, len(kept) AS cnt,
         CASE WHEN len(kept) > 4 THEN []::BIGINT[] ELSE kept END AS buf
  FROM (SELECT o.card_id, o.rn, o.seq,
               list_append(list_filter(b.buf, lambda e: o.us - e <= 10000000), o.us) AS kept
        FROM burst b JOIN ordered o ON o.card_id = b.card_id AND o.rn = b.rn + 1)
), walk AS (
  SELECT card_id, rn, seq, 0 AS fcount, false AS far,
         [struct_pack(lat := lat, lon := lon, visits := 1)] AS places
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT card_id, rn, seq, fcount, far,
         CASE WHEN m IS NOT NULL THEN
                list_transform(prev, lambda x, i: CASE WHEN i = m
                  THEN struct_pack(lat := x.lat, lon := x.lon, visits := x.visits + 1) ELSE x END)
              WHEN len(prev) < 10 THEN
                list_append(prev, struct_pack(lat := lat, lon := lon, visits := 1))
              ELSE list_transform(list_slice(list_sort(list_transform(
                     list_append(prev, struct_pack(lat := lat, lon := lon, visits := 1)),
                     lambda x, i: struct_pack(v := x.visits, i := i, p := x))), 2, 11),
                   lambda y: y.p)
         END AS places
  FROM (SELECT o.card_id, o.rn, o.seq, o.lat, o.lon, w.places AS prev,
               CAST(len(list_filter(w.places, lambda x: x.visits >= 3)) AS INTEGER) AS fcount,
               len(list_filter(w.places, lambda x: x.visits >= 3)) > 0
                 AND len(list_filter(w.places, lambda x: x.visits >= 3 AND {_NEAR})) = 0 AS far,
               list_position(list_transform(w.places, lambda x: {_NEAR}), true) AS m
        FROM walk w JOIN ordered o ON o.card_id = w.card_id AND o.rn = w.rn + 1)
)
"""

_NULLS = {
    "attempted_amount": "NULL::DOUBLE", "available_limit": "NULL::DOUBLE",
    "amount": "NULL::DOUBLE", "window_mean": "NULL::DOUBLE", "window_std": "NULL::DOUBLE",
    "z_score": "NULL::DOUBLE", "window_size": "NULL::INTEGER",
    "transaction_count": "NULL::INTEGER", "time_window_seconds": "NULL::DOUBLE",
    "speed_kmh": "NULL::DOUBLE", "prev_lat": "NULL::DOUBLE", "prev_lon": "NULL::DOUBLE",
    "cur_lat": "NULL::DOUBLE", "cur_lon": "NULL::DOUBLE", "frequent_locations": "NULL::INTEGER",
    "note": "NULL::VARCHAR",
}


def _alarm_select(alarm_type: str, source: str, where: str, details: dict[str, str]) -> str:
    cols = ", ".join(f"{details.get(name, null)} AS {name}" for name, null in _NULLS.items())
    return (f"SELECT card_id, seq, '{alarm_type}' AS alarm_type, ts, {cols} "
            f"FROM {source} WHERE {where}")


ALARMS_BODY = f"""
{HISTORY_BODY}, {LEGS_BODY}, {SEQUENTIAL_BODY},
alarms AS (
  {_alarm_select("AMOUNT_LIMIT_EXCEEDED", "txns", "amount > card_limit",
                 {"attempted_amount": "amount", "available_limit": "card_limit"})}
  UNION ALL
  {_alarm_select("AMOUNT_ZSCORE_ANOMALY", "scored", "n >= 12 AND prev_std > 0 AND abs(z) > 4",
                 {"amount": round2("amount"), "window_mean": round2("prev_mean"),
                  "window_std": round2("prev_std"), "z_score": round2("z"),
                  "window_size": "n"})}
  UNION ALL
  {_alarm_select("HIGH_FREQUENCY_TRANSACTIONS",
                 "(SELECT b.*, t.ts FROM burst b JOIN txns t USING (seq))", "cnt > 4",
                 {"transaction_count": "CAST(cnt AS INTEGER)", "time_window_seconds": "10.0"})}
  UNION ALL
  {_alarm_select("IMPOSSIBLE_TRAVEL", "speeds", "speed_kmh > 1000",
                 {"speed_kmh": round2("speed_kmh"), "prev_lat": "prev_lat",
                  "prev_lon": "prev_lon", "cur_lat": "lat", "cur_lon": "lon"})}
  UNION ALL
  {_alarm_select("UNUSUAL_LOCATION",
                 "(SELECT w.*, t.ts, t.lat, t.lon FROM walk w JOIN txns t USING (seq))", "far",
                 {"cur_lat": "lat", "cur_lon": "lon", "frequent_locations": "fcount",
                  "note": "'Far from all frequent locations of this card'"})}
)
"""

# Decoded valid messages as the source of the rules.
MESSAGE_TXNS_CTE = f"""{CLASSIFIED_MESSAGES_CTE},
txns AS (
  SELECT DISTINCT seq, card_id, ts, lat, lon, amount, card_limit, anomaly_type
  FROM classified WHERE reason IS NULL
)
"""

ALARM_COLUMNS = ("card_id, seq, alarm_type, ts, attempted_amount, available_limit, amount, "
                 "window_mean, window_std, z_score, window_size, transaction_count, "
                 "time_window_seconds, speed_kmh, prev_lat, prev_lon, cur_lat, cur_lon, "
                 "frequent_locations, note")

ALL_ALARMS_SQL = f"WITH RECURSIVE {TXNS_CTE}, {ALARMS_BODY}\nSELECT {ALARM_COLUMNS} FROM alarms"

DETECT_ALARMS_BATCH_SQL = (f"WITH RECURSIVE {MESSAGE_TXNS_CTE}, {ALARMS_BODY}\n"
                           f"SELECT {ALARM_COLUMNS} FROM alarms")

STREAM_LATE_ROWS_SQL = f"""WITH RECURSIVE {MESSAGE_TXNS_CTE}, {ALARMS_BODY},
latest AS (
  SELECT seq, max(epoch_us(ts)) OVER (PARTITION BY card_id ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         epoch_us(ts) AS us
  FROM txns
)
SELECT {ALARM_COLUMNS}, (l.m - l.us) / 1000000.0 AS lateness_seconds
FROM alarms JOIN latest l USING (seq) WHERE l.us < l.m
"""

HIGH_FREQUENCY_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {SEQUENTIAL_BODY}
SELECT b.card_id, b.seq, t.ts, CAST(b.cnt AS INTEGER) AS transaction_count,
       10.0 AS time_window_seconds
FROM burst b JOIN txns t USING (seq) WHERE b.cnt > 4
"""

RECENT_ACTIVITY_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {SEQUENTIAL_BODY}
SELECT card_id, seq, CAST(cnt AS INTEGER) AS recent_count, cnt > 4 AS alarm FROM burst
"""

UNUSUAL_LOCATION_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {SEQUENTIAL_BODY}
SELECT w.card_id, w.seq, t.ts, t.lat AS cur_lat, t.lon AS cur_lon,
       w.fcount AS frequent_locations, 'Far from all frequent locations of this card' AS note
FROM walk w JOIN txns t USING (seq) WHERE w.far
"""

_FINAL = """
final AS (
  SELECT w.card_id, w.places, b.buf, w.seq AS last_seq
  FROM walk w JOIN burst b USING (card_id, rn)
  WHERE w.rn = (SELECT max(rn) FROM ordered o WHERE o.card_id = w.card_id)
)
"""

KNOWN_LOCATIONS_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {SEQUENTIAL_BODY}, {_FINAL}
SELECT card_id, CAST(i AS INTEGER) AS position, places[i].lat AS lat, places[i].lon AS lon,
       places[i].visits AS visits
FROM final, range(1, len(places) + 1) r(i)
"""

CARD_RULE_STATE_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {SEQUENTIAL_BODY}, {_FINAL},
amounts AS (
  SELECT seq, list(amount) OVER (PARTITION BY card_id ORDER BY seq
                                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS amount_history
  FROM txns
)
SELECT f.card_id, a.amount_history,
       list_transform(f.buf, lambda u: make_timestamptz(u)) AS recent_times,
       f.last_seq, t.ts AS last_ts, t.lat AS last_lat, t.lon AS last_lon,
       CAST(len(f.places) AS INTEGER) AS place_count
FROM final f JOIN txns t ON t.seq = f.last_seq JOIN amounts a ON a.seq = f.last_seq
"""

MULTI_RULE_TRANSACTIONS_SQL = f"""WITH RECURSIVE {TXNS_CTE}, {ALARMS_BODY}
SELECT card_id, seq, list_sort(list(alarm_type)) AS alarm_types,
       CAST(count(*) AS INTEGER) AS alarm_count
FROM alarms GROUP BY card_id, seq HAVING count(*) >= 2
"""

_LABELLED_TXNS_CTE = TXNS_CTE.replace(
    "coalesce(card_limit, 0.0) AS card_limit",
    "coalesce(card_limit, 0.0) AS card_limit, anomaly_type")

LABEL_ALARM_AGREEMENT_SQL = f"""WITH RECURSIVE {_LABELLED_TXNS_CTE}, {ALARMS_BODY},
per_txn AS (
  SELECT coalesce(t.anomaly_type, 'NONE') AS label, coalesce(a.alarm_type, 'NO_ALARM') AS alarm_type
  FROM txns t LEFT JOIN alarms a USING (seq)
)
SELECT label, alarm_type, count(*) AS transactions FROM per_txn GROUP BY label, alarm_type
"""

# Archive rows first, then decoded messages, each in its own seq order: one
# global key preserves that order for the rule bodies, and hits are mapped
# back to the message seq.
_BACKFILL_TXNS_CTE = f"""{CLASSIFIED_MESSAGES_CTE},
archive AS (
  SELECT DISTINCT seq, card_id, ts, location.lat AS lat, location.lon AS lon,
         coalesce(amount, 0.0) AS amount, coalesce(card_limit, 0.0) AS card_limit
  FROM card_txns
), fresh AS (
  SELECT DISTINCT seq, card_id, ts, lat, lon, amount, card_limit
  FROM classified WHERE reason IS NULL
), history AS (
  SELECT 0 AS src, * FROM archive UNION ALL SELECT 1 AS src, * FROM fresh
), keyed AS (
  SELECT *, row_number() OVER (ORDER BY src, seq) AS k FROM history
), txns AS (
  SELECT k AS seq, card_id, ts, lat, lon, amount, card_limit FROM keyed
)
"""

_BACKFILL_COLUMNS = ", ".join(
    "kk.seq AS seq" if c.strip() == "seq" else f"a.{c.strip()}" for c in ALARM_COLUMNS.split(","))

BACKFILL_ALARMS_SQL = f"""WITH RECURSIVE {_BACKFILL_TXNS_CTE}, {ALARMS_BODY}
SELECT {_BACKFILL_COLUMNS} FROM alarms a JOIN keyed kk ON kk.k = a.seq WHERE kk.src = 1
"""
