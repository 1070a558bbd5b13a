"""Reference SQL (DuckDB dialect) for the window-expressible rules and features.

The burst and place rules depend on their own earlier decisions and have no
window form; they are checked against a plain replay model in the tests.
"""


def round2(expr: str) -> str:
    """Half-up rounding to 2 places on the decimal form of a double, after the same
    tiny nudge off half-cent ties as the Spark jobs use."""
    nudged = f"(({expr}) + 1e-9 + abs({expr}) * 1e-15)"
    return f"CAST(round(CAST(CAST({nudged} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


# One row per distinct archive transaction, missing amounts and limits as 0.
TXNS_CTE = """
txns AS (
  SELECT DISTINCT seq, card_id, ts, location.lat AS lat, location.lon AS lon,
         coalesce(amount, 0.0) AS amount, coalesce(card_limit, 0.0) AS card_limit
  FROM card_txns
)
"""

LIMIT_EXCEEDED_SQL = f"""
WITH {TXNS_CTE}
SELECT card_id, seq, ts, amount AS attempted_amount, card_limit AS available_limit
FROM txns WHERE amount > card_limit
"""

HISTORY_BODY = """
hist AS (
  SELECT *, coalesce(list(amount) OVER (PARTITION BY card_id ORDER BY seq
                                        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
                     []) AS h
  FROM txns
), stats AS (
  SELECT *, CAST(len(h) AS INTEGER) AS n,
         CASE WHEN len(h) > 0 THEN list_sum(h) / len(h) END AS prev_mean
  FROM hist
), dev AS (
  SELECT *, CASE WHEN n < 2 THEN NULL
                 WHEN list_min(h) = list_max(h) THEN 0.0
                 ELSE sqrt(list_sum(list_transform(h, lambda x: (x - prev_mean) * (x - prev_mean)))
                           / (n - 1)) END AS prev_std
  FROM stats
), scored AS (
  SELECT *, CASE WHEN prev_std > 0 THEN (amount - prev_mean) / prev_std END AS z FROM dev
)
"""
HISTORY_CTE = f"{TXNS_CTE},{HISTORY_BODY}"

ROLLING_AMOUNT_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT card_id, seq, n, prev_mean, prev_std, z FROM scored
"""

AMOUNT_ZSCORE_SQL = f"""
WITH {HISTORY_CTE}
SELECT card_id, seq, ts, {round2("amount")} AS amount, {round2("prev_mean")} AS window_mean,
       {round2("prev_std")} AS window_std, {round2("z")} AS z_score, n AS window_size
FROM scored WHERE n >= 12 AND prev_std > 0 AND abs(z) > 4
"""

LEGS_BODY = """
prev AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM txns WINDOW w AS (PARTITION BY card_id ORDER BY seq)
), roots AS (
  SELECT *,
         sqrt(pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
              + cos(radians(prev_lat)) * cos(radians(lat))
                * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)) AS root,
         abs(epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS elapsed_seconds
  FROM prev
), dist AS (
  SELECT *, 2 * asin(CASE WHEN root > 1.0 THEN 1.0 ELSE root END) * 6371.0 AS distance_km
  FROM roots
), speeds AS (
  SELECT *, CASE WHEN elapsed_seconds = 0 THEN 0.0
                 ELSE distance_km / (elapsed_seconds / 3600.0) END AS speed_kmh
  FROM dist
)
"""
LEGS_CTE = f"{TXNS_CTE},{LEGS_BODY}"

TRAVEL_LEGS_SQL = f"""
WITH {LEGS_CTE}
SELECT card_id, seq, distance_km, elapsed_seconds, speed_kmh FROM speeds
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {LEGS_CTE}
SELECT card_id, seq, ts, {round2("speed_kmh")} AS speed_kmh, prev_lat, prev_lon,
       lat AS cur_lat, lon AS cur_lon
FROM speeds WHERE speed_kmh > 1000
"""
