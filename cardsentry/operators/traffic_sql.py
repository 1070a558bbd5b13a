"""Reference SQL (DuckDB dialect) for the traffic distribution."""

from cardsentry.sources.transactions_sql import DECODE_TRANSACTIONS_SQL

TRAFFIC_DISTRIBUTION_SQL = f"""
WITH txns AS ({DECODE_TRANSACTIONS_SQL}), placed AS (
  SELECT *, CASE WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'outside'
                 ELSE CAST(CAST(floor(lat / 10) * 10 AS INTEGER) AS VARCHAR) || ',' ||
                      CAST(CAST(floor(lon / 10) * 10 AS INTEGER) AS VARCHAR) END AS cell
  FROM txns
  UNION ALL SELECT *, 'all' FROM txns
)
SELECT anomaly_type, cell, count(*) AS transactions, count(DISTINCT card_id) AS unique_cards,
       min(amount) AS min_amount,
       list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
       list_sort(list(amount))[(95 * count(*) + 99) // 100] AS p95_amount,
       max(amount) AS max_amount
FROM placed GROUP BY anomaly_type, cell
"""
