"""Each job with a reference SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_connection, duck_rows, spark_rows
from tables import folder

from cardsentry.operators import fold_sql as FS
from cardsentry.operators import history_sql as HS
from cardsentry.operators import reports_sql as RS
from cardsentry.operators import rules_sql as RQ
from cardsentry.operators import traffic_sql as TQ
from cardsentry.plans import jobs
from cardsentry.plans import jobs_sql as JS
from cardsentry.sources import alarms_sql as AS
from cardsentry.sources import transactions_sql as TS

ROUNDED = ("amount", "window_mean", "window_std", "z_score", "speed_kmh")

CASES = [
    ("decode_transactions", jobs.decode_transactions, TS.DECODE_TRANSACTIONS_SQL, ()),
    ("rejected_messages", jobs.rejected_messages, TS.REJECTED_MESSAGES_SQL, ()),
    ("rejection_summary", jobs.rejection_summary, TS.REJECTION_SUMMARY_SQL, ()),
    ("transaction_stream", jobs.transaction_stream, TS.TRANSACTION_STREAM_SQL, ()),
    ("stream_transaction_metrics", jobs.stream_transaction_metrics,
     TS.TRANSACTION_METRICS_SQL, ()),
    ("stream_unique_cards", jobs.stream_unique_cards, TS.STREAM_UNIQUE_CARDS_SQL, ()),
    ("stream_latest_transactions", jobs.stream_latest_transactions,
     TS.LATEST_DECODED_TRANSACTIONS_SQL, ()),
    ("decode_alarms", jobs.decode_alarms, AS.DECODE_ALARMS_SQL, ()),
    ("store_alarms", jobs.store_alarms, AS.DECODE_ALARMS_SQL, ()),
    ("rejected_alarms", jobs.rejected_alarms, AS.REJECTED_ALARMS_SQL, ()),
    ("money_at_risk", jobs.money_at_risk, AS.MONEY_AT_RISK_SQL, ()),
    ("alarms_by_type", jobs.alarms_by_type, AS.ALARMS_BY_TYPE_SQL, ()),
    ("max_abs_zscore", jobs.max_abs_zscore, AS.MAX_ABS_ZSCORE_SQL, ()),
    ("alarm_total", jobs.alarm_total, AS.ALARM_TOTAL_SQL, ()),
    ("stream_alarm_metrics", jobs.stream_alarm_metrics, AS.ALARM_METRICS_SQL, ()),
    ("latest_alarms_per_type", jobs.latest_alarms_per_type, AS.LATEST_ALARMS_PER_TYPE_SQL, ()),
    ("stream_latest_alarms", jobs.stream_latest_alarms, AS.LATEST_ALARMS_PER_TYPE_SQL, ()),
    ("alarms_of_type", jobs.alarms_of_type, AS.ALARMS_OF_TYPE_SQL, ()),
    ("limit_exceeded", jobs.limit_exceeded, RQ.LIMIT_EXCEEDED_SQL, ()),
    ("amount_zscore", jobs.amount_zscore, RQ.AMOUNT_ZSCORE_SQL, ROUNDED),
    ("rolling_amount_stats", jobs.rolling_amount_stats, RQ.ROLLING_AMOUNT_STATS_SQL, ()),
    ("impossible_travel", jobs.impossible_travel, RQ.IMPOSSIBLE_TRAVEL_SQL, ROUNDED),
    ("travel_legs", jobs.travel_legs, RQ.TRAVEL_LEGS_SQL, ()),
    ("transaction_count", jobs.transaction_count, RS.TRANSACTION_COUNT_SQL, ()),
    ("unique_cards", jobs.unique_cards, RS.UNIQUE_CARDS_SQL, ()),
    ("label_split", jobs.label_split, RS.LABEL_SPLIT_SQL, ()),
    ("amount_summary", jobs.amount_summary, RS.AMOUNT_SUMMARY_SQL, ()),
    ("transaction_monitor", jobs.transaction_monitor, RS.TRANSACTION_MONITOR_SQL, ()),
    ("latest_transactions", jobs.latest_transactions, RS.LATEST_TRANSACTIONS_SQL, ()),
    ("flatten_transactions", jobs.flatten_transactions, RS.FLATTEN_TRANSACTIONS_SQL, ()),
    ("stored_alarm_count", jobs.stored_alarm_count, RS.STORED_ALARM_COUNT_SQL, ()),
    ("stored_alarms_by_type", jobs.stored_alarms_by_type, RS.STORED_ALARMS_BY_TYPE_SQL, ()),
    ("sorted_type_counts", jobs.sorted_type_counts, RS.SORTED_TYPE_COUNTS_SQL, ()),
    ("recent_alarms", jobs.recent_alarms, RS.RECENT_ALARMS_SQL, ()),
    ("alarm_history", jobs.alarm_history, RS.ALARM_HISTORY_SQL, ()),
    ("amount_at_risk", jobs.amount_at_risk, RS.AMOUNT_AT_RISK_SQL, ()),
    ("stored_money_at_risk", jobs.stored_money_at_risk, RS.STORED_MONEY_AT_RISK_SQL, ()),
    ("repeated_stored_alarms", jobs.repeated_stored_alarms, RS.REPEATED_STORED_ALARMS_SQL, ()),
    ("route_topics", jobs.route_topics, JS.ROUTE_TOPICS_SQL, ()),
    ("flatten_alarms", jobs.flatten_alarms, RS.FLATTEN_ALARMS_SQL, ()),
    ("high_frequency", jobs.high_frequency, FS.HIGH_FREQUENCY_SQL, ()),
    ("recent_activity", jobs.recent_activity, FS.RECENT_ACTIVITY_SQL, ()),
    ("unusual_location", jobs.unusual_location, FS.UNUSUAL_LOCATION_SQL, ()),
    ("known_locations", jobs.known_locations, FS.KNOWN_LOCATIONS_SQL, ()),
    ("card_rule_state", jobs.card_rule_state, FS.CARD_RULE_STATE_SQL, ()),
    ("all_alarms", jobs.all_alarms, FS.ALL_ALARMS_SQL, ()),
    ("multi_rule_transactions", jobs.multi_rule_transactions,
     FS.MULTI_RULE_TRANSACTIONS_SQL, ()),
    ("label_alarm_agreement", jobs.label_alarm_agreement, FS.LABEL_ALARM_AGREEMENT_SQL, ()),
    ("detect_alarms_batch", jobs.detect_alarms_batch, FS.DETECT_ALARMS_BATCH_SQL, ()),
    ("stream_alarms", jobs.stream_alarms, FS.DETECT_ALARMS_BATCH_SQL, ()),
    ("stream_late_rows", jobs.stream_late_rows, FS.STREAM_LATE_ROWS_SQL, ()),
    ("backfill_alarms_batch", jobs.backfill_alarms_batch, FS.BACKFILL_ALARMS_SQL, ()),
    ("stream_alarms_from_backfill", jobs.stream_alarms_from_backfill,
     FS.BACKFILL_ALARMS_SQL, ()),
    ("traffic_distribution", jobs.traffic_distribution, TQ.TRAFFIC_DISTRIBUTION_SQL, ()),
    ("consolidate_alarm_history", jobs.consolidate_alarm_history, HS.MERGED_HISTORY_SQL, ()),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,rounded", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, data, name, job, sql, rounded):
    path = folder(data_root, data)
    df = job(spark, path)
    columns = df.columns
    got = spark_rows(df, columns)
    expected = duck_rows(duck_connection(path), sql, columns)
    assert_same_rows(got, expected, columns, rounded=rounded, label=f"{name}@{data}")


def test_estimate_is_close(spark, data_root):
    path = folder(data_root, "sf0.01")
    est = jobs.unique_cards_estimate(spark, path).first()[0]
    exact = jobs.unique_cards(spark, path).first()[0]
    assert abs(est - exact) <= 0.05 * exact
