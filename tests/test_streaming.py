"""Streaming jobs give the batch results for any micro-batch split and across restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, spark_rows
from tables import folder

from cardsentry import schemas as S
from cardsentry.operators import reports as RP
from cardsentry.operators import rules as R
from cardsentry.sources import alarms as AL
from cardsentry.sources import transactions as TX
from cardsentry.streaming import jobs as SJ
from cardsentry.streaming import sources as SS
from cardsentry.streaming import views

ONCE = {"availableNow": True}
ROUNDED = ("amount", "window_mean", "window_std", "z_score", "speed_kmh")


def split_table(src: str, dest: str, parts: int, first: int | None = None) -> list[str]:
    """Write ``src`` sorted by seq into ``parts`` files with increasing modification times.

    With ``first``, only the first ``first`` files are written; the rest are
    returned as (path, table) pairs to add later.
    """
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [("seq", "ascending")]))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    pending = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(dest, f"part-{i:05d}.parquet")
        if first is not None and i >= first:
            pending.append((path, chunk, i))
            continue
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return pending


def add_pending(pending):
    for path, chunk, i in pending:
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _txn_stream(spark, src):
    return SS.transaction_stream(spark, src, max_files_per_trigger=1)


def _alarm_stream(spark, src):
    return SS.alarm_stream(spark, src, max_files_per_trigger=1)


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_detection_survives_split_and_restart(spark, data_root, tmp_path, data):
    path = folder(data_root, data)
    src = str(tmp_path / "topic")
    pending = split_table(f"{path}/txn_messages.parquet", src, parts=7, first=3)
    work = str(tmp_path / "work")
    SJ.await_all(SJ.start_detection(_txn_stream(spark, src), f"{work}/alarms",
                                    f"{work}/rejected", f"{work}/ck", ONCE))
    add_pending(pending)
    SJ.await_all(SJ.start_detection(_txn_stream(spark, src), f"{work}/alarms",
                                    f"{work}/rejected", f"{work}/ck", ONCE))
    messages = spark.read.parquet(f"{path}/txn_messages.parquet")
    expected = R.alarms_from_transactions(TX.decode_transactions(messages), lateness=True)
    cols = S.ALARM_COLUMNS + ["lateness_seconds"]
    got = spark.read.parquet(f"{work}/alarms")
    assert_same_rows(spark_rows(got, cols), spark_rows(expected, cols), cols, label=data)
    rejected = spark.read.parquet(f"{work}/rejected").select("seq", "msg_value", "reason")
    assert_same_rows(spark_rows(rejected.distinct()),
                     spark_rows(TX.rejected_messages(messages)), rejected.columns)


def test_alarm_store_is_exactly_once_across_restart(spark, data_root, tmp_path):
    path = folder(data_root, "odd")
    src = str(tmp_path / "topic")
    pending = split_table(f"{path}/alarm_messages.parquet", src, parts=6, first=2)
    work = str(tmp_path / "work")
    for _ in range(2):
        SJ.await_all(SJ.start_alarm_store(_alarm_stream(spark, src), f"{work}/history",
                                          f"{work}/rejected", f"{work}/ck", ONCE))
        add_pending(pending)
        pending = []
    got = AL.read_history(spark, f"{work}/history")
    expected = AL.decode_alarms(spark.read.parquet(f"{path}/alarm_messages.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(expected, got.columns), got.columns)


def test_live_views_equal_batch_reports(spark, data_root, tmp_path):
    path = folder(data_root, "odd")
    asrc, tsrc = str(tmp_path / "alarms"), str(tmp_path / "txns")
    a_pending = split_table(f"{path}/alarm_messages.parquet", asrc, parts=5, first=2)
    t_pending = split_table(f"{path}/txn_messages.parquet", tsrc, parts=5, first=2)
    work = str(tmp_path / "work")
    starts = [
        (SJ.start_alarm_metrics, _alarm_stream, "am"),
        (SJ.start_latest_alarms, _alarm_stream, "la"),
        (SJ.start_transaction_metrics, _txn_stream, "tm"),
        (SJ.start_unique_cards, _txn_stream, "uc"),
        (SJ.start_latest_transactions, _txn_stream, "lt"),
    ]
    for _ in range(2):
        for start, stream, name in starts:
            src = asrc if stream is _alarm_stream else tsrc
            SJ.await_all([start(stream(spark, src), f"{work}/{name}", f"{work}/ck-{name}",
                                trigger=ONCE)])
        add_pending(a_pending + t_pending)
        a_pending, t_pending = [], []

    alarms = AL.decode_alarms(spark.read.parquet(f"{path}/alarm_messages.parquet"))
    txns = TX.decode_transactions(spark.read.parquet(f"{path}/txn_messages.parquet"))

    def check(name, ddl, expected):
        schema = spark.createDataFrame([], ddl).schema
        got = views.read_version(spark, f"{work}/{name}", schema)
        assert_same_rows(spark_rows(got), spark_rows(expected, got.columns), got.columns,
                         label=name)

    check("am", "alarm_count bigint, money_at_risk double, max_abs_zscore double",
          RP.alarm_metrics(alarms))
    check("la", SJ.LATEST_ALARMS_SCHEMA, RP.latest_alarms_per_type(alarms))
    check("tm", "transaction_count bigint, normal_count bigint, anomaly_count bigint, "
                "total_amount double, mean_amount double", SJ.transaction_metrics(txns))
    check("uc", "unique_cards bigint", RP.unique_cards(txns))
    check("lt", SJ.LATEST_TXNS_SCHEMA,
          RP.latest_by_seq(txns.select("seq", "card_id", "amount", "ts"), 100,
                           ["card_id", "amount", "ts"]))


def test_split_topics_routes_by_topic(spark):
    records = spark.createDataFrame(
        [("raw_transactions", 1, "k", "{}", None), ("alarms", 1, None, "{}", None),
         ("alarms", 2, None, None, None)],
        "topic string, seq bigint, msg_key string, msg_value string, broker_ts timestamp")
    txns, alarms = SJ.split_topics(records)
    assert txns.count() == 1 and alarms.count() == 2
    assert alarms.columns == ["seq", "msg_value", "broker_ts"]


def test_daily_incremental_detection_equals_one_batch_run(spark, data_root):
    from cardsentry.plans import jobs

    path = folder(data_root, "odd")
    daily = jobs.detect_alarms_incremental(spark, path)
    once = jobs.detect_alarms_batch(spark, path)
    assert_same_rows(spark_rows(daily, S.ALARM_COLUMNS), spark_rows(once, S.ALARM_COLUMNS),
                     S.ALARM_COLUMNS)


def test_staged_detection_parses_once_and_matches_batch(spark, data_root, tmp_path):
    path = folder(data_root, "odd")
    src = str(tmp_path / "topic")
    pending = split_table(f"{path}/txn_messages.parquet", src, parts=5, first=2)
    work = str(tmp_path / "work")
    for _ in range(2):
        SJ.await_all([SJ.start_decoder(_txn_stream(spark, src), f"{work}/staged", f"{work}/ck",
                                       ONCE)])
        SJ.await_all([SJ.start_detection_from_staged(spark, f"{work}/staged", f"{work}/alarms",
                                                     f"{work}/ck", ONCE)])
        add_pending(pending)
        pending = []
    messages = spark.read.parquet(f"{path}/txn_messages.parquet")
    expected = R.alarms_from_transactions(TX.decode_transactions(messages))
    got = spark.read.parquet(f"{work}/alarms")
    assert_same_rows(spark_rows(got, S.ALARM_COLUMNS), spark_rows(expected, S.ALARM_COLUMNS),
                     S.ALARM_COLUMNS)
    rejected = SJ.read_quarantine(spark, f"{work}/staged")
    assert_same_rows(spark_rows(rejected), spark_rows(TX.rejected_messages(messages)),
                     rejected.columns)
