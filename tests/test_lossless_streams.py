"""Streams keep every message: late, out of order, odd or in a table with no alarm."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from compare import assert_same_rows, spark_rows

from cardsentry import schemas as S
from cardsentry.operators import reports as RP
from cardsentry.plans import jobs
from cardsentry.sources import alarms as AL
from cardsentry.sources import transactions as TX
from cardsentry.streaming import jobs as SJ
from cardsentry.streaming import sources as SS
from cardsentry.streaming import views

ONCE = {"availableNow": True}
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def message(card="CARD_1", amount=1.0, limit=5.0, **more) -> str:
    """An invented transaction."""
    return json.dumps({"card_id": card, "timestamp": "2026-02-01T00:00:00Z", "amount": amount, "limit": limit,
                       "location": {"lat": 1.0, "lon": 2.0}, **more})


def write_batches(spark, folder, schema, batches):
    """One file for each batch, to be streamed in this order."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_alarms_that_arrive_hours_late_are_stored(spark, tmp_path):
    def alarm(kind):
        return json.dumps({"alarm_type": kind, "card_id": "C", "timestamp": "2026-02-01T00:00:00Z", "details": {}})
    src, work = str(tmp_path / "topic"), str(tmp_path / "work")
    batches = [[(4, alarm("A"), at(9))], [(1, alarm(None), at(0))], [(3, alarm("A"), at(5)), (4, alarm("A"), at(9))],
               [(1, alarm(None), at(0)), (2, "{}", at(1))]]
    write_batches(spark, src, S.ALARM_MESSAGE_SCHEMA, batches)

    def stream():
        return SS.alarm_stream(spark, src, max_files_per_trigger=1)
    SJ.await_all(SJ.start_alarm_store(stream(), f"{work}/history", f"{work}/bad", f"{work}/ck", ONCE))
    assert sorted(r.seq for r in AL.read_history(spark, f"{work}/history").collect()) == [1, 2, 3, 4]
    SJ.await_all([SJ.start_alarm_metrics(stream(), f"{work}/metrics", f"{work}/ck", ONCE),
                  SJ.start_latest_alarms(stream(), f"{work}/latest", f"{work}/ck", trigger=ONCE)])
    schema = spark.createDataFrame([], jobs.ALARM_METRICS_SCHEMA).schema
    assert views.read_version(spark, f"{work}/metrics", schema).first().alarm_count == 4
    latest = views.read_version(spark, f"{work}/latest", spark.createDataFrame([], SJ.LATEST_ALARMS_SCHEMA).schema)
    assert sorted((r.alarm_type, r.rank, r.seq) for r in latest.collect()) == [
        ("A", 1, 4), ("A", 2, 3), ("UNKNOWN", 1, 2), ("UNKNOWN", 2, 1)]


def test_detector_running_beside_the_decoder_scores_every_row(spark, tmp_path):
    src, work = str(tmp_path / "topic"), str(tmp_path / "work")
    rows = [(i, 0, "k", message(amount=9.0 + i), at(0)) for i in range(1, 7)]
    write_batches(spark, src, S.TXN_MESSAGE_SCHEMA, [rows[1::2], rows[::2], rows[:2]])
    soon = {"processingTime": "1 second"}
    detect = SJ.start_detection_from_staged(spark, f"{work}/staged", f"{work}/alarms", f"{work}/ck", soon)
    decode = SJ.start_decoder(SS.transaction_stream(spark, src, max_files_per_trigger=1), f"{work}/staged",
                              f"{work}/ck", soon)
    decode.processAllAvailable()
    detect.processAllAvailable()
    decode.stop()
    detect.stop()
    alarms = SJ.read_alarms(spark, f"{work}/alarms").filter(f"alarm_type = '{S.LIMIT_EXCEEDED}'")
    assert sorted(r.seq for r in alarms.collect()) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize(("text", "reason"), [
    (message(), None), (" " + message() + "\n", None), (message() + " garbage", "not_object"),
    (message() + message(), "not_object"), (message() + "," + message(), "not_object"), (message() + "]", "not_object"),
    (message()[:-1] + ', "amount": 2}', None), ("[1]", "not_object"), ("", "not_object"), (None, "not_object"),
    (message().replace("00Z", "00Z\\n"), "bad_timestamp")])
def test_only_one_whole_object_is_a_message(spark, text, reason):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(1, 0, "k", text, START)], S.TXN_MESSAGE_SCHEMA)
    assert TX.classify_messages(rows).first().reason == reason
    assert AL.classify_alarm_messages(rows).first().valid == (reason != "not_object")


def test_jobs_without_any_alarm_return_no_rows(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [(1, 0, "k", message(), START), (2, 0, "k", "{bad", START)]
    spark.createDataFrame(rows, S.TXN_MESSAGE_SCHEMA).write.parquet(f"{folder}/txn_messages.parquet")
    spark.createDataFrame([(1, "{bad", START)], S.ALARM_MESSAGE_SCHEMA).write.parquet(f"{folder}/alarm_messages.parquet")
    for job in (jobs.detect_alarms_batch, jobs.detect_alarms_incremental, jobs.stream_alarms, jobs.stream_late_rows):
        found = job(spark, folder)
        assert found.columns[:len(S.ALARM_COLUMNS)] == S.ALARM_COLUMNS and found.count() == 0
    assert jobs.store_alarms(spark, folder).count() == 0


def test_money_totals_take_any_number(spark):
    rows = spark.createDataFrame([(1, 1e30), (2, 0.1), (3, 0.2), (4, None)], "seq long, amount double")
    assert RP.amount_summary(rows).first().total_amount == pytest.approx(1e30)
    assert RP.amount_summary(rows.filter("seq > 1")).first().total_amount == 0.3


def test_views_take_turns_in_few_folders(spark, tmp_path):
    path, schema = str(tmp_path / "view"), spark.createDataFrame([], "n int").schema
    assert views.read_version(spark, path, schema).count() == 0
    for batch in range(views.SLOTS + 2):
        views.write_version(spark.createDataFrame([(batch,)], schema), path, batch)
    assert views.read_version(spark, path, schema).first().n == views.SLOTS + 1
    assert views.read_version(spark, path, schema, before=views.SLOTS + 1).first().n == views.SLOTS
    assert len(list((tmp_path / "view").iterdir())) == views.SLOTS
    (tmp_path / "view" / "slot-1" / "_SUCCESS").unlink()
    assert views.read_version(spark, path, schema).first().n == views.SLOTS


def test_streams_equal_batch_reports_when_messages_come_in_any_order(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    raw = spark.read.parquet(f"{path}/txn_messages.parquet")
    src, work = str(tmp_path / "topic"), str(tmp_path / "work")
    for part in raw.randomSplit([1.0] * 4, seed=3):
        part.coalesce(1).write.mode("append").parquet(src)
    SJ.await_all([SJ.start_transaction_metrics(SS.transaction_stream(spark, src, max_files_per_trigger=1),
                                               f"{work}/view", f"{work}/ck", ONCE)])
    got = views.read_version(spark, f"{work}/view", spark.createDataFrame([], jobs.TXN_METRICS_SCHEMA).schema)
    assert_same_rows(spark_rows(got), spark_rows(SJ.transaction_metrics(TX.decode_transactions(raw))), got.columns)
