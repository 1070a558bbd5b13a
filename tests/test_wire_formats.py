"""Decoding, quarantine and encoding of topic messages, including malformed ones."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from tables import folder

from cardsentry import schemas as S
from cardsentry.functions import parse_iso_instant
from cardsentry.operators import rules as R
from cardsentry.plans import jobs
from cardsentry.sources import alarms as AL
from cardsentry.sources import transactions as TX
from cardsentry.sources.transactions_sql import iso_instant_sql

# Made-up messages for the test, one per decoding outcome.
GOOD = {"card_id": "CARD_7", "user_id": "USER_3", "location": {"lat": 48.1, "lon": 11.6},
        "amount": 1500.0, "limit": 1000.0, "timestamp": "2024-01-01T00:00:00.250000+00:00",
        "is_anomaly": True, "anomaly_type": "AMOUNT > LIMIT"}


def _with(**changes):
    msg = dict(GOOD)
    for key, value in changes.items():
        if value is ...:
            msg.pop(key)
        else:
            msg[key] = value
    return json.dumps(msg)


MESSAGES = [
    (1, json.dumps(GOOD), None),
    (2, "{bad", "not_object"),
    (3, "[1]", "not_object"),
    (4, None, "not_object"),
    (5, "42", "not_object"),
    (6, "", "not_object"),
    (7, _with(card_id=...), "no_card"),
    (8, _with(card_id=7), "no_card"),
    (9, _with(timestamp=...), "bad_timestamp"),
    (10, _with(timestamp="junk"), "bad_timestamp"),
    (11, _with(timestamp="2024"), "bad_timestamp"),
    (12, _with(timestamp="2026-02-30T10:00:00Z"), "bad_timestamp"),
    (13, _with(timestamp="1769904000"), "bad_timestamp"),
    (14, _with(location=...), "bad_location"),
    (15, _with(location={"lat": "1", "lon": 2}), "bad_location"),
    (16, _with(location=[1, 2]), "bad_location"),
    (17, _with(amount="12.5"), "bad_field"),
    (18, _with(is_anomaly="yes"), "bad_field"),
    (19, _with(amount=...), None),
    (20, _with(amount=None), None),
    (21, _with(limit=...), None),
    (22, _with(is_anomaly=..., anomaly_type=...), None),
    (23, _with(timestamp="2024-01-01T01:00:00.25+01:00"), None),
    (24, _with(timestamp="2024-01-01T00:00:00.250Z"), None),
    (25, _with(timestamp="2024-01-01T00:00:00"), None),
    (26, _with(user_id=None, extra="x" * 5000), None),
    (26, _with(user_id=None, extra="x" * 5000), None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(seq, 0, None, value, dt.datetime(2024, 1, 1)) for seq, value, _ in MESSAGES]
    return spark.createDataFrame(rows, S.TXN_MESSAGE_SCHEMA)


def test_each_message_gets_its_outcome(raw):
    reasons = {r.seq: r.reason for r in TX.rejected_messages(raw).collect()}
    valid = {r.seq for r in TX.decode_transactions(raw).collect()}
    for seq, _, expected in MESSAGES:
        if expected is None:
            assert seq in valid and seq not in reasons, seq
        else:
            assert reasons.get(seq) == expected, (seq, reasons.get(seq))


def test_defaults_and_instants(raw):
    rows = {r.seq: r for r in TX.decode_transactions(raw).collect()}
    assert rows[19].amount == 0.0 and rows[20].amount == 0.0
    assert rows[21].card_limit == 0.0
    assert rows[22].is_anomaly is False and rows[22].anomaly_type == "NONE"
    assert rows[26].user_id is None
    base = rows[1].ts
    assert rows[23].ts == base and rows[24].ts == base
    assert rows[25].ts == base.replace(microsecond=0)


def test_missing_limit_raises_limit_alarm(raw):
    alarms = R.alarms_from_transactions(TX.decode_transactions(raw)).filter(
        "alarm_type = 'AMOUNT_LIMIT_EXCEEDED' AND seq = 21").collect()
    assert len(alarms) == 1 and alarms[0].available_limit == 0.0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_decoded_and_rejected_partition_all_messages(spark, data_root, data):
    messages = spark.read.parquet(f"{folder(data_root, data)}/txn_messages.parquet")
    ok = {r.seq for r in TX.decode_transactions(messages).select("seq").collect()}
    bad = {r.seq for r in TX.rejected_messages(messages).select("seq").collect()}
    every = {r.seq for r in messages.select("seq").distinct().collect()}
    assert not ok & bad and ok | bad == every
    alarms = spark.read.parquet(f"{folder(data_root, data)}/alarm_messages.parquet")
    ok = {r.seq for r in AL.decode_alarms(alarms).select("seq").collect()}
    bad = {r.seq for r in AL.rejected_alarms(alarms).select("seq").collect()}
    every = {r.seq for r in alarms.select("seq").distinct().collect()}
    assert not ok & bad and ok | bad == every


def test_encoded_transactions_decode_back(spark, data_root):
    archive = spark.read.parquet(f"{folder(data_root, 'odd')}/card_txns.parquet")
    encoded = TX.encode_transactions(archive)
    messages = encoded.selectExpr("seq", "0 AS topic_partition", "msg_key", "msg_value",
                                  "CAST(NULL AS TIMESTAMP) AS broker_ts")
    decoded = TX.decode_transactions(messages)
    complete = archive.dropna().select(
        "seq", "card_id", "user_id", "location.lat", "location.lon", "amount", "card_limit",
        "ts", "is_anomaly", "anomaly_type").distinct()
    cols = complete.columns
    back = decoded.join(complete.select("seq"), "seq", "left_semi")
    assert_same_rows(spark_rows(back, cols), spark_rows(complete, cols), cols)
    sample = json.loads(encoded.filter("msg_value LIKE '%timestamp%'").first().msg_value)
    assert sample["timestamp"].endswith("+00:00") and len(sample["timestamp"]) == 32


def test_encoded_alarms_decode_back(spark, data_root):
    archive = spark.read.parquet(f"{folder(data_root, 'sf0.001')}/card_txns.parquet")
    alarms = R.all_alarms(archive)
    encoded = AL.encode_alarms(alarms)
    messages = encoded.selectExpr("seq", "msg_value", "CAST(NULL AS TIMESTAMP) AS broker_ts")
    back = AL.classify_alarm_messages(messages).select(*S.ALARM_COLUMNS)
    cols = S.ALARM_COLUMNS
    assert_same_rows(spark_rows(back, cols), spark_rows(alarms, cols), cols)
    one = json.loads(encoded.filter("alarm_type = 'IMPOSSIBLE_TRAVEL'").first().msg_value)
    assert set(one["details"]) == {"speed_kmh", "previous_location", "current_location"}


def test_route_topics_marks_every_message(spark, data_root):
    path = folder(data_root, "odd")
    routed = jobs.route_topics(spark, path)
    counts = {r.topic: r["count"] for r in routed.groupBy("topic").count().collect()}
    txn = spark.read.parquet(f"{path}/txn_messages.parquet").select("seq").distinct().count()
    alarm = spark.read.parquet(f"{path}/alarm_messages.parquet").select("seq").distinct().count()
    assert counts == {S.TRANSACTION_TOPIC: txn, S.ALARM_TOPIC: alarm}


def test_offsets_of_any_hour(spark):
    """Times with offsets that few zones have, in Spark and in the reference SQL."""
    expected = {"2026-02-03T04:05:06+18:00": "2026-02-02 10:05:06", "2026-02-03T04:05:06.5+23:59": "2026-02-02 04:06:06.5",
                "2026-02-03T04:05:06-18:30": "2026-02-03 22:35:06", "2026-02-03T04:05:06-19:00": "2026-02-03 23:05:06",
                "2026-02-03T04:05:06+24:00": None, "2026-02-03T04:05:06+10:60": None, "2026-02-30T04:05:06+19:00": None,
                "2026-02-03T24:05:06+19:00": None, "2026-02-03T04:05:06+01:00": "2026-02-03 03:05:06"}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", F.unix_micros(parse_iso_instant(F.col("t"))))
    want = {t: None if at is None else int(dt.datetime.fromisoformat(at + "+00:00").timestamp() * 1_000_000)
            for t, at in expected.items()}
    assert dict(map(tuple, rows.collect())) == want
    for text, micros in want.items():
        assert duckdb.execute(f"SELECT epoch_us({iso_instant_sql('t')}) FROM (SELECT ? AS t)", [text]).fetchone()[0] == micros
