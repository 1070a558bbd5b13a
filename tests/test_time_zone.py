"""Results do not depend on the session time zone."""

from __future__ import annotations

from compare import assert_same_rows, spark_rows
from tables import folder

from cardsentry import schemas as S
from cardsentry.operators import rules as R
from cardsentry.sources import alarms as AL
from cardsentry.sources import transactions as TX


def _results(spark, path):
    messages = spark.read.parquet(f"{path}/txn_messages.parquet")
    archive = spark.read.parquet(f"{path}/card_txns.parquet")
    alarms = spark.read.parquet(f"{path}/alarm_messages.parquet")
    return {
        "decoded": spark_rows(TX.decode_transactions(messages)),
        "alarms": spark_rows(R.all_alarms(archive), S.ALARM_COLUMNS),
        "encoded": spark_rows(TX.encode_transactions(archive)),
        "alarm_dates": spark_rows(AL.decode_alarms(alarms).select("seq", "alarm_date")),
    }


def test_results_ignore_session_zone(spark, data_root):
    path = folder(data_root, "odd")
    original = spark.conf.get("spark.sql.session.timeZone")
    base = _results(spark, path)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = _results(spark, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for name in base:
        cols = [f"c{i}" for i in range(len(base[name][0]))]
        assert_same_rows(shifted[name], base[name], cols, label=name)
