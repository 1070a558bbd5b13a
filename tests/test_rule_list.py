"""A list of rules, built-in and added ones, gives the same alarms in batch and as a stream."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from tables import folder
from test_streaming import add_pending, split_table

from cardsentry import schemas as S
from cardsentry.operators import rule_list as RL
from cardsentry.plans import jobs
from cardsentry.sources import transactions as TX
from cardsentry.streaming import rule_stream
from cardsentry.streaming import sources as SS

ROUNDED = ("amount", "window_mean", "window_std", "z_score", "speed_kmh")
ADDED = (*RL.BUILT_IN, RL.RepeatedTransaction())
ROWS = ("card_id string, seq long, ts_us long, lat double, lon double, amount double, card_limit double")


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_built_in_rules_give_the_alarms_of_batch_detection(spark, data_root, data):
    found = jobs.detect_with_added_rule(spark, folder(data_root, data))
    assert found.columns == [*S.ALARM_COLUMNS, "previous_seq"]
    built_in = found.where("alarm_type <> 'REPEATED_TRANSACTION'")
    assert built_in.where("previous_seq is not null").count() == 0
    assert_same_rows(spark_rows(built_in.drop("previous_seq")),
                     spark_rows(jobs.detect_alarms_batch(spark, folder(data_root, data))), ROUNDED)


def test_repeats_name_the_transaction_before(spark):
    big = 2**60 + 1
    # Made up: three equal transactions, then one of another amount, another card and an equal one later.
    rows = [("a", big, 5, 1.0, 2.0, 9.0, 99.0), ("a", big + 1, 5, 1.0, 2.0, 9.0, 99.0), ("a", big + 2, 5, 1.0, 2.0, 9.0, 99.0),
            ("a", big + 3, 5, 1.0, 2.0, 8.0, 99.0), ("b", big + 4, 5, 1.0, 2.0, 8.0, 1.0), ("a", big + 5, 5, 1.0, 2.0, 9.0, 99.0)]
    found = RL.alarms_of_rules(spark.createDataFrame(rows, ROWS), [RL.RepeatedTransaction(), RL.LimitExceeded()])
    assert sorted((r.seq - big, r.alarm_type, r.previous_seq and r.previous_seq - big) for r in found.collect()) == [
        (1, "REPEATED_TRANSACTION", 0), (2, "REPEATED_TRANSACTION", 1), (4, S.LIMIT_EXCEEDED, None)]


def test_stream_gives_the_batch_alarms_across_a_restart_in_any_order_of_rules(spark, data_root, tmp_path):
    source = f"{folder(data_root, 'odd')}/txn_messages.parquet"
    pending = split_table(source, str(tmp_path / "topic"), 5, first=3)

    def run(rules):
        raw = SS.unique_messages(SS.transaction_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1))
        txns = TX.classify_messages(raw).where("reason is null").withColumn("ts_us", F.unix_micros("ts"))
        query = rule_stream.start_rules(txns, rules, str(tmp_path / "alarms"), str(tmp_path / "checkpoint"),
                                        {"availableNow": True})
        query.awaitTermination()

    run(ADDED)
    add_pending(pending)
    run(ADDED[::-1])
    assert_same_rows(spark_rows(rule_stream.read_alarms(spark, str(tmp_path / "alarms"), ADDED)),
                     spark_rows(jobs.detect_with_added_rule(spark, folder(data_root, "odd"))), ROUNDED)


def test_changed_thresholds_keep_what_was_learnt(spark, data_root):
    data = folder(data_root, "sf0.001")
    batch = spark_rows(jobs.detect_alarms_batch(spark, data))
    same = jobs.update_live_rules(spark, data, rules=RL.BUILT_IN)
    assert same.select("detector").distinct().count() == 2
    assert_same_rows(spark_rows(same.drop("detector")), batch, ROUNDED)
    late = jobs.update_live_rules(spark, data, at=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert late.where("detector = 2").count() == 0 and late.count() == len(batch)


def test_rules_with_one_type_or_a_common_column_are_refused():
    class Renamed(RL.RepeatedTransaction):
        columns = {"amount": S.ALARM_SCHEMA["amount"].dataType}

    for rules in ([RL.LimitExceeded(), RL.LimitExceeded()], [Renamed()]):
        with pytest.raises(ValueError, match="different alarm types"):
            RL.check_rules(rules)
