"""The boundary cases, batch rules: exactly the expected hits, with the expected details."""

from __future__ import annotations

import cases as C
import pytest

from cardsentry.operators import reports as RP
from cardsentry.operators import rules as R


@pytest.fixture(scope="module")
def archive(spark):
    return spark.createDataFrame(C.archive_rows(), C.ARCHIVE_DDL)


@pytest.fixture(scope="module")
def alarms(archive):
    return R.all_alarms(archive).collect()


def test_every_case_raises_exactly_its_alarms(alarms):
    rows = C.row_numbers(C.archive_rows())
    got = {(*rows[a.seq], a.alarm_type) for a in alarms}
    assert got == C.expected_hits()


def _detail(alarms, case, kind):
    rows = C.row_numbers(C.archive_rows())
    return [a for a in alarms if rows[a.seq][0] == case and a.alarm_type == kind]


def test_zscore_details(alarms):
    (z1,) = _detail(alarms, "Z1", C.ZSCORE)
    assert z1.z_score == 4.02 and z1.window_mean == 100.0 and z1.window_std == 10.44
    assert z1.window_size == 12 and z1.amount == 142.0
    (z3,) = _detail(alarms, "Z3", C.ZSCORE)
    assert z3.z_score == -4.02


def test_travel_details(alarms):
    (v1,) = _detail(alarms, "V1", C.TRAVEL)
    assert v1.speed_kmh == 1334.34
    assert (v1.prev_lat, v1.prev_lon, v1.cur_lat, v1.cur_lon) == (0.0, 0.0, 0.0, 1.0)
    speeds = sorted(a.speed_kmh for a in _detail(alarms, "V4", C.TRAVEL))
    assert speeds == [10007.54, 10007.54]


def test_burst_details(alarms):
    for a in _detail(alarms, "F3", C.BURST):
        assert a.transaction_count == 5 and a.time_window_seconds == 10.0


def test_place_details(alarms):
    hits = _detail(alarms, "N2", C.PLACE)
    assert {a.frequent_locations for a in hits} == {1}
    assert {a.note for a in hits} == {"Far from all frequent locations of this card"}


def test_money_at_risk_counts_both_alarms_of_one_transaction(spark, archive):
    x1 = R.all_alarms(archive.filter("card_id = 'X1'"))
    assert RP.money_at_risk(x1).first()[0] == 3000.0


def test_rolling_stats_boundaries(archive):
    stats = {r.seq: r for r in R.rolling_amount_stats(archive.filter("card_id = 'Z5'")).collect()}
    first, last = min(stats), max(stats)
    assert stats[first].n == 0 and stats[first].prev_mean is None and stats[first].prev_std is None
    assert stats[last].n == 12 and stats[last].prev_std == 0.0 and stats[last].z is None


def test_recent_activity_resets_after_alarm(archive):
    counts = [r.recent_count for r in sorted(
        R.recent_activity(archive.filter("card_id = 'F3'")).collect(), key=lambda r: r.seq)]
    assert counts == [1, 2, 3, 4, 5, 1, 2, 3, 4, 5]


def test_known_locations_keep_order_and_first_coordinates(archive):
    places = sorted(R.known_locations(archive.filter("card_id = 'N4'")).collect(),
                    key=lambda r: r.position)
    assert [(p.lat, p.visits) for p in places] == [(0.0, 3), (0.8, 2)]
    n6 = R.known_locations(archive.filter("card_id = 'N6'")).collect()
    assert len(n6) == 10 and 40.0 not in {p.lat for p in n6}


def test_empty_input_gives_zeros(spark, archive):
    empty = archive.limit(0)
    alarms = R.all_alarms(empty)
    assert alarms.count() == 0
    assert RP.money_at_risk(alarms).first()[0] == 0.0
    assert RP.max_abs_zscore(alarms).first()[0] == 0.0
    assert RP.alarm_total(alarms).first()[0] == 0
    assert RP.alarms_by_type(alarms).count() == 0
    assert tuple(RP.transaction_monitor(empty).first()) == (0, 0, 0, 0, 0.0)
    assert tuple(RP.amount_summary(empty).first()) == (0.0, 0.0)
    assert RP.latest_transactions(empty).count() == 0


def test_streaming_detector_raises_the_same_alarms(spark, archive, tmp_path):
    from pyspark.sql import functions as F

    from cardsentry.sources import transactions as TX
    from cardsentry.streaming import jobs as SJ
    from cardsentry.streaming import sources as SS

    messages = TX.encode_transactions(archive).select(
        "seq", F.lit(0).alias("topic_partition"), "msg_key", "msg_value",
        F.timestamp_micros(F.col("seq")).alias("broker_ts"))
    src = str(tmp_path / "topic")
    messages.repartition(3).write.parquet(src)
    work = str(tmp_path / "work")
    SJ.await_all(SJ.start_detection(SS.transaction_stream(spark, src), f"{work}/alarms",
                                    f"{work}/rejected", f"{work}/ck", {"availableNow": True}))
    rows = C.row_numbers(C.archive_rows())
    got = {(*rows[a.seq], a.alarm_type) for a in spark.read.parquet(f"{work}/alarms").collect()}
    assert got == C.expected_hits()
