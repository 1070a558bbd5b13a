"""Alarm evidence, threshold tuning and the merged history against replays of small histories."""

from __future__ import annotations

from collections import Counter

import pytest
from model import dist_km, run_model
from tables import folder

from cardsentry import schemas as S
from cardsentry.operators import evidence, tuning
from cardsentry.operators import rules as R


@pytest.fixture(params=["sf0.001", "odd"])
def archive(request, spark, data_root):
    return spark.read.parquet(f"{folder(data_root, request.param)}/card_txns.parquet")


def by_card(archive):
    """Each card's transactions in arrival order, copies removed."""
    rows = {r.seq: r for r in archive.selectExpr("*", "unix_micros(ts) as ts_us").collect()}
    cards = {}
    for seq in sorted(rows):
        cards.setdefault(rows[seq].card_id, []).append(rows[seq])
    return cards


def replay_evidence(txns, alarms):
    """(alarm, type, transaction) for one card, by walking its whole past for every row."""
    found, times, places = set(), [], []
    for i, r in enumerate(txns):
        times = [t for t in times if r.ts_us - t.ts_us <= 10_000_000] + [r]
        behind = {S.LIMIT_EXCEEDED: [], S.AMOUNT_ZSCORE: txns[max(0, i - 30):i], S.HIGH_FREQUENCY: times,
                  S.IMPOSSIBLE_TRAVEL: txns[max(0, i - 1):i], S.UNUSUAL_LOCATION: [p[1] for p in places if p[0] >= 3]}
        for alarm_type in alarms.get(r.seq, ()):
            found |= {(r.seq, alarm_type, t.seq) for t in [r, *behind[alarm_type]]}
        if len(times) > 4:
            times = []
        for p in places:
            if dist_km(*r.location, *p[1].location) <= 50:
                p[0] += 1
                break
        else:
            places.append([1, r])
            if len(places) > 10:
                places = sorted(places, key=lambda p: p[0])[1:]
    return found


def test_evidence_is_what_a_replay_finds(archive):
    cards = by_card(archive)
    flat = [{"seq": r.seq, "card_id": r.card_id, "ts_us": r.ts_us, "lat": r.location.lat, "lon": r.location.lon,
             "amount": r.amount, "card_limit": r.card_limit} for txns in cards.values() for r in txns]
    alarms = {}
    for seq, alarm_type, _ in run_model(flat)[0]:
        alarms.setdefault(seq, []).append(alarm_type)
    expected = set().union(*[replay_evidence(txns, alarms) for txns in cards.values()])
    stored = {r.seq: (r.card_id, r.ts, r.amount, *r.location) for txns in cards.values() for r in txns}
    got = evidence.alarm_evidence(archive).collect()
    assert len(got) == len(expected)
    assert {(r.alarm_seq, r.alarm_type, r.seq) for r in got} == expected
    assert all((r.card_id, r.ts, r.amount, r.lat, r.lon) == stored[r.seq] for r in got)


def test_usual_thresholds_give_the_usual_alarms(archive):
    labels = {r.seq: r.anomaly_type for txns in by_card(archive).values() for r in txns}
    alarms = R.all_alarms(archive).select("alarm_type", "seq").collect()
    raised = Counter(a.alarm_type for a in alarms)
    hits = Counter(a.alarm_type for a in alarms if labels[a.seq] == tuning.LABELS.get(a.alarm_type, ""))
    rows = {(r.alarm_type, r.setting): r for r in tuning.tune_thresholds(archive).collect()}
    assert len(rows) == 12
    for rule, setting in [(S.AMOUNT_ZSCORE, 4), (S.HIGH_FREQUENCY, 10), (S.IMPOSSIBLE_TRAVEL, 1000),
                          (S.UNUSUAL_LOCATION, 50)]:
        row = rows[rule, setting]
        assert (row.alarms, row.hits) == (raised[rule], hits[rule])
        assert row.labelled == sum(label == tuning.LABELS[rule] for label in labels.values())
        assert row.precision == (row.hits / row.alarms if row.alarms else None)


def test_other_thresholds_replayed(archive):
    """Burst windows of 5 and 20 s, and a place radius of 100 km, walked row by row."""
    bursts, places_found = Counter(), 0
    for txns in by_card(archive).values():
        for window in (5, 20):
            times = []
            for r in txns:
                times = [t for t in times if r.ts_us - t <= window * 1_000_000] + [r.ts_us]
                if len(times) > 4:
                    bursts[window] += 1
                    times = []
        places = []
        for r in txns:
            near = [dist_km(*r.location, *p[1]) <= 100 for p in places]
            frequent = [ok for ok, p in zip(near, places) if p[0] >= 3]
            places_found += bool(frequent) and not any(frequent)
            if True in near:
                places[near.index(True)][0] += 1
            else:
                places = places + [[1, r.location]]
                places = sorted(places, key=lambda p: p[0])[1:] if len(places) > 10 else places
    rows = {(r.alarm_type, r.setting): r.alarms for r in tuning.tune_thresholds(archive).collect()}
    assert rows[S.HIGH_FREQUENCY, 5] == bursts[5] and rows[S.HIGH_FREQUENCY, 20] == bursts[20]
    assert rows[S.UNUSUAL_LOCATION, 100] == places_found


def test_empty_archive(archive):
    none = archive.limit(0)
    assert evidence.alarm_evidence(none).count() == 0
    rows = tuning.tune_thresholds(none).collect()
    assert len(rows) == 12 and all((r.alarms, r.labelled, r.precision, r.recall) == (0, 0, None, None) for r in rows)
