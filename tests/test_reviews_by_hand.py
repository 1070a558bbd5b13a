"""Cases, late-arrival corrections and areas equal plain Python over the same alarms."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from tables import folder

from cardsentry.operators import review
from cardsentry.operators import rules as R


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def archive(request, spark, data_root):
    df = spark.read.parquet(f"{folder(data_root, request.param)}/card_txns.parquet")
    alarms = [(r.card_id, r.seq, r.ts, r.alarm_type) for r in R.all_alarms(df).collect()]
    return df, {r.seq: r for r in df.collect()}, alarms


def test_cases(archive):
    df, txns, alarms = archive
    owners = {}
    for seq in sorted(txns):
        if txns[seq].user_id is not None:
            owners[txns[seq].card_id] = txns[seq].user_id
    by_owner = {}
    for card, seq, ts, kind in sorted(alarms, key=lambda a: a[2]):
        cases = by_owner.setdefault(owners.get(card, card), [])
        if not cases or ts - cases[-1][-1][2] > dt.timedelta(minutes=30):
            cases.append([])
        cases[-1].append((card, seq, ts, kind))
    expected = {}
    for owner, cases in by_owner.items():
        for case in cases:
            risky = {seq for _, seq, _, kind in case if kind.startswith("AMOUNT")}
            expected[owner, case[0][2]] = (case[-1][2], len(case), len({a[1] for a in case}), sorted({a[0] for a in case}),
                                           sorted({a[3] for a in case}), sum(txns[s].amount or 0 for s in risky))
    found = {(r.owner, r.first_ts): tuple(r)[2:] for r in review.fraud_cases(df).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row[:-1] == expected[key][:-1] and math.isclose(row[-1], expected[key][-1], abs_tol=1e-6)


def test_areas(archive):
    df, txns, alarms = archive
    firsts = {}
    for card, seq, _, kind in sorted(alarms, key=lambda a: a[1], reverse=True):
        if kind == "IMPOSSIBLE_TRAVEL":
            firsts[card] = seq
    areas = {}
    for seq, t in txns.items():
        lat, lon = t.location.lat, t.location.lon
        if lat is not None and lon is not None:
            exposed, clean = areas.setdefault((math.floor(lat), math.floor(-180 if lon == 180 else lon)), (set(), set()))
            if t.card_id not in firsts:
                clean.add(t.card_id)
            elif seq < firsts[t.card_id]:
                exposed.add(t.card_id)
    expected = {k: (len(e), len(c), len(e) / (len(e) + len(c)) if e or c else None) for k, (e, c) in areas.items()}
    assert {(r.area_lat, r.area_lon): tuple(r)[2:] for r in review.compromise_areas(df).collect()} == expected


def test_event_order(spark, archive):
    df, txns, alarms = archive
    # The same transactions numbered in the order they happened.
    happened = sorted(txns.values(), key=lambda t: (t.card_id, t.ts, t.seq))
    renumbered = spark.createDataFrame([(i, *tuple(t)[1:]) for i, t in enumerate(happened)], df.schema)
    corrected = {(happened[r.seq].seq, r.alarm_type) for r in R.all_alarms(renumbered).collect()}
    arrived = {(seq, kind) for _, seq, _, kind in alarms}
    found = review.order_differences(R.all_alarms(df), review.alarms_in_event_order(df)).collect()
    assert {(r.seq, r.alarm_type) for r in found if r.verdict == "false"} == arrived - corrected
    assert {(r.seq, r.alarm_type) for r in found if r.verdict == "missed"} == corrected - arrived
    assert len(found) == len(arrived ^ corrected)
