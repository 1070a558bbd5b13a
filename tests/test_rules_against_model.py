"""Every rule, feature and state over whole tables equals a plain replay model."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import close
from model import run_model
from tables import folder
from cardsentry.operators import rules as R

DATASETS = ["sf0.001", "odd"]


def _model_rows(path):
    pdf = pd.read_parquet(f"{path}/card_txns.parquet")
    return [dict(seq=int(r.seq), card_id=r.card_id, ts_us=int(r.ts.value // 1000),
                 lat=float(r.location["lat"]), lon=float(r.location["lon"]),
                 amount=None if pd.isna(r.amount) else float(r.amount),
                 card_limit=None if pd.isna(r.card_limit) else float(r.card_limit))
            for r in pdf.itertuples()]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, spark, data_root):
    path = folder(data_root, request.param)
    return spark.read.parquet(f"{path}/card_txns.parquet"), run_model(_model_rows(path))


def test_alarms_match(dataset):
    archive, (alarms, _, _) = dataset
    got = {(r.seq, r.alarm_type): r.asDict() for r in R.all_alarms(archive).collect()}
    assert set(got) == {(s, t) for s, t, _ in alarms}
    for seq, kind, details in alarms:
        row = got[(seq, kind)]
        for name, value in details.items():
            tol = 0.0100001 if name in ("amount", "window_mean", "window_std", "z_score",
                                        "speed_kmh") and kind != "AMOUNT_LIMIT_EXCEEDED" else 1e-9
            assert close(row[name], value, tol), (seq, kind, name, row[name], value)


def test_features_match(dataset):
    archive, (_, per_row, _) = dataset
    stats = R.rolling_amount_stats(archive).collect()
    legs = {r.seq: r for r in R.travel_legs(archive).collect()}
    recent = {r.seq: r for r in R.recent_activity(archive).collect()}
    assert len(stats) == len(per_row) == len(legs) == len(recent)
    for s in stats:
        m = per_row[s.seq]
        assert s.n == m["n"]
        for name in ("prev_mean", "prev_std", "z"):
            assert close(s[name], m[name], 1e-9), (s.seq, name, s[name], m[name])
        for name in ("distance_km", "elapsed_seconds", "speed_kmh"):
            assert close(legs[s.seq][name], m[name], 1e-6), (s.seq, name)
        assert recent[s.seq].recent_count == m["recent_count"]
        assert recent[s.seq].alarm == (m["recent_count"] > 4)


def test_state_matches(dataset):
    archive, (_, _, states) = dataset
    got = {r.card_id: r for r in R.card_rule_state(archive).collect()}
    assert set(got) == set(states)
    for card, m in states.items():
        g = got[card]
        assert list(g.amount_history) == m["amount_history"]
        assert len(g.recent_times) == len(m["recent_times"])
        assert g.last_seq == m["last_seq"]
        assert g.place_count == len(m["places"])
        assert [(p.lat, p.lon, p.visits) for p in g.places] == m["places"]
    places = R.known_locations(archive).collect()
    assert len(places) == sum(len(m["places"]) for m in states.values())


def test_multi_rule_and_label_agreement_are_consistent(dataset):
    archive, (alarms, per_row, _) = dataset
    by_seq = {}
    for seq, kind, _ in alarms:
        by_seq.setdefault(seq, set()).add(kind)
    multi = {r.seq: (list(r.alarm_types), r.alarm_count)
             for r in R.multi_rule_transactions(archive).collect()}
    assert multi == {s: (sorted(k), len(k)) for s, k in by_seq.items() if len(k) >= 2}
    agreement = R.label_alarm_agreement(archive).collect()
    assert sum(r.transactions for r in agreement if r.alarm_type == "NO_ALARM") == \
        len(per_row) - len(by_seq)
    assert sum(r.transactions for r in agreement if r.alarm_type != "NO_ALARM") == len(alarms)
