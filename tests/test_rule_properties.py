"""Property tests: random small card histories, Spark rules against the replay model."""

from __future__ import annotations

import datetime as dt

from compare import close
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from model import run_model

from cardsentry.operators import rules as R

EPOCH = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
DDL = ("seq bigint, card_id string, user_id string, location struct<lat:double,lon:double>, "
       "amount double, card_limit double, ts timestamp, is_anomaly boolean, anomaly_type string")

# Places close together and far apart, so places are shared, learnt and evicted.
POINTS = [(0.0, 0.0), (0.3, 0.0), (0.44, 0.0), (1.0, 0.0), (10.0, 10.0), (-45.0, 179.9),
          (-45.0, -179.9), (60.0, 30.0)]

row = st.tuples(
    st.sampled_from(["A", "B", "b ", "C"]),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(POINTS),
    st.one_of(st.none(), st.sampled_from([0.0, 50.0, 100.0, 100.0, 250.0, 999.99, 1000.0,
                                          5000.0])),
    st.one_of(st.none(), st.just(1000.0)),
    st.booleans(),
)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_random_histories_match_model(spark, rows):
    records, model_rows = [], []
    for i, (card, secs, point, amount, limit, copy) in enumerate(rows):
        seq = 1000 + i
        ts = EPOCH + dt.timedelta(seconds=secs * 2.5)
        rec = (seq, card, "USER_1", point, amount, limit, ts, False, "NONE")
        records.extend([rec, rec] if copy else [rec])
        model_rows.append(dict(seq=seq, card_id=card, ts_us=int(secs * 2.5 * 1_000_000)
                               + int(EPOCH.timestamp()) * 1_000_000,
                               lat=point[0], lon=point[1], amount=amount, card_limit=limit))
    archive = spark.createDataFrame(records, DDL)
    alarms, per_row, _ = run_model(model_rows)
    got = {(r.seq, r.alarm_type): r for r in R.all_alarms(archive).collect()}
    assert set(got) == {(s, t) for s, t, _ in alarms}
    for seq, kind, details in alarms:
        for name, value in details.items():
            tol = 0.0100001 if kind in ("AMOUNT_ZSCORE_ANOMALY", "IMPOSSIBLE_TRAVEL") else 1e-9
            assert close(got[(seq, kind)][name], value, tol), (seq, kind, name)
    counts = {r.seq: r.recent_count for r in R.recent_activity(archive).collect()}
    assert counts == {s: f["recent_count"] for s, f in per_row.items()}
