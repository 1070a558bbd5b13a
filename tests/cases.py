"""Hand-built card histories that pin down each rule's boundary behaviour.

Each case is one card. Unless a case says otherwise the amount is 100, the
limit 1000, the place (0, 0), and rows are one day apart. ``B`` is the
amounts 90, 110 repeated six times (mean 100, sample deviation 10.4447).
Expected hits are (row number from 1, alarm type).
"""

from __future__ import annotations

import datetime as dt

LIMIT, ZSCORE, BURST, TRAVEL, PLACE = (
    "AMOUNT_LIMIT_EXCEEDED", "AMOUNT_ZSCORE_ANOMALY", "HIGH_FREQUENCY_TRANSACTIONS",
    "IMPOSSIBLE_TRAVEL", "UNUSUAL_LOCATION")

B = [90.0, 110.0] * 6
DAY = 86_400.0


def _rows(amounts=None, seconds=None, points=None, lats=None):
    n = len(amounts or seconds or points or lats)
    amounts = amounts or [100.0] * n
    seconds = seconds if seconds is not None else [i * DAY for i in range(n)]
    if lats is not None:
        points = [(lat, 0.0) for lat in lats]
    points = points or [(0.0, 0.0)] * n
    return [dict(amount=a, seconds=s, lat=p[0], lon=p[1])
            for a, s, p in zip(amounts, seconds, points)]


CASES = {
    "L1": (_rows(amounts=[1000.0, 1000.01]), {(2, LIMIT)}),
    "Z1": (_rows(amounts=B + [142.0]), {(13, ZSCORE)}),
    "Z2": (_rows(amounts=B + [141.0]), set()),
    "Z3": (_rows(amounts=B + [58.0]), {(13, ZSCORE)}),
    "Z4": (_rows(amounts=B[:11] + [900.0]), set()),
    "Z5": (_rows(amounts=[100.0] * 12 + [900.0]), set()),
    "Z6": (_rows(amounts=[94.0, 106.0] + [100.0] * 17 + [108.0]), set()),
    "Z7": (_rows(amounts=B + [200.0, 200.0]), {(13, ZSCORE)}),
    "Z8": (_rows(amounts=[900.0] + [90.0, 110.0] * 15 + [200.0]), {(32, ZSCORE)}),
    "X1": (_rows(amounts=B + [1500.0]), {(13, LIMIT), (13, ZSCORE)}),
    "F1": (_rows(seconds=[0, 1, 2, 3, 10]), {(5, BURST)}),
    "F2": (_rows(seconds=[0, 1, 2, 3, 10.000001]), set()),
    "F3": (_rows(seconds=list(range(10))), {(5, BURST), (10, BURST)}),
    "F4": (_rows(seconds=[100, 101, 102, 103, 0]), {(5, BURST)}),
    "V1": (_rows(seconds=[0, 300], points=[(0, 0), (0, 1)]), {(2, TRAVEL)}),
    "V2": (_rows(seconds=[0, 600], points=[(0, 0), (0, 1)]), set()),
    "V3": (_rows(seconds=[0, 0], points=[(0, 0), (0, 90)]), set()),
    "V4": (_rows(seconds=[0, 3600, 7200], points=[(0, 0), (0, 90), (0, 0)]),
           {(2, TRAVEL), (3, TRAVEL)}),
    "V5": (_rows(seconds=[300, 0], points=[(0, 0), (0, 1)]), {(2, TRAVEL)}),
    "V6": (_rows(seconds=[0, 3600], points=[(0, 179.9), (0, -179.9)]), set()),
    "N1": (_rows(lats=[0, 0, 10]), set()),
    "N2": (_rows(lats=[0] * 3 + [10] * 4), {(4, PLACE), (5, PLACE), (6, PLACE)}),
    "N3": (_rows(lats=[0, 0, 0, 0.44, 0.45]), {(5, PLACE)}),
    "N4": (_rows(lats=[0, 0.8, 0.44, 0.44, 0.8]), {(5, PLACE)}),
    "N5": (_rows(lats=list(range(0, 21, 2)) + [0, 0, 40]), set()),
    "N6": (_rows(lats=[0] * 3 + [x for x in range(2, 19, 2) for _ in (0, 1)] + [40] * 5),
           {(r, PLACE) for r in range(4, 27)}),
}

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def archive_rows():
    """All cases as archive rows (``card_txns`` layout); seq grows within each card."""
    out = []
    seq = 0
    for case, (rows, _) in CASES.items():
        for r in rows:
            seq += 1
            out.append((seq, case, "USER_1", (float(r["lat"]), float(r["lon"])), r["amount"],
                        LIMIT_VALUE, EPOCH + dt.timedelta(seconds=r["seconds"]), False, "NONE"))
    return out


LIMIT_VALUE = 1000.0

ARCHIVE_DDL = ("seq bigint, card_id string, user_id string, "
               "location struct<lat:double,lon:double>, amount double, card_limit double, "
               "ts timestamp, is_anomaly boolean, anomaly_type string")


def expected_hits():
    """Expected (card, row number, type) over all cases."""
    return {(case, row, kind) for case, (_, hits) in CASES.items() for row, kind in hits}


def row_numbers(rows):
    """Map seq to (card, row number) for ``archive_rows()`` output."""
    out, count = {}, {}
    for r in rows:
        count[r[1]] = count.get(r[1], 0) + 1
        out[r[0]] = (r[1], count[r[1]])
    return out
