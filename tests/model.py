"""Plain-Python model of the five fraud rules, used as a brute-force check.

It replays each card's transactions one by one in seq order, exactly as the
rules are specified, with no Spark involved. Rows are dicts with ``seq``,
``card_id``, ``ts_us``, ``lat``, ``lon``, ``amount`` and ``card_limit``.
"""

from __future__ import annotations

import math
from collections import defaultdict


def dist_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(a))) * 6371.0


def run_model(rows):
    """Return (alarms, per_row, final_states).

    alarms: list of (seq, alarm_type, details dict); per_row: seq -> dict of
    features; final_states: card -> dict.
    """
    by_card = defaultdict(list)
    seen = set()
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        by_card[r["card_id"]].append(r)
    alarms, per_row, states = [], {}, {}
    for card, txns in by_card.items():
        txns.sort(key=lambda r: r["seq"])
        amounts, times, places = [], [], []
        last = None
        for r in txns:
            amount = r["amount"] or 0.0
            limit = r["card_limit"] or 0.0
            feat = {}
            if amount > limit:
                alarms.append((r["seq"], "AMOUNT_LIMIT_EXCEEDED", {
                    "attempted_amount": amount, "available_limit": limit}))
            hist = amounts[-30:]
            n = len(hist)
            mean = sum(hist) / n if n else None
            if n >= 2:
                std = 0.0 if len(set(hist)) == 1 else math.sqrt(
                    sum((x - mean) ** 2 for x in hist) / (n - 1))
            else:
                std = None
            z = (amount - mean) / std if std else None
            feat.update(n=n, prev_mean=mean, prev_std=std, z=z)
            if n >= 12 and std and abs(z) > 4:
                alarms.append((r["seq"], "AMOUNT_ZSCORE_ANOMALY", {
                    "amount": amount, "window_mean": mean, "window_std": std, "z_score": z,
                    "window_size": n}))
            amounts.append(amount)
            t = r["ts_us"]
            times = [e for e in times if (t - e) <= 10_000_000] + [t]
            feat["recent_count"] = len(times)
            if len(times) > 4:
                alarms.append((r["seq"], "HIGH_FREQUENCY_TRANSACTIONS", {
                    "transaction_count": len(times), "time_window_seconds": 10.0}))
                times = []
            if last is not None:
                d = dist_km(last[1], last[2], r["lat"], r["lon"])
                el = abs(t - last[0]) / 1e6
                sp = 0.0 if el == 0 else d / (el / 3600.0)
                feat.update(distance_km=d, elapsed_seconds=el, speed_kmh=sp)
                if sp > 1000:
                    alarms.append((r["seq"], "IMPOSSIBLE_TRAVEL", {
                        "speed_kmh": sp, "prev_lat": last[1], "prev_lon": last[2],
                        "cur_lat": r["lat"], "cur_lon": r["lon"]}))
            else:
                feat.update(distance_km=None, elapsed_seconds=None, speed_kmh=None)
            last = (t, r["lat"], r["lon"])
            frequent = [p for p in places if p[2] >= 3]
            near = any(dist_km(r["lat"], r["lon"], p[0], p[1]) <= 50 for p in frequent)
            if frequent and not near:
                alarms.append((r["seq"], "UNUSUAL_LOCATION", {
                    "cur_lat": r["lat"], "cur_lon": r["lon"], "frequent_locations": len(frequent)}))
            for p in places:
                if dist_km(r["lat"], r["lon"], p[0], p[1]) <= 50:
                    p[2] += 1
                    break
            else:
                places.append([r["lat"], r["lon"], 1])
                if len(places) > 10:
                    places = sorted(places, key=lambda p: p[2])[1:]
            per_row[r["seq"]] = feat
        states[card] = {"amount_history": amounts[-30:], "recent_times": list(times),
                        "last_seq": txns[-1]["seq"], "last_ts_us": last[0],
                        "places": [tuple(p) for p in places]}
    return alarms, per_row, states
