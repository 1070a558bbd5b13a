"""Per-card rule state and its step function.

The five fraud rules read a card's transactions one at a time, in arrival
order. This module holds what a card remembers between transactions and how
one transaction is scored against it and then folded into it. It is a small
per-row helper: the batch fold and the streaming detector call it from
inside Spark tasks, one card's rows at a time, after Spark has partitioned
and sorted the data by card.

All arithmetic mirrors the column expressions of the batch rules, operation
for operation, so that batch and streaming give identical values.
"""

from __future__ import annotations

import math

# Rule thresholds: z-score window and minimum history, burst window and size,
# travel speed limit, place radius, visits that make a place frequent, and the
# number of places remembered.
ZSCORE_WINDOW = 30
ZSCORE_MIN_HISTORY = 12
ZSCORE_THRESHOLD = 4.0
BURST_WINDOW_SECONDS = 10.0
BURST_MAX_TRANSACTIONS = 4
MAX_SPEED_KMH = 1000.0
PLACE_RADIUS_KM = 50.0
FREQUENT_VISITS = 3
MAX_PLACES = 10

EARTH_RADIUS_KM = 6371.0
_DEG = math.pi / 180.0


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Great-circle distance in km, the same operations as the column form."""
    phi1 = lat1 * _DEG
    phi2 = lat2 * _DEG
    s_lat = math.sin((phi2 - phi1) / 2)
    s_lon = math.sin((lon2 * _DEG - lon1 * _DEG) / 2)
    a = s_lat * s_lat + math.cos(phi1) * math.cos(phi2) * s_lon * s_lon
    root = math.sqrt(a)
    if root > 1.0:
        root = 1.0
    return 2.0 * math.asin(root) * EARTH_RADIUS_KM


def history_stats(history: list[float]) -> tuple[int, float | None, float | None]:
    """Count, mean and sample deviation of an amount history.

    Sums run left to right; a history of equal amounts has deviation exactly 0.
    """
    n = len(history)
    if n == 0:
        return 0, None, None
    total = 0.0
    for x in history:
        total += x
    mean = total / n
    if n < 2:
        return n, mean, None
    if min(history) == max(history):
        return n, mean, 0.0
    sq = 0.0
    for x in history:
        sq += (x - mean) * (x - mean)
    return n, mean, math.sqrt(sq / (n - 1))


class CardState:
    """What one card remembers: amounts, burst buffer, last point and places."""

    __slots__ = ("amounts", "times", "last_seq", "last_ts", "last_lat", "last_lon",
                 "places", "max_ts", "burst_window_us", "place_radius_km")

    def __init__(self, burst_window_seconds: float = BURST_WINDOW_SECONDS,
                 place_radius_km: float = PLACE_RADIUS_KM) -> None:
        self.burst_window_us = int(burst_window_seconds * 1_000_000)
        self.place_radius_km = place_radius_km
        self.amounts: list[float] = []
        self.times: list[int] = []
        self.last_seq: int | None = None
        self.last_ts: int | None = None
        self.last_lat: float | None = None
        self.last_lon: float | None = None
        self.places: list[list] = []
        self.max_ts: int | None = None

    def burst(self, ts_us: int) -> int:
        """Burst rule: buffer size after adding this time; empties after an alarm.

        Entries further back than the burst window are dropped first; the
        difference is signed, so entries later than a late row stay.
        """
        window = self.burst_window_us
        kept = [e for e in self.times if ts_us - e <= window]
        kept.append(ts_us)
        count = len(kept)
        self.times = [] if count > BURST_MAX_TRANSACTIONS else kept
        return count

    def visit(self, lat: float, lon: float, origin=None) -> tuple[int, bool]:
        """Place rule: score against frequent places, then learn the point.

        Returns the number of frequent places when scored and whether the
        point was farther than the radius from all of them. Each place keeps
        its radians and cosine, so a row costs one cosine plus the haversine
        terms per place, computed exactly as :func:`haversine_km` does. A place
        learnt from this point remembers ``origin``.
        """
        places = self.places
        radius = self.place_radius_km
        phi1 = lat * _DEG
        lam1 = lon * _DEG
        cos1 = math.cos(phi1)
        frequent = 0
        near_frequent = False
        match = -1
        for i, p in enumerate(places):
            s_lat = math.sin((p[3] - phi1) / 2)
            s_lon = math.sin((p[4] - lam1) / 2)
            root = math.sqrt(s_lat * s_lat + cos1 * p[5] * s_lon * s_lon)
            near = 2.0 * math.asin(1.0 if root > 1.0 else root) * EARTH_RADIUS_KM <= radius
            if p[2] >= FREQUENT_VISITS:
                frequent += 1
                near_frequent = near_frequent or near
            if near and match < 0:
                match = i
        alarm = frequent > 0 and not near_frequent
        if match >= 0:
            places[match][2] += 1
        else:
            places.append(_place(lat, lon, 1, origin))
            if len(places) > MAX_PLACES:
                places.sort(key=lambda p: p[2])
                del places[0]
        return frequent, alarm

    def frequent_origins(self) -> list:
        """The origins of the places that are frequent now, in list order."""
        return [p[6] for p in self.places if p[2] >= FREQUENT_VISITS]

    def zscore(self, amount: float) -> tuple[int, float | None, float | None, float | None]:
        """Amount rule: history size, mean, deviation and z before adding the amount."""
        n, mean, std = history_stats(self.amounts)
        z = (amount - mean) / std if std else None
        self.amounts.append(amount)
        if len(self.amounts) > ZSCORE_WINDOW:
            del self.amounts[0]
        return n, mean, std, z

    def travel(self, ts_us: int, lat: float, lon: float):
        """Travel rule: leg from the previous transaction, then remember this one.

        Returns ``(distance_km, elapsed_seconds, speed_kmh, prev_lat, prev_lon)``
        or None for the card's first transaction.
        """
        leg = None
        if self.last_ts is not None:
            dist = haversine_km(self.last_lat, self.last_lon, lat, lon)
            elapsed = abs(ts_us - self.last_ts) / 1_000_000
            speed = 0.0 if elapsed == 0 else dist / (elapsed / 3600.0)
            leg = (dist, elapsed, speed, self.last_lat, self.last_lon)
        self.last_ts, self.last_lat, self.last_lon = ts_us, lat, lon
        return leg

    def lateness_us(self, ts_us: int) -> int | None:
        """How far this time lies before the latest time seen, or None if not late."""
        late = None if self.max_ts is None or ts_us >= self.max_ts else self.max_ts - ts_us
        if self.max_ts is None or ts_us > self.max_ts:
            self.max_ts = ts_us
        return late

    def to_row(self) -> dict:
        return {
            "amount_history": list(self.amounts),
            "recent_times": list(self.times),
            "last_seq": self.last_seq,
            "last_ts_us": self.last_ts,
            "last_lat": self.last_lat,
            "last_lon": self.last_lon,
            "place_lat": [float(p[0]) for p in self.places],
            "place_lon": [float(p[1]) for p in self.places],
            "place_visits": [int(p[2]) for p in self.places],
            "max_ts_us": self.max_ts,
        }

    @classmethod
    def from_row(cls, amounts, times, last_seq, last_ts, last_lat, last_lon,
                 place_lat, place_lon, place_visits, max_ts) -> "CardState":
        st = cls()
        st.amounts = [float(x) for x in (amounts if amounts is not None else [])]
        st.times = [int(x) for x in (times if times is not None else [])]
        st.last_seq = None if _missing(last_seq) else int(last_seq)
        st.last_ts = None if _missing(last_ts) else int(last_ts)
        st.last_lat = None if _missing(last_lat) else float(last_lat)
        st.last_lon = None if _missing(last_lon) else float(last_lon)
        lats = place_lat if place_lat is not None else []
        lons = place_lon if place_lon is not None else []
        visits = place_visits if place_visits is not None else []
        st.places = [_place(float(a), float(b), int(v)) for a, b, v in zip(lats, lons, visits)]
        st.max_ts = None if _missing(max_ts) else int(max_ts)
        return st


def _place(lat: float, lon: float, visits: int, origin=None) -> list:
    """A learnt place: coordinates, visits, its radians and cosine for distances, its origin."""
    phi = lat * _DEG
    return [lat, lon, visits, phi, lon * _DEG, math.cos(phi), origin]


def _missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))
