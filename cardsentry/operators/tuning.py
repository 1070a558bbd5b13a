"""How the rules would do with other thresholds, measured against the source's labels.

Every setting changes one threshold of one rule. All settings are scored in the
same pass: the transactions are shuffled once by card, the speed and the z-score
are compared with each threshold, and the ordered fold keeps one small state per
setting of the burst and place rules. The counts are one aggregate, so only one
row of them per task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schemas as S
from cardsentry.operators import scoring as SC
from cardsentry.operators.card_state import BURST_MAX_TRANSACTIONS, CardState

# Source label that marks the anomalies each rule is meant to find.
LABELS = {
    S.AMOUNT_ZSCORE: "AMOUNT SPIKE",
    S.HIGH_FREQUENCY: "HIGH FREQUENCY",
    S.IMPOSSIBLE_TRAVEL: "LOCATION",
    S.UNUSUAL_LOCATION: "LOCATION",
}

# Z-score, burst window in seconds, speed in km/h and place radius in km to try.
DEFAULT_SETTINGS: dict[str, Sequence[float]] = {
    S.AMOUNT_ZSCORE: (3.0, 4.0, 5.0),
    S.HIGH_FREQUENCY: (5.0, 10.0, 20.0),
    S.IMPOSSIBLE_TRAVEL: (500.0, 1000.0, 2000.0),
    S.UNUSUAL_LOCATION: (25.0, 50.0, 100.0),
}


def _fold_settings(windows: Sequence[float], radii: Sequence[float]):
    """Add ``bursts`` and ``places``: per setting, whether the rule fires on the row."""
    def run(batches):
        card, started = None, False
        for pdf in batches:
            bursts = np.empty((len(pdf), len(windows)), dtype=bool)
            places = np.empty((len(pdf), len(radii)), dtype=bool)
            rows = zip(pdf["card_id"], pdf["ts_us"].tolist(), pdf["lat"].tolist(), pdf["lon"].tolist())
            for i, (row_card, ts, lat, lon) in enumerate(rows):
                if not started or row_card != card:
                    card, started = row_card, True
                    by_window = [CardState(burst_window_seconds=w) for w in windows]
                    by_radius = [CardState(place_radius_km=r) for r in radii]
                bursts[i] = [state.burst(ts) > BURST_MAX_TRANSACTIONS for state in by_window]
                places[i] = [state.visit(lat, lon)[1] for state in by_radius]
            yield pdf.assign(bursts=list(bursts), places=list(places))
    return run


def tune_thresholds(card_txns: DataFrame,
                    settings: dict[str, Sequence[float]] | None = None) -> DataFrame:
    """Alarms, hits, precision and recall of each rule and threshold over the archive.

    A hit is an alarm on a transaction that carries the rule's label. Each setting
    has a row, also without alarms; a ratio with nothing to divide by is null.
    """
    tried = {rule: tuple(float(x) for x in values)
             for rule, values in (DEFAULT_SETTINGS if settings is None else settings).items()}
    windows, radii = tried.get(S.HIGH_FREQUENCY, ()), tried.get(S.UNUSUAL_LOCATION, ())
    scored = (SC.with_legs(SC.with_history(SC.normalize_card_txns(card_txns)))
              .select("card_id", "seq", "ts_us", "lat", "lon", "n", "prev_std", "z", "speed_kmh", "anomaly_type")
              .sortWithinPartitions("card_id", "seq"))
    flags = [T.StructField(name, T.ArrayType(T.BooleanType())) for name in ("bursts", "places")]
    folded = scored.mapInPandas(_fold_settings(windows, radii), T.StructType(scored.schema.fields + flags))
    fires = {
        S.AMOUNT_ZSCORE: lambda i, x: SC.zscore_fires(x),
        S.HIGH_FREQUENCY: lambda i, x: F.col("bursts")[i],
        S.IMPOSSIBLE_TRAVEL: lambda i, x: SC.travel_fires(x),
        S.UNUSUAL_LOCATION: lambda i, x: F.col("places")[i],
    }
    counts = []
    for rule, values in tried.items():
        labelled = F.col("anomaly_type") == LABELS[rule]
        for i, value in enumerate(values):
            fired = fires[rule](i, value)
            counts.append(F.struct(
                F.lit(rule).alias("alarm_type"), F.lit(value).alias("setting"),
                F.count_if(fired).alias("alarms"), F.count_if(fired & labelled).alias("hits"),
                F.count_if(labelled).alias("labelled")))
    return folded.agg(F.array(*counts).alias("counts")).select(F.inline("counts")).select(
        "*", F.try_divide("hits", "alarms").alias("precision"), F.try_divide("hits", "labelled").alias("recall"))
