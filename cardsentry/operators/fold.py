"""Ordered per-card fold for the rules that depend on earlier decisions.

The burst rule empties its buffer after each alarm and the place rule learns
and evicts places, so neither is a window frame. Both run here as one pass
over each card's transactions in arrival order: Spark hash-partitions by card
and sorts by (card, seq); ``mapInPandas`` then streams the sorted Arrow
batches through :class:`CardState`. Memory stays bounded by one card's state
(at most 30 amounts, 4 times and 10 places), however long a card's history is,
because rows are never gathered per card.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.card_state import BURST_MAX_TRANSACTIONS, CardState

FOLD_ROW_FIELDS = [
    T.StructField("recent_count", T.IntegerType()),
    T.StructField("burst_alarm", T.BooleanType()),
    T.StructField("frequent_count", T.IntegerType()),
    T.StructField("place_alarm", T.BooleanType()),
]

FOLD_STATE_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("amount_history", T.ArrayType(T.DoubleType())),
    T.StructField("recent_times", T.ArrayType(T.LongType())),
    T.StructField("last_seq", T.LongType()),
    T.StructField("last_ts_us", T.LongType()),
    T.StructField("last_lat", T.DoubleType()),
    T.StructField("last_lon", T.DoubleType()),
    T.StructField("place_lat", T.ArrayType(T.DoubleType())),
    T.StructField("place_lon", T.ArrayType(T.DoubleType())),
    T.StructField("place_visits", T.ArrayType(T.IntegerType())),
    T.StructField("max_ts_us", T.LongType()),
])


def _fold_rows(batches):
    """Annotate every row with the burst and place outcomes."""
    card = None
    state = None
    for pdf in batches:
        n = len(pdf)
        cards = pdf["card_id"].to_numpy(dtype=object)
        ts = pdf["ts_us"].to_numpy(dtype=np.int64)
        lat = pdf["lat"].to_numpy(dtype=np.float64)
        lon = pdf["lon"].to_numpy(dtype=np.float64)
        recent = np.empty(n, dtype=np.int32)
        frequent = np.empty(n, dtype=np.int32)
        place_alarm = np.empty(n, dtype=bool)
        for i in range(n):
            if state is None or cards[i] != card:
                card = cards[i]
                state = CardState()
            recent[i] = state.burst(int(ts[i]))
            frequent[i], place_alarm[i] = state.visit(float(lat[i]), float(lon[i]))
        yield pdf.assign(recent_count=recent, burst_alarm=recent > BURST_MAX_TRANSACTIONS,
                         frequent_count=frequent, place_alarm=place_alarm)


def _burst_rows(batches):
    """Annotate rows with the burst outcome only; the state restarts with each segment."""
    key = None
    state = None
    for pdf in batches:
        n = len(pdf)
        cards = pdf["card_id"].to_numpy(dtype=object)
        segments = pdf["segment"].to_numpy(dtype=np.int64)
        ts = pdf["ts_us"].to_numpy(dtype=np.int64)
        recent = np.empty(n, dtype=np.int32)
        for i in range(n):
            k = (cards[i], segments[i])
            if state is None or k != key:
                key = k
                state = CardState()
            recent[i] = state.burst(int(ts[i]))
        yield pdf.assign(recent_count=recent, burst_alarm=recent > BURST_MAX_TRANSACTIONS)


def burst_rows(segmented: DataFrame) -> DataFrame:
    """Burst outcome per row over ``(card_id, segment)`` pieces, scored in parallel."""
    ordered = (segmented.repartition("card_id", "segment")
               .sortWithinPartitions("card_id", "segment", "seq"))
    schema = T.StructType(list(ordered.schema.fields) + FOLD_ROW_FIELDS[:2])
    return ordered.mapInPandas(_burst_rows, schema)


def sorted_by_card(txns: DataFrame) -> DataFrame:
    """Hash-partition by card and sort each partition by (card, seq)."""
    return txns.repartition("card_id").sortWithinPartitions("card_id", "seq")


def fold_rows(ordered: DataFrame) -> DataFrame:
    """Add recent_count, burst_alarm, frequent_count and place_alarm to each row.

    ``ordered`` must hold ``card_id``, ``ts_us`` (epoch microseconds), ``lat``
    and ``lon`` and be partitioned by card and sorted by (card, seq), as
    :func:`sorted_by_card` or a window over the card in seq order leaves it.
    """
    schema = T.StructType(list(ordered.schema.fields) + FOLD_ROW_FIELDS)
    return ordered.mapInPandas(_fold_rows, schema)


def state_table(folded: DataFrame) -> DataFrame:
    """Turn raw fold output into the typed card state table."""
    return folded.select(
        "card_id",
        "amount_history",
        F.transform("recent_times", lambda t: F.timestamp_micros(t)).alias("recent_times"),
        "last_seq",
        F.timestamp_micros("last_ts_us").alias("last_ts"),
        "last_lat",
        "last_lon",
        F.size("place_visits").cast("int").alias("place_count"),
        F.arrays_zip(
            F.col("place_lat").alias("lat"),
            F.col("place_lon").alias("lon"),
            F.col("place_visits").alias("visits"),
        ).alias("places"),
        F.timestamp_micros("max_ts_us").alias("max_ts"),
    )
