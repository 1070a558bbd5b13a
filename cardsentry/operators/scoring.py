"""Per-transaction scoring: every rule's inputs and outcome in one pass.

The plan shuffles the transactions once, by card. A window over each card in
arrival order (``seq``) yields the z-score history and the previous point;
the ordered fold (:mod:`cardsentry.operators.fold`) then adds the burst and
place outcomes on the same partitioning and order, so no second exchange or
sort is needed. Alarms are produced from this table by one ``inline`` of the
five possible hits, not by a union that would rescan the input five times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import haversine_km, round2
from cardsentry.operators import card_state as K
from cardsentry.operators.fold import fold_rows


# Columns that fix the order of a card's transactions: arrival position.
ORDER = ("seq",)


# Columns a card's window is partitioned by; chunked plans add "chunk".
CARD = ("card_id",)


def _card_window(order: tuple[str, ...] = ORDER, partition: tuple[str, ...] = CARD):
    return Window.partitionBy(*partition).orderBy(*order)


def normalize_card_txns(card_txns: DataFrame, by_card: bool = True) -> DataFrame:
    """Typed archive rows to the scoring layout, one row per seq."""
    return normalize_transactions(
        card_txns.select(
            "seq", "card_id", "user_id",
            F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
            "amount", "card_limit", "ts", "is_anomaly", "anomaly_type",
        ), by_card=by_card)


def normalize_transactions(txns: DataFrame, keep: tuple[str, ...] = (), by_card: bool = True) -> DataFrame:
    """Flat transactions (lat/lon columns) to the scoring layout, one row per seq.

    Missing amounts and limits count as 0 and event times become epoch
    microseconds (``ts_us``). Rows with equal seq are identical copies and have the
    same card, so they are removed after the shuffle by card and in the order by seq that
    the rules need anyway: side by side, without a table of all rows in memory. Without
    ``by_card`` they are removed wherever they meet, which spreads a very busy card that is
    to be split. ``keep`` names further columns to carry.
    """
    rows = txns.select(
        "seq", "card_id", "user_id", "lat", "lon",
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("card_limit", F.lit(0.0)).alias("card_limit"),
        F.unix_micros("ts").alias("ts_us"),
        "is_anomaly", "anomaly_type", *keep,
    )
    if not by_card:
        return rows.distinct()
    copies = Window.partitionBy("card_id", "seq").orderBy("seq")
    return (rows.repartition("card_id").withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))


def with_history(txns: DataFrame, order: tuple[str, ...] = ORDER,
                 partition: tuple[str, ...] = CARD) -> DataFrame:
    """Add n, prev_mean, prev_std and z over the card's previous 30 amounts.

    The history is the bounded frame of at most 30 earlier rows. Sums run left
    to right, and a history of equal amounts has deviation exactly 0, so float
    noise can never make a constant history look dispersed.
    """
    w = _card_window(order, partition).rowsBetween(-K.ZSCORE_WINDOW, -1)
    hist = F.col("_history")
    n = F.col("n")
    mean = F.col("prev_mean")
    std = F.col("prev_std")
    total = F.aggregate(hist, F.lit(0.0), lambda acc, x: acc + x)
    squares = F.aggregate(hist, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return (
        txns.withColumn("_history", F.collect_list("amount").over(w))
        .withColumn("n", F.size(hist).cast("int"))
        .withColumn("prev_mean", F.when(n > 0, F.try_divide(total, n.cast("double"))))
        .withColumn("prev_std", F.when(
            n >= 2,
            F.when(F.array_min(hist) == F.array_max(hist), F.lit(0.0))
            .otherwise(F.sqrt(F.try_divide(squares, (n - 1).cast("double"))))))
        .withColumn("z", F.when(std > 0, F.try_divide(F.col("amount") - mean, std)))
        .drop("_history")
    )


def with_legs(txns: DataFrame, order: tuple[str, ...] = ORDER,
              partition: tuple[str, ...] = CARD) -> DataFrame:
    """Add the previous point and the leg from it: distance, elapsed time, speed."""
    w = _card_window(order, partition)
    prev = txns.select(
        "*",
        F.lag("ts_us").over(w).alias("prev_ts_us"),
        F.lag("lat").over(w).alias("prev_lat"),
        F.lag("lon").over(w).alias("prev_lon"),
    )
    elapsed = F.abs(F.col("ts_us") - F.col("prev_ts_us")) / F.lit(1_000_000.0)
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    leg = prev.select("*", dist.alias("distance_km"), elapsed.alias("elapsed_seconds"))
    speed = F.when(F.col("elapsed_seconds") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("distance_km"), F.col("elapsed_seconds") / F.lit(3600.0)))
    return leg.withColumn("speed_kmh", speed)


def windowed(txns: DataFrame, features, rows_per_chunk: int | None = None) -> DataFrame:
    """Apply bounded-lookback window features, splitting very busy cards exactly.

    ``features`` maps a DataFrame and a window partitioning to a DataFrame
    (``with_history``, ``with_legs``). With ``rows_per_chunk``, cards with more
    rows are cut into chunks scored in parallel, each with a halo of the rows
    before it; the halo rows are dropped afterwards.
    """
    if rows_per_chunk is None:
        return features(txns, CARD)
    from cardsentry.operators.skew import chunk_cards

    chunked = chunk_cards(txns, rows_per_chunk)
    return features(chunked, ("card_id", "chunk")).filter(~F.col("is_halo")).drop(
        "chunk", "is_halo")


def with_lateness(txns: DataFrame, order: tuple[str, ...] = ORDER) -> DataFrame:
    """Add lateness_seconds: how far ts lies before the card's latest earlier ts."""
    w = _card_window(order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("ts_us").over(w)
    return txns.withColumn(
        "lateness_seconds",
        F.when(F.col("ts_us") < latest, (latest - F.col("ts_us")) / F.lit(1_000_000.0)))


# Columns the alarm builders read from a scored row.
HIT_INPUTS = ["card_id", "seq", "ts_us", "lat", "lon", "amount", "card_limit", "n", "prev_mean",
              "prev_std", "z", "prev_lat", "prev_lon", "speed_kmh"]


def score(txns: DataFrame, lateness: bool = False, keep: list[str] | None = None,
          order: tuple[str, ...] = ORDER) -> DataFrame:
    """All rule inputs and outcomes per transaction (output of a normalize_* function).

    Only the columns the alarms need, plus ``keep``, travel through the
    Python fold. ``order`` names the columns that order a card's rows.
    """
    scored = with_legs(with_history(txns, order), order)
    cols = HIT_INPUTS + (["lateness_seconds"] if lateness else []) + list(keep or [])
    cols += [c for c in order if c not in cols]
    if lateness:
        scored = with_lateness(scored, order)
    # The window leaves rows partitioned by card and sorted by (card, order);
    # the explicit sort states what the fold relies on and is elided by the planner.
    return fold_rows(scored.select(*cols).sortWithinPartitions("card_id", *order))


def _typed_null(name: str) -> Column:
    dtype = dict(S.DETAIL_COLUMNS)[name]
    return F.lit(None).cast(dtype)


def alarm_envelope(condition: Column, alarm_type: str, details: dict[str, Column]) -> Column:
    """A rule hit in the common alarm shape, or null when ``condition`` is false.

    The envelope is the triggering transaction's card, seq and event time plus
    the type; ``details`` fills that type's detail columns and every other
    detail column is a typed null.
    """
    fields = [F.col("card_id").alias("card_id"), F.col("seq").alias("seq"),
              F.lit(alarm_type).alias("alarm_type"), F.timestamp_micros("ts_us").alias("ts")]
    for name, dtype in S.DETAIL_COLUMNS:
        value = details.get(name)
        fields.append((value.cast(dtype) if value is not None else _typed_null(name)).alias(name))
    return F.when(condition, F.struct(*fields))


def limit_hit() -> Column:
    return alarm_envelope(F.col("amount") > F.col("card_limit"), S.LIMIT_EXCEEDED, {
        "attempted_amount": F.col("amount"),
        "available_limit": F.col("card_limit"),
    })


def zscore_fires(threshold: float = K.ZSCORE_THRESHOLD) -> Column:
    return F.coalesce((F.col("n") >= K.ZSCORE_MIN_HISTORY) & (F.col("prev_std") > 0)
                      & (F.abs(F.col("z")) > threshold), F.lit(False))


def zscore_hit() -> Column:
    return alarm_envelope(zscore_fires(), S.AMOUNT_ZSCORE, {
        "amount": round2(F.col("amount")),
        "window_mean": round2(F.col("prev_mean")),
        "window_std": round2(F.col("prev_std")),
        "z_score": round2(F.col("z")),
        "window_size": F.col("n"),
    })


def burst_hit() -> Column:
    return alarm_envelope(F.col("burst_alarm"), S.HIGH_FREQUENCY, {
        "transaction_count": F.col("recent_count"),
        "time_window_seconds": F.lit(K.BURST_WINDOW_SECONDS),
    })


def travel_fires(max_speed_kmh: float = K.MAX_SPEED_KMH) -> Column:
    return F.coalesce(F.col("speed_kmh") > max_speed_kmh, F.lit(False))


def travel_hit() -> Column:
    return alarm_envelope(travel_fires(), S.IMPOSSIBLE_TRAVEL, {
        "speed_kmh": round2(F.col("speed_kmh")),
        "prev_lat": F.col("prev_lat"),
        "prev_lon": F.col("prev_lon"),
        "cur_lat": F.col("lat"),
        "cur_lon": F.col("lon"),
    })


def place_hit() -> Column:
    return alarm_envelope(F.col("place_alarm"), S.UNUSUAL_LOCATION, {
        "cur_lat": F.col("lat"),
        "cur_lon": F.col("lon"),
        "frequent_locations": F.col("frequent_count"),
        "note": F.lit(S.UNUSUAL_LOCATION_NOTE),
    })


ALL_HITS = (limit_hit, zscore_hit, burst_hit, travel_hit, place_hit)


def hits_array(hits=ALL_HITS) -> Column:
    """Array of the alarms a scored row raises (nulls removed)."""
    return F.filter(F.array(*[h() for h in hits]), lambda x: x.isNotNull())


def explode_alarms(scored: DataFrame, hits=ALL_HITS, extra: list[str] | None = None) -> DataFrame:
    """One row per alarm raised by a scored transaction, in the common alarm layout."""
    keep = [F.col(c) for c in (extra or [])]
    return scored.select(F.inline(hits_array(hits)), *keep)
