"""The five fraud rules and the per-card features behind them.

Each function takes the transaction archive as read (``card_txns`` layout:
``seq``, ``card_id``, ``user_id``, ``location{lat,lon}``, ``amount``,
``card_limit``, ``ts``, labels) and returns a DataFrame; nothing is collected.
Rows with equal ``seq`` are one transaction, cards are compared exactly as
stored, and a card's transactions are taken in ``seq`` (arrival) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.operators import scoring as SC
from cardsentry.operators.fold import burst_rows, fold_rows, sorted_by_card
from cardsentry.operators.place_chunks import scored_chunks
from cardsentry.operators.resume import resume_states
from cardsentry.operators.skew import (DEFAULT_ROWS_PER_CHUNK, assign_chunks, burst_segments, busy_cards,
                                       chunk_size)

LIMIT_COLUMNS = ["card_id", "seq", "ts", "attempted_amount", "available_limit"]
ZSCORE_COLUMNS = ["card_id", "seq", "ts", "amount", "window_mean", "window_std", "z_score",
                  "window_size"]
BURST_COLUMNS = ["card_id", "seq", "ts", "transaction_count", "time_window_seconds"]
TRAVEL_COLUMNS = ["card_id", "seq", "ts", "speed_kmh", "prev_lat", "prev_lon", "cur_lat",
                  "cur_lon"]
PLACE_COLUMNS = ["card_id", "seq", "ts", "cur_lat", "cur_lon", "frequent_locations", "note"]


def _places(card_txns: DataFrame, rows_per_chunk: int | None) -> DataFrame:
    size = chunk_size(card_txns, rows_per_chunk)
    txns = SC.normalize_card_txns(card_txns, by_card=size is None).select("card_id", "seq", "ts_us", "lat", "lon")
    if size is None:
        return fold_rows(sorted_by_card(txns))
    rows, busy = assign_chunks(txns, size)
    busy = F.broadcast(busy.select("card_id"))
    columns = [*txns.columns, "frequent_count", "place_alarm"]
    others = fold_rows(sorted_by_card(rows.join(busy, "card_id", "left_anti")))
    split, _ = scored_chunks(rows.join(busy, "card_id", "left_semi"))
    return others.select(*columns).unionByName(split.select(*columns))


def limit_exceeded(card_txns: DataFrame) -> DataFrame:
    """Transactions whose amount is strictly above the card limit (missing values as 0).

    Stateless: the filter runs before the dedup, so only hits are shuffled.
    """
    over = card_txns.filter(
        F.coalesce(F.col("amount"), F.lit(0.0)) > F.coalesce(F.col("card_limit"), F.lit(0.0)))
    return SC.explode_alarms(SC.normalize_card_txns(over), [SC.limit_hit]).select(LIMIT_COLUMNS)


def _windowed(card_txns: DataFrame, features, rows_per_chunk: int | None) -> DataFrame:
    size = chunk_size(card_txns, rows_per_chunk)
    return SC.windowed(SC.normalize_card_txns(card_txns, by_card=size is None),
                       lambda df, part: features(df, partition=part), size)


def _history(card_txns: DataFrame, rows_per_chunk):
    return _windowed(card_txns, SC.with_history, rows_per_chunk)


def _legs(card_txns: DataFrame, rows_per_chunk):
    return _windowed(card_txns, SC.with_legs, rows_per_chunk)


def amount_zscore(card_txns: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK
                  ) -> DataFrame:
    """Amounts more than 4 sample deviations from the mean of the previous 30 (12 needed).

    Very busy cards are split into chunks with halos (see ``skew``), so no card
    has to be windowed in a single task.
    """
    scored = _history(card_txns, rows_per_chunk)
    return SC.explode_alarms(scored, [SC.zscore_hit]).select(ZSCORE_COLUMNS)


def _bursts(card_txns: DataFrame, rows_per_chunk):
    size = chunk_size(card_txns, rows_per_chunk)
    txns = SC.normalize_card_txns(card_txns, by_card=size is None).select("card_id", "seq", "ts_us")
    if size is None:
        return burst_rows(txns.withColumn("segment", F.lit(0).cast("long")))
    return burst_rows(burst_segments(txns, size))


def high_frequency(card_txns: DataFrame,
                   rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """More than 4 transactions within 10 s; the count starts afresh after each alarm.

    Very busy cards are cut where a transaction comes more than 10 s after all
    earlier ones of the card (the buffer is empty there whatever came before),
    and the pieces are scored in parallel.
    """
    return SC.explode_alarms(_bursts(card_txns, rows_per_chunk), [SC.burst_hit]).select(
        BURST_COLUMNS)


def impossible_travel(card_txns: DataFrame,
                      rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Implied speed from the previous transaction above 1000 km/h (busy cards split)."""
    scored = _legs(card_txns, rows_per_chunk)
    return SC.explode_alarms(scored, [SC.travel_hit]).select(TRAVEL_COLUMNS)


def unusual_location(card_txns: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """More than 50 km from every frequent place (3+ visits) the card has learnt.

    Very busy cards are scored in chunks side by side (see ``place_chunks``).
    """
    return SC.explode_alarms(_places(card_txns, rows_per_chunk), [SC.place_hit]).select(PLACE_COLUMNS)


def scored_transactions(card_txns: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every archive transaction with all five rules' inputs and outcomes."""
    return SC.score(SC.normalize_card_txns(card_txns), keep=keep)


def all_alarms(card_txns: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """All five rules over the archive, merged: one row per alarm, no de-duplication.

    Cards are scored in one pass for all rules. Only very busy ones are scored rule by rule,
    since each rule has its own way of splitting a card.
    """
    size = chunk_size(card_txns, rows_per_chunk)
    if size is None:
        return SC.explode_alarms(scored_transactions(card_txns)).select(S.ALARM_COLUMNS)
    busy = F.broadcast(busy_cards(card_txns, size))
    alarms = SC.explode_alarms(scored_transactions(card_txns.join(busy, "card_id", "left_anti")))
    split = card_txns.join(busy, "card_id", "left_semi")
    for scored, hit in [(SC.normalize_card_txns(split, by_card=False), SC.limit_hit),
                        (_history(split, size), SC.zscore_hit), (_bursts(split, size), SC.burst_hit),
                        (_legs(split, size), SC.travel_hit), (_places(split, size), SC.place_hit)]:
        alarms = alarms.unionByName(SC.explode_alarms(scored, [hit]))
    return alarms.select(S.ALARM_COLUMNS)


def alarms_from_transactions(txns: DataFrame, lateness: bool = False,
                             rows_per_chunk: int | None = None) -> DataFrame:
    """All five rules over flat transactions (``lat``/``lon`` columns), e.g. decoded messages.

    With ``rows_per_chunk``, very busy cards are split as in :func:`all_alarms`, which reads
    the transactions several times: store them first. Lateness is not given then.
    """
    if not lateness and chunk_size(txns, rows_per_chunk) is not None:
        return all_alarms(txns.withColumn("location", F.struct("lat", "lon")), rows_per_chunk)
    scored = SC.score(SC.normalize_transactions(txns), lateness=lateness)
    extra = ["lateness_seconds"] if lateness else None
    return SC.explode_alarms(scored, extra=extra)


def rolling_amount_stats(card_txns: DataFrame,
                         rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per transaction: count, mean, deviation and z of the previous 30 amounts, unrounded."""
    scored = _history(card_txns, rows_per_chunk)
    return scored.select("card_id", "seq", "n", "prev_mean", "prev_std", "z")


def travel_legs(card_txns: DataFrame,
                rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per transaction: distance, elapsed seconds and speed since the previous one."""
    scored = _legs(card_txns, rows_per_chunk)
    return scored.select("card_id", "seq", "distance_km", "elapsed_seconds", "speed_kmh")


def recent_activity(card_txns: DataFrame,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per transaction: the burst buffer size after adding it, and whether it alarms."""
    return _bursts(card_txns, rows_per_chunk).select(
        "card_id", "seq", "recent_count", F.col("burst_alarm").alias("alarm"))


def card_states(txns: DataFrame) -> DataFrame:
    """Full rule state per card after its last transaction (scoring layout input).

    Holds the places themselves, not only their number, so that detection
    can resume from it with the same results as replaying the history.
    """
    return resume_states(txns, None)


def card_rule_state(card_txns: DataFrame) -> DataFrame:
    """Snapshot of each card's rule state after its last archive transaction."""
    return card_states(SC.normalize_card_txns(card_txns))


def known_locations(card_txns: DataFrame, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each card's remembered places, in list order, with their visit counts (busy cards split)."""
    size = chunk_size(card_txns, rows_per_chunk)
    busy = None if size is None else F.broadcast(busy_cards(card_txns, size))
    others = card_txns if busy is None else card_txns.join(busy, "card_id", "left_anti")
    places = card_rule_state(others).select("card_id", "places")
    if busy is not None:
        txns = SC.normalize_card_txns(card_txns.join(busy, "card_id", "left_semi"), by_card=False)
        rows, _ = assign_chunks(txns.select("card_id", "seq", "lat", "lon"), size)
        places = places.unionByName(scored_chunks(rows)[1])
    return places.select("card_id", F.posexplode("places").alias("pos", "place")).select(
        "card_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("place.lat").alias("lat"),
        F.col("place.lon").alias("lon"),
        F.col("place.visits").alias("visits"),
    )


def multi_rule_transactions(card_txns: DataFrame) -> DataFrame:
    """Transactions that fire two or more different rules, with their sorted types.

    Each rule fires at most once per transaction, so the types of one scored
    row are already distinct; no grouping or shuffle is needed.
    """
    types = F.transform(SC.hits_array(), lambda h: h["alarm_type"])
    scored = scored_transactions(card_txns).select(
        "card_id", "seq", F.array_sort(types).alias("alarm_types"))
    return (scored.withColumn("alarm_count", F.size("alarm_types").cast("int"))
            .filter(F.col("alarm_count") >= 2))


def label_alarm_agreement(card_txns: DataFrame) -> DataFrame:
    """Cross-count of the source's anomaly labels against the alarm types raised."""
    types = F.transform(SC.hits_array(), lambda h: h["alarm_type"])
    per_txn = scored_transactions(card_txns, keep=["anomaly_type"]).select(
        F.coalesce(F.col("anomaly_type"), F.lit("NONE")).alias("label"),
        F.when(F.size(types) == 0, F.array(F.lit("NO_ALARM"))).otherwise(types).alias("types"),
    )
    return (per_txn.select("label", F.explode("types").alias("alarm_type"))
            .groupBy("label", "alarm_type").agg(F.count(F.lit(1)).alias("transactions")))

