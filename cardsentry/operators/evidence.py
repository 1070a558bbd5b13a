"""The transactions that each alarm rests on, for an analyst to confirm or dismiss it.

The limit, amount and travel rules look a fixed number of rows back, so each
transaction lists the alarms among the rows that follow it: a window over the
card, in which only the ids of alarms are gathered. The burst and place rules may
rest on transactions anywhere in the card's past; their state remembers those, and
the ordered fold gives them out with the alarm. Both read the same shuffle by card.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.operators import card_state as K
from cardsentry.operators import scoring as SC

_TXN = ["card_id", "seq", "ts_us", "stored_amount", "lat", "lon"]
_OUT = ["alarm_seq", "alarm_type", *_TXN]
_OUT_SCHEMA = ("alarm_seq long, alarm_type string, card_id string, seq long, ts_us long, "
               "stored_amount double, lat double, lon double")


def _fold_evidence(batches):
    """The rows behind each burst and place alarm; keeps only one card's state in memory."""
    card, state, recent = None, None, []
    for pdf in batches:
        found = []
        columns = [pdf[name].astype(object).where(pdf[name].notna(), None) for name in _TXN]
        for txn in zip(*columns):
            if state is None or txn[0] != card:
                card, state, recent = txn[0], K.CardState(), []
            ts, lat, lon = txn[2], txn[4], txn[5]
            recent = [t for t in recent if ts - t[2] <= state.burst_window_us] + [txn]
            if state.burst(ts) > K.BURST_MAX_TRANSACTIONS:
                found += [(txn[1], S.HIGH_FREQUENCY, *t) for t in recent]
                recent = []
            origins = state.frequent_origins()
            if state.visit(lat, lon, txn)[1]:
                found += [(txn[1], S.UNUSUAL_LOCATION, *t) for t in [txn, *origins]]
        yield pd.DataFrame(found, columns=_OUT)


def alarm_evidence(card_txns: DataFrame) -> DataFrame:
    """One row per alarm and transaction it rests on, the one that raised it included.

    Amounts are given as stored: a missing one counts as 0 in the rules but stays null here.
    """
    txns = SC.normalize_transactions(card_txns.select(
        "*", "location.lat", "location.lon", F.col("amount").alias("stored_amount")), keep=("stored_amount",))
    by_card = Window.partitionBy("card_id").orderBy("seq")

    def following(fires, rows):
        """The alarms of a rule among this row and the next ``rows``."""
        return F.collect_list(F.when(fires, F.col("seq"))).over(by_card.rowsBetween(0, rows))

    looked_back = SC.with_legs(SC.with_history(txns)).select(
        *_TXN,
        following(F.col("amount") > F.col("card_limit"), 0).alias(S.LIMIT_EXCEEDED),
        following(SC.zscore_fires(), K.ZSCORE_WINDOW).alias(S.AMOUNT_ZSCORE),
        following(SC.travel_fires(), 1).alias(S.IMPOSSIBLE_TRAVEL))

    def alarms_of(rule):
        return F.transform(rule, lambda seq: F.struct(seq.alias("alarm_seq"), F.lit(rule).alias("alarm_type")))

    alarms = F.concat(*map(alarms_of, (S.LIMIT_EXCEEDED, S.AMOUNT_ZSCORE, S.IMPOSSIBLE_TRAVEL)))
    bounded = looked_back.select(F.inline(alarms), *_TXN)
    remembered = (txns.select(*_TXN).sortWithinPartitions("card_id", "seq")
                  .mapInPandas(_fold_evidence, _OUT_SCHEMA))
    return bounded.select(*_OUT).unionByName(remembered).select(
        "alarm_seq", "alarm_type", "card_id", "seq", F.timestamp_micros("ts_us").alias("ts"),
        F.col("stored_amount").alias("amount"), "lat", "lon")
