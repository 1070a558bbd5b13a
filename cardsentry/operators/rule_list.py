"""Fraud detection with a list of rules of one's own.

A :class:`Rule` looks at a card's transactions one at a time, in ``seq`` order, and may keep
a state for each card. Any list of rules, built-in ones and others, runs in one pass behind one
shuffle by card, and the same list runs as a stream (:mod:`cardsentry.streaming.rule_stream`).
Each rule only sees its own state, so its alarms depend neither on the other rules nor on
their order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schemas as S
from cardsentry.functions import round2
from cardsentry.operators import card_state as K
from cardsentry.operators.card_state import CardState

ROUNDED = {"amount", "window_mean", "window_std", "z_score", "speed_kmh"}


class Transaction(NamedTuple):
    card_id: str
    seq: int
    ts_us: int
    lat: float
    lon: float
    amount: float
    card_limit: float


class Rule:
    """One fraud rule. Subclasses set ``alarm_type`` and define ``score``."""

    alarm_type: str
    #: Detail columns beyond those of the built-in rules, with their Spark types.
    columns: dict[str, T.DataType] = {}

    def start(self) -> Any:
        """The state of a card without transactions."""
        return None

    def score(self, state: Any, txn: Transaction) -> tuple[Any, dict[str, Any] | None]:
        """The state after a transaction, and the alarm's details if it raises one."""
        raise NotImplementedError

    def save(self, state: Any) -> Any:
        """The state as JSON values, for streams; ``load`` turns them back."""
        return state

    def load(self, saved: Any) -> Any:
        return saved


class _CardRule(Rule):
    """A built-in rule; its state is the part of a card's state that it uses."""

    def start(self) -> CardState:
        return CardState()

    def save(self, state: CardState) -> dict[str, Any]:
        return {name: value for name, value in state.to_row().items() if value not in (None, [])}

    def load(self, saved: dict[str, Any]) -> CardState:
        names = CardState().to_row()
        return CardState.from_row(*[saved.get(name) for name in names])


class LimitExceeded(Rule):
    alarm_type = S.LIMIT_EXCEEDED

    def score(self, state, txn):
        over = txn.amount > txn.card_limit
        return state, {"attempted_amount": txn.amount, "available_limit": txn.card_limit} if over else None


class AmountZscore(_CardRule):
    alarm_type = S.AMOUNT_ZSCORE

    def __init__(self, threshold: float = K.ZSCORE_THRESHOLD) -> None:
        self.threshold = threshold

    def score(self, state, txn):
        n, mean, std, z = state.zscore(txn.amount)
        if n < K.ZSCORE_MIN_HISTORY or not std or abs(z) <= self.threshold:
            return state, None
        return state, {"amount": txn.amount, "window_mean": mean, "window_std": std, "z_score": z, "window_size": n}


class HighFrequency(_CardRule):
    alarm_type = S.HIGH_FREQUENCY

    def score(self, state, txn):
        count = state.burst(txn.ts_us)
        return state, ({"transaction_count": count, "time_window_seconds": K.BURST_WINDOW_SECONDS}
                       if count > K.BURST_MAX_TRANSACTIONS else None)


class ImpossibleTravel(_CardRule):
    alarm_type = S.IMPOSSIBLE_TRAVEL

    def __init__(self, max_speed_kmh: float = K.MAX_SPEED_KMH) -> None:
        self.max_speed_kmh = max_speed_kmh

    def score(self, state, txn):
        leg = state.travel(txn.ts_us, txn.lat, txn.lon)
        if leg is None or leg[2] <= self.max_speed_kmh:
            return state, None
        return state, {"speed_kmh": leg[2], "prev_lat": leg[3], "prev_lon": leg[4], "cur_lat": txn.lat, "cur_lon": txn.lon}


class UnusualLocation(_CardRule):
    alarm_type = S.UNUSUAL_LOCATION

    def score(self, state, txn):
        frequent, far = state.visit(txn.lat, txn.lon)
        return state, ({"cur_lat": txn.lat, "cur_lon": txn.lon, "frequent_locations": frequent,
                        "note": S.UNUSUAL_LOCATION_NOTE} if far else None)


class RepeatedTransaction(Rule):
    """The card's previous transaction over again, as after a retry of the sender."""

    alarm_type = "REPEATED_TRANSACTION"
    columns = {"previous_seq": T.LongType()}

    def score(self, state, txn):
        now = [txn.ts_us, txn.lat, txn.lon, txn.amount]
        repeats = state is not None and state[1] == now
        return [txn.seq, now], {"previous_seq": state[0]} if repeats else None


BUILT_IN = (LimitExceeded(), AmountZscore(), HighFrequency(), ImpossibleTravel(), UnusualLocation())


def added_columns(rules: Sequence[Rule]) -> dict[str, T.DataType]:
    return {name: kind for rule in rules for name, kind in rule.columns.items()}


def hit_schema(rules: Sequence[Rule]) -> T.StructType:
    """Unrounded alarms of these rules, times in microseconds."""
    fields = [("card_id", T.StringType()), ("seq", T.LongType()), ("alarm_type", T.StringType()),
              ("ts_us", T.LongType()), *S.DETAIL_COLUMNS, *added_columns(rules).items()]
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


class CardScorer:
    """The states of one card under a list of rules."""

    def __init__(self, rules: Sequence[Rule], saved: dict[str, Any] | None = None) -> None:
        self.rules = rules
        self.saved = saved or {}
        self.states = [r.load(self.saved[r.alarm_type]) if r.alarm_type in self.saved else r.start() for r in rules]

    def score(self, txn: Transaction) -> Iterator[dict[str, Any]]:
        for i, rule in enumerate(self.rules):
            self.states[i], details = rule.score(self.states[i], txn)
            if details is not None:
                yield {"card_id": txn.card_id, "seq": txn.seq, "alarm_type": rule.alarm_type, "ts_us": txn.ts_us, **details}

    def save(self) -> dict[str, Any]:
        """The states by alarm type; those of rules that no longer run are kept as they were."""
        return self.saved | {r.alarm_type: r.save(s) for r, s in zip(self.rules, self.states, strict=True)}


def transactions(rows: pd.DataFrame) -> Iterator[Transaction]:
    return map(Transaction._make, zip(*[rows[name].tolist() for name in Transaction._fields], strict=True))


def hits_frame(hits: list[dict[str, Any]], names: list[str]) -> pd.DataFrame:
    # Objects keep large whole numbers exact beside missing ones.
    return pd.DataFrame([[hit.get(name) for name in names] for hit in hits], columns=names, dtype=object)


def finish_hits(raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Raw hits in the alarm layout, followed by the columns that added rules bring."""
    details = [round2(F.col(name)).alias(name) if name in ROUNDED else F.col(name) for name in S.DETAIL_NAMES]
    return raw.select("card_id", "seq", "alarm_type", F.timestamp_micros("ts_us").alias("ts"), *details,
                      *added_columns(rules))


def check_rules(rules: Sequence[Rule]) -> tuple[Rule, ...]:
    """The rules, if no two share an alarm type and none renames a common column."""
    types = [r.alarm_type for r in rules]
    clashing = set(added_columns(rules)) & set(S.ALARM_COLUMNS)
    if len(set(types)) < len(types) or clashing:
        raise ValueError(f"rules need different alarm types and columns of their own: {types}, {sorted(clashing)}")
    return tuple(rules)


def alarms_of_rules(txns: DataFrame, rules: Sequence[Rule] = BUILT_IN) -> DataFrame:
    """The alarms of ``rules`` on normalized transactions, each seq once.

    Spark deals and sorts the rows by card; a card's rows stream past its states, so memory
    does not grow with its history.
    """
    rules = check_rules(rules)
    schema = hit_schema(rules)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        card, scorer = None, None
        for frame in frames:
            hits = []
            for txn in transactions(frame):
                if scorer is None or txn.card_id != card:
                    card, scorer = txn.card_id, CardScorer(rules)
                hits.extend(scorer.score(txn))
            if hits:
                yield hits_frame(hits, schema.names)

    ordered = txns.select(*Transaction._fields).repartition("card_id").sortWithinPartitions("card_id", "seq")
    return finish_hits(ordered.mapInPandas(run, schema), rules)
