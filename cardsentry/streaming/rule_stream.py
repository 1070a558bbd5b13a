"""A list of rules as a stream, with each card's states kept across micro-batches and restarts.

The states are stored as JSON, by alarm type. A stopped stream's states can be read with
:func:`saved_states` and handed to another detector, whose rules may have other thresholds:
what has been learnt about each card stays.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cardsentry import schemas as S
from cardsentry.operators import rule_list as RL
from cardsentry.streaming.card_rows import start_and_rows

STATES = "card_id string, states string"


def stream_alarms_of_rules(txns: DataFrame, rules: Sequence[RL.Rule] = RL.BUILT_IN,
                           start: DataFrame | None = None) -> DataFrame:
    """Alarms on a stream of normalized transactions, each seq once.

    ``start`` (card_id, states) is a stream of saved states, which cards without a state
    begin with; it must be there before the transactions. Nothing is dropped for being late.
    """
    rules = RL.check_rules(rules)
    schema = RL.hit_schema(rules)

    def step(key: tuple[str], frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        given, slices = start_and_rows(frames, "states")
        saved = state.get[0] if state.exists else given or "{}"
        scorer = RL.CardScorer(rules, json.loads(saved))
        for rows in slices:
            hits = [hit for txn in RL.transactions(rows.assign(card_id=key[0])) for hit in scorer.score(txn)]
            if hits:
                yield RL.hits_frame(hits, schema.names)
        state.update((json.dumps(scorer.save()),))

    rows = txns.select(*RL.Transaction._fields, F.lit(None).cast("string").alias("states"))
    if start is not None:
        # Zeros keep the number columns free of nulls, and so whole numbers exact.
        rows = rows.unionByName(start.select(
            "card_id", *[F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in RL.Transaction._fields[1:]], "states"))
    raw = rows.groupBy("card_id").applyInPandasWithState(
        step, schema, "states string", "append", GroupStateTimeout.NoTimeout)
    return RL.finish_hits(raw, rules)


def saved_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(card_id, states) of a stopped stream, from its checkpoint."""
    return spark.read.format("statestore").load(checkpoint).select("key.card_id", "value.groupState.states")


def start_rules(txns: DataFrame, rules: Sequence[RL.Rule], alarm_path: str, checkpoint: str,
                trigger: dict | None = None, start: DataFrame | None = None) -> StreamingQuery:
    """Append the alarms of ``rules`` on a stream of transactions to ``alarm_path``."""
    return (stream_alarms_of_rules(txns, rules, start).writeStream.format("parquet").option("path", alarm_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_alarms(spark: SparkSession, path: str, rules: Sequence[RL.Rule] = RL.BUILT_IN) -> DataFrame:
    """The alarms that :func:`start_rules` has written; no rows if there are none."""
    added = [T.StructField(name, kind) for name, kind in RL.added_columns(rules).items()]
    names = [*S.ALARM_COLUMNS, *RL.added_columns(rules)]
    return spark.read.schema(T.StructType([*S.ALARM_SCHEMA.fields, *added])).parquet(path).select(*names)
