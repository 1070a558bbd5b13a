"""Splitting very busy cards into chunks with halos gives exactly the unsplit results."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from tables import folder

from cardsentry import schemas as S
from cardsentry.operators import place_chunks
from cardsentry.operators import rules as R
from cardsentry.operators import scoring as SC
from cardsentry.operators.card_state import CardState, _place
from cardsentry.operators.skew import chunk_cards
from cardsentry.sources.transactions import decode_transactions

FEATURES = [R.rolling_amount_stats, R.travel_legs, R.amount_zscore, R.impossible_travel,
            R.recent_activity, R.high_frequency]


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("rows_per_chunk", [3, 31, 400])
def test_chunked_features_equal_whole_cards(spark, data_root, data, rows_per_chunk):
    archive = spark.read.parquet(f"{folder(data_root, data)}/card_txns.parquet")
    for feature in FEATURES:
        whole = feature(archive, rows_per_chunk=None)
        split = feature(archive, rows_per_chunk=rows_per_chunk)
        assert_same_rows(spark_rows(split, whole.columns), spark_rows(whole), whole.columns,
                         label=f"{feature.__name__}/{rows_per_chunk}")


def test_chunked_alarms_of_decoded_messages_equal_whole_cards(spark, data_root):
    decoded = decode_transactions(spark.read.parquet(f"{folder(data_root, 'odd')}/txn_messages.parquet")).persist()
    whole = R.alarms_from_transactions(decoded).select(S.ALARM_COLUMNS)
    split = R.alarms_from_transactions(decoded, rows_per_chunk=400)
    assert_same_rows(spark_rows(split, whole.columns), spark_rows(whole), whole.columns)


def test_busy_cards_are_spread_over_chunks(spark, data_root):
    archive = spark.read.parquet(f"{folder(data_root, 'odd')}/card_txns.parquet")
    chunked = chunk_cards(SC.normalize_card_txns(archive), rows_per_chunk=50)
    per_card = {r.card_id: r.chunks for r in chunked.filter("NOT is_halo")
                .groupBy("card_id").agg(F.count_distinct("chunk").alias("chunks")).collect()}
    busiest = max(per_card, key=per_card.get)
    assert per_card[busiest] > 5
    halo = chunked.filter("is_halo").groupBy("card_id", "chunk").count().collect()
    assert halo and max(r["count"] for r in halo) <= 30
    plan = R.amount_zscore(archive, rows_per_chunk=50)._jdf.queryExecution().executedPlan()
    assert "hashpartitioning(card_id#" in plan.toString() and "chunk" in plan.toString()


def test_burst_segments_start_where_the_buffer_is_empty(spark, data_root):
    from cardsentry.operators.skew import burst_segments

    archive = spark.read.parquet(f"{folder(data_root, 'odd')}/card_txns.parquet")
    txns = SC.normalize_card_txns(archive).select("card_id", "seq", "ts_us")
    segments = burst_segments(txns, rows_per_chunk=20)
    assert segments.count() == txns.count()
    pieces = segments.groupBy("card_id").agg(F.count_distinct("segment").alias("n")).collect()
    assert max(r.n for r in pieces) > 3


@pytest.mark.parametrize("feature", [R.unusual_location, R.known_locations, R.all_alarms])
def test_place_rule_in_chunks_equals_whole_cards(spark, data_root, feature):
    archive = spark.read.parquet(f"{folder(data_root, 'odd')}/card_txns.parquet")
    whole = feature(archive, rows_per_chunk=None)
    assert_same_rows(spark_rows(feature(archive, rows_per_chunk=300), whole.columns), spark_rows(whole), whole.columns)


def visited(start, points):
    """The places after visiting the points in turn."""
    state = CardState()
    state.places = [_place(*p) for p in json.loads(start)]
    for point in points:
        state.visit(*point)
    return json.dumps([p[:3] for p in state.places])


@pytest.mark.parametrize("size", [3, 31, 400])
@pytest.mark.parametrize("moves", [False, True])
def test_guessed_places_settle_on_the_true_ones(size, moves):
    """Also for a card that moves on again and again, whose places are mostly guessed wrong at first."""
    rng = random.Random(5)
    points = [(rng.choice([10.0, 10.3, 11.0, 40.0, 10.0 + i // 40 if moves else 10.1, rng.uniform(-80, 80)]),
               float(i // 90) if moves else 5.0) for i in range(1200)]
    parts = [points[i:i + size] for i in range(0, len(points), size)]
    runs = pd.DataFrame({"card_id": "C", "chunk": range(len(parts)), "start": None, "end": None}, dtype=object)
    for _ in range(len(parts) + 1):
        runs = place_chunks._next_runs(runs)
        if not runs["due"].any():
            break
        runs["end"] = [visited(start, part) if due else end
                       for start, end, due, part in zip(runs["start"], runs["end"], runs["due"], parts)]
    assert not runs["due"].any()
    truth = "[]"
    for start, end, part in zip(runs["start"], runs["end"], parts):
        assert start == truth
        truth = visited(truth, part)
        assert end == truth
