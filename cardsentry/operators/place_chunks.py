"""The place rule for very busy cards, scored in chunks side by side.

What a card's places are at some transaction depends on its whole history. So each chunk is
scored from a guess of the places it starts with: those that the card had after its first
chunk, later corrected by what the chunks before it added. A chunk's outcome stands once its
guess equals the places that the chunk before it really ends with; the others are scored again
from the corrected guess. Every repetition settles at least one more chunk of each card, and
most settle together, because a card keeps its frequent places. Results equal an unsplit pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.card_state import MAX_PLACES, PLACE_RADIUS_KM, CardState, _place, haversine_km
from cardsentry.operators.fold import FOLD_ROW_FIELDS
from cardsentry.session import fresh_work_dir

CHUNK = ["card_id", "chunk"]
_RUNS = "card_id string, chunk long, start string, end string, due boolean"


def _stored(df: DataFrame) -> DataFrame:
    path = f"{fresh_work_dir(df.sparkSession, 'place-chunks')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _corrected(places: list, start: list, end: list) -> list:
    """What a chunk that went from ``start`` to ``end`` would probably make of ``places``.

    Places keep their visits and get those that the chunk added. A place that the chunk had
    to learn anew, because ``start`` lacked it, counts for the one it lies near.
    """
    if sorted(places) == sorted(start):
        return end
    before, after, now = ({(lat, lon): visits for lat, lon, visits in p} for p in (start, end, places))
    guess = [[*at, visits + after.get(at, 0) - before.get(at, 0)] for at, visits in now.items()
             if at in after or at not in before]
    for at, visits in after.items():
        added = visits - before.get(at, 0)
        if at not in now and added:
            near = next((p for p in guess if haversine_km(*at, *p[:2]) <= PLACE_RADIUS_KM), None)
            if near:
                near[2] += added
            else:
                guess.append([*at, added])
    # Places of equal visits stand in the order in which they came to have them: last the one that had more before.
    return sorted(guess, key=lambda p: (p[2], now.get((p[0], p[1]), 1)))[-MAX_PLACES:]


def _next_runs(chunks: pd.DataFrame) -> pd.DataFrame:
    """One card's chunks with the places each should start from, and whether it is to be scored from them."""
    chunks = chunks.sort_values("chunk")
    places, starts, ends, due = [], [], [], []
    for start, end in zip(chunks["start"], chunks["end"]):
        # Until the first chunk is scored, no other has anything to start from.
        wait = bool(ends) and ends[0] is None
        starts.append(json.dumps(places))
        ends.append(end)
        due.append(not wait and (end is None or start != starts[-1]))
        if end is not None:
            places = json.loads(end) if not due[-1] else _corrected(places, json.loads(start), json.loads(end))
    return chunks.assign(start=starts, end=ends, due=due)


def _walk(batches: Iterator[pd.DataFrame], per_row: bool) -> Iterator[pd.DataFrame]:
    """Score sorted chunks, each after a row with its starting places: outcomes per row, or final places per chunk."""
    key = state = None

    def ended() -> tuple:
        return (*key, json.dumps([p[:3] for p in state.places]))

    for pdf in batches:
        n, ends = len(pdf), []
        frequent, alarm = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=bool)
        rows = zip(pdf["card_id"], pdf["chunk"], pdf["start"], pdf["lat"].to_numpy(np.float64), pdf["lon"].to_numpy(np.float64))
        for i, (card, chunk, start, lat, lon) in enumerate(rows):
            if start is not None:
                if key is not None:
                    ends.append(ended())
                key, state = (card, chunk), CardState()
                state.places = [_place(*p) for p in json.loads(start)]
            else:
                frequent[i], alarm[i] = state.visit(float(lat), float(lon))
        if per_row:
            yield pdf.assign(frequent_count=frequent, place_alarm=alarm)[pdf["start"].isna()].drop(columns="start")
        elif ends:
            yield pd.DataFrame(ends, columns=[*CHUNK, "end"])
    if key is not None and not per_row:
        yield pd.DataFrame([ended()], columns=[*CHUNK, "end"])


def _with_starts(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """The rows of the chunks in ``starts``, in order, after a row with their starting places."""
    # Placeholders keep whole numbers free of nulls, and so exact in pandas.
    first = starts.select(*CHUNK, "start", *[F.lit(0).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in CHUNK])
    wanted = rows.join(starts.select(*CHUNK), CHUNK, "left_semi").withColumn("start", F.lit(None).cast("string"))
    return (wanted.unionByName(first).repartition(*CHUNK)
            .sortWithinPartitions(*CHUNK, F.col("start").isNull(), "seq"))


def chunk_places(rows: DataFrame) -> DataFrame:
    """(card_id, chunk, start, end): the places, as JSON, that each chunk of ``rows`` starts and ends with."""
    not_run = F.lit(None).cast("string")
    runs = rows.select(*CHUNK).distinct().select(*CHUNK, not_run.alias("start"), not_run.alias("end"))
    while True:
        runs = _stored(runs.select(*CHUNK, "start", "end").groupBy("card_id").applyInPandas(_next_runs, _RUNS))
        due = runs.where("due")
        if due.isEmpty():
            return runs.drop("due")
        ends = _with_starts(rows.select(*CHUNK, "seq", "lat", "lon"), due).mapInPandas(
            lambda batches: _walk(batches, per_row=False), "card_id string, chunk long, end string")
        runs = runs.where("not due").select(*CHUNK, "start", "end").unionByName(
            due.select(*CHUNK, "start").join(ends, CHUNK))


def scored_chunks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (card_id, chunk, seq, lat, lon, any numbers) with the place rule's outcomes, and each card's final places."""
    rows = _stored(rows)
    runs = chunk_places(rows)
    schema = T.StructType([*rows.schema.fields, *FOLD_ROW_FIELDS[2:]])
    scored = _with_starts(rows, runs).select(*rows.columns, "start").mapInPandas(
        lambda batches: _walk(batches, per_row=True), schema)
    final = runs.groupBy("card_id").agg(F.max_by("end", "chunk").alias("end"))
    places = F.transform(F.from_json("end", "array<array<double>>"), lambda p: F.struct(
        p[0].alias("lat"), p[1].alias("lon"), p[2].cast("int").alias("visits")))
    return scored, final.select("card_id", places.alias("places"))
