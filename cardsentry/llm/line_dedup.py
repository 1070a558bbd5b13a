"""Duplicate passages: every run of ``MIN_WORDS`` words or more that stands in more than one place.

All stretches of ``MIN_WORDS`` words are compared, wherever they begin or end in a line. So that
few rows are shuffled, a stretch travels with its anchor, the ``UNIT_WORDS`` words in it with the
smallest hash: equal stretches have equal anchors, and neighbouring ones mostly share theirs. Only
stretches whose anchor stands in several places are compared with each other. Those that are equal
are one passage; its first occurrence, by document id and then by place, is kept and the others
are marked, line by line, with their offsets in the original text.

Words are compared with A-Z in lower case and white space ignored. Null and empty texts have
no passages. Equal rows are one document. Other columns are ignored by ``passage_occurrences`` and
``repeated_lines`` and kept by ``remove_lines``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import hashed_words, range_hashes

MIN_WORDS = 50
UNIT_WORDS = 12
_PLACE = ["doc_id", "text_key", "word", "start"]
_BLOCK = 1 << 14  # offsets within a block fit in two bytes


def text_anchors(text: bytes, min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """The anchors' hashes and the first stretch of each; the hashes and offsets of all stretches of ``min_words`` words."""
    starts, _, words = hashed_words(text)
    stretches = np.arange(len(words) - min_words + 1)
    if not len(stretches):
        return [np.empty(0, np.int64)] * 4
    unit = min(UNIT_WORDS, min_words)
    at = np.arange(len(words) - unit + 1)
    units = range_hashes(words, at, at + unit)
    # Half a hash above its place: the smallest one of a stretch tells where its anchor is, the first among equals.
    smallest = (units >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, spanned = min_words - unit + 1, 1
    while spanned < width:
        step = min(spanned, width - spanned)
        smallest, spanned = np.minimum(smallest[:-step], smallest[step:]), spanned + step
    anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    offsets = np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80)[starts[stretches]] - 1
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(offsets // _BLOCK, prepend=0))
    # Stretches only meet others with an equal anchor, so half of their hash tells them apart.
    hashes = (range_hashes(words, stretches, stretches + min_words) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return [units[anchor[first]].view(np.int64), first, hashes, offsets]


def hash_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """A row for each anchor, with the first of its stretches (``word``), the hashes of them all and their offsets in a block of the text."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [text_anchors(t or b"", min_words) for t in part.column("text").cast(pa.binary()).to_pylist()]
                anchors, first, hashes, offsets = map(np.concatenate, zip(*found, strict=True))
                of_row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                before = np.cumsum([0, *[len(f[2]) for f in found]])
                begin = (first + before[of_row.to_numpy()]).astype(np.int64)
                ends = pa.array(np.append(begin, before[-1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(of_row), part.column("text_key").take(of_row), pa.array(anchors),
                     pa.array(first.astype(np.int32)), pa.array((offsets[begin] // _BLOCK).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(hashes.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array((offsets % _BLOCK).astype(np.int16)))],
                    ["doc_id", "text_key", "anchor", "word", "start", "hashes", "offsets"])
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, anchor long, word int, start int, "
                                f"hashes array<int>, offsets array<smallint>")


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each document, the ranges of words that stand elsewhere too, and where each stands first."""
    place = F.struct(*_PLACE)

    def in_several_places(rows: DataFrame, *same: str) -> DataFrame:
        equal = Window.partitionBy(*same)
        return (rows.withColumn("first", F.min(place).over(equal)).withColumn("last", F.max(place).over(equal))
                .where(F.col("first") != F.col("last")).drop("last"))

    anchors = in_several_places(hash_stretches(docs, min_words), "anchor").withColumn("from", F.col("word"))
    stretches = anchors.select("doc_id", "text_key", "anchor", "from", F.col("start").alias("block"),
                               F.posexplode(F.arrays_zip("hashes", "offsets")).alias("n", "one")).select(
        "doc_id", "text_key", "anchor", "from", F.col("one.hashes").alias("hash"), (F.col("from") + F.col("n")).alias("word"),
        (F.col("block") * _BLOCK + F.col("one.offsets")).alias("start"))
    # Stretches of one anchor overlap, so they cover all words from the first to the last one.
    ranges = in_several_places(stretches, "anchor", "hash").groupBy(
        "anchor", "doc_id", "text_key", "from", (place == F.col("first")).alias("kept")).agg(
        F.min("word").alias("word"), (F.max("word") + min_words).alias("end"), F.min_by("first", "word").alias("first"))
    return ranges.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct(
        "kept", "word", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))).alias("ranges"))


def line_parts(text: str, ranges: list[dict]) -> Iterator[tuple]:
    """Sorted ranges of words as lines and parts of lines.

    Each has its line, start and end in code points, number of words, first document and offset there, and ``kept``.
    """
    letters = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, _, _ = hashed_words(letters.tobytes())
    breaks = np.concatenate([[-1], np.flatnonzero(letters == 10), [len(letters)]])
    line = np.searchsorted(breaks, starts) - 1
    points = np.concatenate([[0], np.cumsum(letters & 0xC0 != 0x80)])
    done = {True: 0, False: 0}
    parts: list[list] = []
    for r in ranges:
        at = max(r["word"], done[r["kept"]])
        while at < r["end"]:
            stop = min(r["end"], int(np.searchsorted(line, line[at], side="right")))
            if parts and parts[-1][1] == at and parts[-1][2]["kept"] == r["kept"] and line[at - 1] == line[at]:
                parts[-1][1] = stop
            else:
                parts.append([at, stop, r])
            at = stop
        done[r["kept"]] = max(at, done[r["kept"]])
    for first, stop, r in parts:
        # A part at either end of its line takes the white space there with it.
        opens = first == 0 or line[first - 1] != line[first]
        closes = stop == len(line) or line[stop] != line[first]
        begin = breaks[line[first]] + 1 if opens else starts[first]
        end = breaks[line[first] + 1] if closes else starts[stop]
        yield (int(line[first]), int(points[begin]), int(points[end]), stop - first, r["first_doc_id"], r["first_start"], r["kept"])


def passage_occurrences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence of the passages that stand in more than one place, line by line.

    doc_id, text_key, line, start, end and n_words of each line, or part of one, and where the
    passage stands first (first_doc_id, first_start). ``kept`` tells that first
    occurrence from the ones to remove.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    @F.udf(f"array<struct<line int, start int, end int, n_words int, first_doc_id {kind}, first_start int, kept boolean>>")
    def parts(text, ranges):
        return list(line_parts(text, ranges))

    left, right = docs.select("doc_id", "text").alias("docs"), repeated_stretches(docs, min_words).alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.text_key"))
    # Ranges grow with the documents, so they are never sent to every task.
    return (left.join(right.hint("merge"), same).select("found.doc_id", "text_key", F.explode(parts("text", "ranges")).alias("part"))
            .select("doc_id", "text_key", "part.*").distinct())


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The occurrences to remove: all but the first of each passage."""
    return passage_occurrences(docs, min_words).where(~F.col("kept")).drop("kept")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the spans; a line that goes as a whole takes its line break with it."""
    for start, end in sorted(spans, reverse=True):
        if (start == 0 or text[start - 1] == "\n") and (end == len(text) or text[end] == "\n"):
            start, end = (start, end + 1) if end < len(text) else (max(start - 1, 0), end)
        text = text[:start] + text[end:]
    return text


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines and parts of lines in ``repeated``."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if g is None else without_spans(t, [(s["start"], s["end"]) for s in g])
                          for t, g in zip(texts, gone, strict=True)], dtype=object)

    marked = repeated.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("gone"))
    left, right = docs.alias("docs"), marked.alias("marked")
    same = F.col("docs.doc_id").eqNullSafe(F.col("marked.id")) & (F.xxhash64("docs.text") == F.col("marked.key"))
    return left.join(right, same, "left").select(*[
        cleaned(F.col("docs.text"), F.col("marked.gone")).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
