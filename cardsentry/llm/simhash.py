"""SimHash near-duplicates, found by Golay-code fuzzy hashing.

A fingerprint's 64 bits are cut into three segments. If two fingerprints differ
in at most three bits, at least two segments differ in at most one bit. The
binary Golay code puts each 23-bit word within three bits of one codeword; a
word one bit away is then within four bits of it. So each segment gives its
nearest codeword, and up to six codewords within four bits, as keys: fingerprints
that agree on a key of two segments are compared, no other pair is.

Null and empty texts have fingerprint zero and are linked like any other. Equal
fingerprints are joined before keys are made. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored
from cardsentry.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
_GOLAY_POLYNOMIAL = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        block = hashes[i:i + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keys``, and bits with the fingerprint as a signed 64-bit number."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, shingle_words) for t in frame["text"]], dtype=np.uint64)
            yield frame[[*keys]].assign(bits=bits.view(np.int64))
    rows = docs.select(*keys, "text")
    types = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in keys)
    return rows.mapInPandas(run, f"{types}bits long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


@lru_cache
def _error_patterns() -> np.ndarray:
    """For each syndrome the errors of up to four bits that cause it, lightest first; -1 fills up."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = np.full((2048, 6), -1)
    filled = np.zeros(2048, dtype=int)
    for error, syndrome in zip(errors, _syndrome(errors), strict=True):
        table[syndrome, filled[syndrome]] = error
        filled[syndrome] += 1
    return table


def codewords_near(words: np.ndarray) -> np.ndarray:
    """Indices of the Golay codewords within four bits of each 23-bit word, nearest first; -1 fills up."""
    errors = _error_patterns()[_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def _keys(bits: pd.Series, side: int) -> pd.DataFrame:
    """Join keys of two segments: the nearest codeword of one, all near ones of the other."""
    values = bits.to_numpy().view(np.uint64)
    near = [codewords_near((values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
            for at, width in _SEGMENTS]
    parts = []
    for number, pair in enumerate(combinations(range(3), 2)):
        one, many = near[pair[side]][:, :1], near[pair[1 - side]]
        first, second = (one, many) if side == 0 else (many, one)
        keys = np.where(many < 0, -1, number << 24 | first << 12 | second)
        row, column = np.nonzero(keys >= 0)
        parts.append(pd.DataFrame({"key": keys[row, column].astype(np.int32), "bits": values[row].view(np.int64)}))
    return pd.concat(parts)


def _keyed(distinct: DataFrame, side: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _keys(frame["bits"], side)
    return distinct.select("bits").mapInPandas(run, "key int, bits long")


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of different fingerprints in ``bits`` at most ``max_bits`` (up to 3) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("three segments of the code find up to 3 differing bits")
    left, right = _keyed(distinct, 0).toDF("key", "a"), _keyed(distinct, 1).toDF("key", "b")
    return (left.join(right, "key").where((F.col("a") != F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b"))


def _first_of_groups(marked: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """(bits, first): for each fingerprint the least ``order`` among all rows of its group."""
    distinct = stored(marked.groupBy("bits").agg(F.min(order).alias("own_first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    grouped = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "own_first", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("own_first").alias("first"))
    return stored(grouped.join(smallest, "component").select("bits", "first"), "group-firsts")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by near fingerprints,
    directly or through others, share the smallest of their ids."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    return marked.join(_first_of_groups(marked, F.col("doc_id"), max_bits), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group left: the one with the smallest id.

    Rows with the same id, or with none, are told apart by their text, and equal rows
    are one. A document without an id is left only if no other of its group has one.
    """
    # The mark keeps a missing id apart from an empty one.
    key = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit(""))
    text_key = F.xxhash64("text")
    marked = stored(fingerprints(docs.select("doc_id", "text", text_key.alias("text_key")), shingle_words,
                                 ("doc_id", "text_key")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = _first_of_groups(marked, order, max_bits).select("first.*").select(
        key.alias("_key"), F.col("text_key").alias("_text_key")).distinct()
    keys = ["_key", "_text_key"]
    return (docs.withColumn("_key", key).withColumn("_text_key", text_key).join(kept, keys, "left_semi")
            .dropDuplicates(keys).drop(*keys))
