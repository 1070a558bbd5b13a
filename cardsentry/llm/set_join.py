"""Documents that share most of their word shingles, by a token-group matrix.

A document is the set of its word shingles; two documents link when their sets' Jaccard
similarity reaches a threshold. All links between different sets are found, none by chance:

1. Equal sets become one. What no other set has can't be shared, so sets with too many shingles
   of their own are left out; a fixed part of all shingles shows that for most sets. The
   shingles of the others are put in one order, those in the fewest sets first, and of each
   set only the leading shingles are listed that a linked set must share.
2. Similar sets are gathered into groups: each set is compared with the foremost set of each
   leading shingle, and what links is one group.
3. The token-group matrix holds the union of each group's leading shingles, each with the most
   shingles that a member has from there on. That bounds how much a set can share with any
   member of a group; only groups whose bound reaches the threshold are opened, and the set is
   compared with those members that can still reach it. A set never meets its own group, so
   large families of near copies are not compared pair by pair.

Null and blank texts have no shingles and link with nothing; a text with fewer words than a
shingle has one, the whole of it. Repeated rows are copies. A null id stays null, and a class
is named by the smallest id that is not. Without documents the result is empty. Other columns
are ignored. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import hashed_words, mixed, stored
from cardsentry.llm.components import connected_components

SHINGLE_WORDS = 3
MIN_PERCENT = 90
_SAMPLED = 5  # one shingle in so many, chosen by its hash, tells whether a set can link at all
_SPARE = 50  # leading lists are longer than they must be by one and this part of the set, which sharpens the bounds
_PAIRS_A_PART = 500
_MAX_SENT_IDS = 2_000_000


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different word shingles of a text; only A-Z are lower-cased."""
    words = hashed_words(text)[2]
    if not len(words):
        return np.empty(0, dtype=np.int64)
    width = min(shingle_words, len(words))
    last = len(words) - width + 1
    shingles = words[:last]
    for i in range(1, width):
        shingles = mixed(shingles) + words[i:last + i]
    hashes = np.sort(shingles.view(np.int64))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    return [shingle_hashes(t or b"", shingle_words) for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def shingle_sets(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(digest, shingles): the set of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, shingle_words)
            yield pa.RecordBatch.from_arrays([_digests(sets), pa.array(sets, pa.list_(pa.int64()))], ["digest", "shingles"])
    return texts.select("text").mapInArrow(run, "digest binary, shingles array<long>")


def sampled_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a number for each row, the size and digest of its set, and those of its shingles that are sampled."""
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int32()),
                 _digests(sets), pa.array([s[s % _SAMPLED == 0] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "row", "n", "digest", "sample"])
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, row long, n int, digest binary, sample array<long>")


def sets_that_may_link(sampled: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(digest, row, doc_id, n): the first row of each different set, without sets that have too much of their own."""
    firsts = (sampled.where("n > 0").groupBy("digest").agg(F.min(F.struct("row", "doc_id", "n")).alias("first"))
              .select(F.xxhash64("digest").alias("key"), "digest", "first.*"))
    own = (sampled.select(F.xxhash64("digest").alias("key"), F.explode("sample").alias("shingle"))
           .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
           .groupBy("key").agg(F.count("*").alias("own")))
    others = F.col("n") - F.coalesce("own", F.lit(0))
    return firsts.join(own, "key", "left").where(others * 100 >= F.col("n") * percent).select("digest", "row", "doc_id", "n")


def leading_shingles(sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(a, n, place, shingle): of each of the ``sets`` (row, shingles) the leading shingles, those in the
    fewest sets first: enough that linked sets have some in common. A set's own shingles take places, but no rows."""
    held = sets.select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = held.join(common, "shingle").groupBy("row", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
    n, own = F.col("n"), F.col("n") - F.size("common")
    length = n - F.ceil(n * percent / F.lit(100.0) - 1e-6) + 2 + F.floor(n / _SPARE)
    return (ordered.select("row", "n", own.alias("own"),
                           F.slice("common", 1, F.greatest(length - own, F.lit(0)).cast("int")).alias("leading"))
            .select(F.col("row").alias("a"), "n", "own", F.posexplode("leading").alias("at", "entry"))
            .select("a", "n", (F.col("own") + F.col("at")).alias("place"), "entry.shingle"))


def _shared_at_least(a: Column | str, b: Column | str, percent: int) -> Column:
    """Shingles that sets of these sizes share at least when they link."""
    sizes = (F.col(a) if isinstance(a, str) else a) + (F.col(b) if isinstance(b, str) else b)
    return F.ceil(sizes.cast("long") * percent / F.lit(100.0 + percent) - 1e-6)


def _sets_of(firsts: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(row, shingles) for the rows in ``firsts``, from the texts of those documents only."""
    ids = firsts.select(F.col("doc_id").alias("id")).distinct()
    if firsts.count() <= _MAX_SENT_IDS:  # a few dozen megabytes; beyond that the texts are shuffled
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return (shingle_sets(texts, shingle_words).join(firsts.select("digest", "row"), "digest")
            .dropDuplicates(["row"]).select("row", "shingles"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: row numbers) whose ``sets`` (row, shingles) reach the similarity.

    Many pairs can have the same ``b``; they are dealt over parts of a fixed size.
    """
    parts = (F.floor(F.col("n") / _PAIRS_A_PART) + 1).cast("int")
    frequent = pairs.groupBy("b").agg(F.count("*").alias("n")).select("b", parts.alias("parts"))
    second = (sets.select(F.col("row").alias("b"), F.col("shingles").alias("of_b")).join(frequent, "b")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    dealt = pairs.join(frequent, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part"))
    both = dealt.join(second, ["b", "part"]).join(
        sets.select(F.col("row").alias("a"), F.col("shingles").alias("of_a")), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    sizes = F.size("of_a") + F.size("of_b")
    return both.where(shared * 100 >= (sizes - shared) * percent).select("a", "b")


def _can_reach(n: str, place: str, other_n: str, other_place: str, percent: int) -> Column:
    """Whether sets whose first common shingle stands at these places can share enough."""
    return F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place)) >= _shared_at_least(n, other_n, percent)


def _common_leading(n: Column, other_n: Column, percent: int) -> Column:
    """Leading shingles that linked sets of these sizes have in common at least: the others can't hold all they share."""
    def beyond(size: Column) -> Column:
        return F.greatest(F.ceil(size * percent / F.lit(100.0) - 1e-6) - 2 - F.floor(size / _SPARE), F.lit(0))
    return _shared_at_least(n, other_n, percent) - F.greatest(beyond(n), beyond(other_n))


def set_links(docs: DataFrame, sampled: DataFrame, shingle_words: int = SHINGLE_WORDS,
              percent: int = MIN_PERCENT) -> DataFrame:
    """(a, b): links between different sets, enough to connect all that are linked directly or through others."""
    sets = stored(_sets_of(stored(sets_that_may_link(sampled, percent), "sets-that-may-link"), docs, shingle_words),
                  "shingle-sets")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidate-pairs")
        rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
        return stored(linked(pairs, stored(sets.join(rows, "row", "left_semi"), "compared-sets"), percent), "set-links")

    entries = stored(leading_shingles(sets, percent), "leading-shingles")
    foremost = (entries.groupBy("shingle").agg(F.min(F.struct("place", "n", "a")).alias("first"), F.count("*").alias("held"))
                .where("held > 1").select("shingle", F.col("first.a").alias("b"), F.col("first.n").alias("b_n"),
                                          F.col("first.place").alias("b_place")))
    shared = stored(entries.join(foremost, "shingle"), "shared-shingles")
    first_links = compared(shared.where("a <> b").groupBy("a", "b", "n").agg(
        F.count("*").alias("met"), F.max(_can_reach("n", "place", "b_n", "b_place", percent)).alias("reach"))
        .where(F.col("reach") & (F.col("met") > F.col("n") / _SPARE)).select("a", "b"))
    groups = connected_components(first_links).toDF("a", "group")
    placed = stored(shared.select("shingle", "a", "n", "place").join(groups, "a", "left")
                    .withColumn("group", F.coalesce("group", "a")), "grouped-shingles")
    matrix = placed.groupBy("shingle", F.col("group").alias("other")).agg(
        F.max(F.col("n") - F.col("place")).alias("rest"), F.max("n").alias("largest"))
    # The smaller set asks. It must meet the group early in its list, and then often enough.
    least = _shared_at_least("n", "n", percent)
    met = stored(placed.where(F.col("n") - F.col("place") >= least).join(matrix, "shingle")
                 .where((F.col("group") != F.col("other")) & (F.col("largest") >= F.col("n")) & (F.col("rest") >= least))
                 .select("a", "other").distinct(), "met-groups")
    largest = F.least(F.max("largest"), F.floor(F.col("n") * 100 / percent))
    qualifying = (placed.select("a", "n", "shingle").join(met, "a").join(matrix, ["shingle", "other"])
                  .groupBy("a", "n", "other").agg(F.count("*").alias("met"), largest.alias("largest"))
                  .where(F.col("met") >= _common_leading(F.col("n"), F.col("largest"), percent)).select("a", "other"))
    members = placed.select("shingle", F.col("group").alias("other"), F.col("a").alias("b"), F.col("n").alias("b_n"))
    opened = (placed.select("a", "n", "shingle").join(qualifying, "a").join(members, ["shingle", "other"])
              .where("b_n >= n").groupBy("a", "b", "n", "b_n").agg(F.count("*").alias("met"))
              .where(F.col("met") >= _common_leading(F.col("n"), F.col("b_n"), percent)))
    return first_links.union(compared(opened.select("a", "b")))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked directly or through others share the smallest of their ids."""
    sampled = stored(sampled_sets(docs, shingle_words), "sampled-sets")
    classes = connected_components(set_links(docs, sampled, shingle_words, percent)).toDF("row", "class")
    firsts = sampled.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"))
    named = stored(firsts.join(classes, "row", "left").withColumn("class", F.coalesce("class", "row")), "set-classes")
    ids = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(ids, "class").select("digest", "component_id")
    return sampled.join(by_set, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
