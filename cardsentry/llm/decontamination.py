"""Benchmark decontamination with a positional inverted index.

The corpus is indexed by the terms that matter: for every test window the
rarest of its terms over the whole corpus. A posting holds the document, the
position and the words around it, so the lists of a window's other terms are
intersected, each adjusted by its offset in the window, inside the posting of
the rarest one instead of in one join per term. A posting of the term ``END``
records each document's length.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
Null and empty texts have no words: such a document gets a length of 0 and no
match, such a test item has no window. Items without an id are left out. Equal
rows get equal results, one each; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import ascii_lower, stored

WINDOW = 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: No word contains a space, so this term cannot clash with one.
END = " "


def split_words(text: Column) -> Column:
    """The text's words; an empty first or last element marks a separator there."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def test_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words) for each run of ``window`` words; shorter items are one window."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    return (items.where("item_id is not null").select("item_id", words.alias("all_words"))
            .where(F.size("all_words") > 0)
            .select("item_id", "all_words", F.explode(F.sequence(
                F.lit(1), F.greatest(F.size("all_words") - window + 1, F.lit(1)))).alias("first"))
            .select("item_id", F.slice("all_words", F.col("first"), window).alias("words"))
            .distinct())


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       split_words(F.col("text")).alias("ws"))


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(words, term, offset) of each window whose terms all occur in the corpus.

    ``term`` is the one with the fewest occurrences over all documents.
    """
    places = windows.select("words").distinct().select(
        "words", F.posexplode("words").alias("offset", "term"))
    vocabulary = stored(places.select("term").distinct(), "test-terms")
    counts = (_keyed(docs).select(F.explode("ws").alias("term")).join(vocabulary, "term")
              .groupBy("term").count())
    return (places.join(counts, "term").groupBy("words")
            .agg(F.min(F.struct("count", "offset", "term")).alias("rarest"), F.count("*").alias("n"))
            .where(F.col("n") == F.size("words"))
            .select("words", "rarest.term", "rarest.offset"))


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms`` with up to ``reach`` words on either side, and each
    document's length as the position of ``END``."""
    wanted = terms.select("term").distinct().union(
        docs.sparkSession.createDataFrame([(END,)], "term string"))
    first = F.when(F.element_at("ws", 1) == "", 1).otherwise(0)
    last = F.when(F.element_at("ws", -1) == "", 1).otherwise(0)
    postings = (_keyed(docs)
                .withColumn("length", F.greatest(F.size("ws") - first - last, F.lit(0)))
                .select("*", F.posexplode(F.array_append("ws", F.lit(END))).alias("place", "term"))
                .join(stored(wanted, "index-terms"), "term"))
    start = F.greatest(F.col("place") - reach, F.lit(0))
    is_end = F.col("term") == END
    return stored(postings.select(
        "doc_id", "text_key", "term", F.when(is_end, F.col("length")).otherwise(F.col("place")).alias("position"),
        start.alias("near_from"),
        F.when(~is_end, F.slice("ws", start + 1, F.col("place") - start + 1 + reach)).alias("near")),
        "postings")


def _candidates(index: DataFrame, rarest: DataFrame) -> DataFrame:
    return (index.where(F.col("term") != END).join(rarest, "term")
            .withColumn("start", F.col("position") - F.col("offset")))


def phrase_matches(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, words) of every exact occurrence of a window."""
    inside = F.when(F.col("start") >= F.col("near_from"), F.slice(
        "near", F.greatest(F.col("start") - F.col("near_from") + 1, F.lit(1)), F.size("words")))
    return (_candidates(index, rarest).where(inside == F.col("words"))
            .select("doc_id", "text_key", "start", "words"))


def proximity_matches(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """(doc_id, text_key, position, words): all of a window's terms occur, in any
    order, within the index's reach of its rarest one."""
    return (_candidates(index, rarest).where(F.size(F.array_except("words", "near")) == 0)
            .select("doc_id", "text_key", "position", "words"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its length, the items with a window in it and the word
    spans (start, length) that they cover."""
    windows = stored(test_windows(items, window), "test-windows")
    rarest = stored(rarest_terms(docs, windows), "rarest-terms")
    index = build_index(docs, rarest, reach=window - 1)
    found = (phrase_matches(index, rarest).join(windows, "words").groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", F.size("words").alias("length"))).alias("spans"),
                  F.collect_set("item_id").alias("items")))
    lengths = index.where(F.col("term") == END).select(
        "doc_id", "text_key", F.col("position").cast("long").alias("n_words"))
    same = (lengths.doc_id.eqNullSafe(found.doc_id)) & (lengths.text_key == found.text_key)
    return lengths.join(found, same, "left").select(lengths["*"], "spans", "items")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` as counts: hit words, items found and a digest of their ids."""
    positions = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
        s["start"], s["start"] + s["length"] - 1))))
    n_hit = F.coalesce(F.size(positions), F.lit(0)).cast("long")
    ids = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return (contamination(docs, items)
            .select("doc_id", "n_words",
                    F.when(F.col("spans").isNull(), F.lit(0)).otherwise(n_hit).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, as given, in which no test window occurs."""
    bad = contamination(docs, items).where("items is not null").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return (keyed.join(bad, keyed.doc_id.eqNullSafe(bad.doc_id) & (keyed._text_key == bad.text_key), "left_anti")
            .drop("_text_key"))
