"""Cross-entropy difference between a target and a background language model.

Both models are class-based bigram models, smoothed alike: the target model counts the
documents marked as good, the background model all documents. Each of the most frequent
words is a class of its own; all other words share a class, within which every one has its own
probability. A document's score is the mean over its words of the target's loss less the
background's; the lower it is, the more the document reads like the target.

The number of classes is fixed, so the table of losses that every task holds has a fixed size
too. Of the other words, the most frequent ones are sent to the tasks and the rest are joined,
so every word counts however many there are. Counts are taken over all documents.

Null and empty texts have no words and a null score. Equal rows get equal scores.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import hashed_words, stored

#: Words that are classes of their own, besides the class of all others.
VOCABULARY = 2047
#: How many counts the unigram model weighs in the bigram model.
PRIOR = 20.0
#: So many ids of good documents are sent to every task; more are joined by a shuffle of the texts.
MAX_SENT_IDS = 2_000_000
#: So many of the other words are sent to every task; the rest are joined.
MAX_SENT_WORDS = 1_000_000
#: Losses of other words are multiples of this, so that their sums don't depend on the order.
_STEP = 2.0 ** -20


def text_words(text: str | None) -> np.ndarray:
    """The hash of each word; only A-Z are lower-cased."""
    return hashed_words((text or "").encode("utf-8", "surrogatepass"))[2].view(np.int64)


def places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each word stands in the sorted ``known``, counted from 1; 0 if it doesn't."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[place] == words, place + 1, 0)


def _counted(parts: list[np.ndarray], good: pd.Series, name: str) -> pd.DataFrame:
    """How often each value occurs in the good and in all documents of a batch."""
    marks = good.to_numpy(dtype=bool).repeat([len(p) for p in parts])
    place, values = pd.factorize(np.concatenate([np.zeros(0, np.int64), *parts]))
    return pd.DataFrame({name: values, "target": np.bincount(place[marks], minlength=len(values)),
                         "background": np.bincount(place, minlength=len(values))})


def _summed(counts: DataFrame, name: str) -> DataFrame:
    return counts.groupBy(name).agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, target, background): how often each word occurs in good and in all documents."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _counted([text_words(t) for t in frame["text"]], frame["good"], "word")
    return _summed(docs.select("text", "good").mapInPandas(run, "word long, target long, background long"), "word")


def word_classes(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The words' classes, after the 0 that starts every text; 0 is any other word."""
    return np.concatenate([[0], places(words, vocabulary)])


def pair_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(pair, target, background): how often each two classes follow each other in good and in all documents."""
    size = len(vocabulary) + 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            classes = (word_classes(text_words(t), vocabulary) for t in frame["text"])
            yield _counted([c[:-1] * size + c[1:] for c in classes], frame["good"], "pair")
    return _summed(docs.select("text", "good").mapInPandas(run, "pair int, target long, background long"), "pair")


def row_differences(counts: np.ndarray, usual: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """The target's loss less the background's for each class that can follow one class.

    ``counts`` holds how often each class did so, ``usual`` each class's share of all
    words, both with a row for the target and one for the background.
    """
    share = (counts + prior * usual) / (counts.sum(axis=1, keepdims=True) + prior)
    return (np.log(share[1]) - np.log(share[0])).astype(np.float32)


def class_differences(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The target's loss less the background's for each pair of classes.

    The rows of the table are made on the executors; the driver gets the finished table,
    whose size the vocabulary's fixes.
    """
    size = len(vocabulary) + 1
    pairs = stored(pair_counts(docs, vocabulary), "word-pairs")
    usual = np.ones((2, size))
    for row in pairs.groupBy((F.col("pair") % size).alias("second")).agg(F.sum("target"), F.sum("background")).collect():
        usual[:, row[0]] += row[1:]
    usual /= usual.sum(axis=1, keepdims=True)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, size))
        counts[:, frame["pair"] % size] = frame[["target", "background"]].to_numpy().T
        return pd.DataFrame({"first": frame["pair"][:1] // size, "differences": [row_differences(counts, usual).tobytes()]})
    table = np.tile(row_differences(np.zeros((2, size)), usual), (size, 1))
    firsts = pairs.groupBy(F.floor(F.col("pair") / size)).applyInPandas(run, "first int, differences binary")
    for row in firsts.collect():
        table[row["first"]] = np.frombuffer(row["differences"], dtype=np.float32)
    return table


def other_differences(others: DataFrame) -> DataFrame:
    """(word, background, difference): the target's loss less the background's for each word within the class of others.

    The background's shares weigh as many counts in the target model as there are such words.
    """
    target, background, words = others.agg(F.sum("target"), F.sum("background"), F.count("*")).first()
    usual = F.col("background") / F.lit(float(background or 1))
    share = (F.col("target") + words * usual) / F.lit(float((target or 0) + words or 1))
    return others.select("word", "background", (F.round((F.log(usual) - F.log(share)) / _STEP) * _STEP).alias("difference"))


def score_documents(docs: DataFrame, vocabulary: np.ndarray, table: np.ndarray, others: DataFrame) -> DataFrame:
    """doc_id, n_words and loss_difference, the mean difference over the document's words."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    all_sent = others.count() <= MAX_SENT_WORDS
    frequent = others if all_sent else others.orderBy(F.desc("background"), "word").limit(MAX_SENT_WORDS)
    sent = frequent.select("word", "difference").toArrow()
    words, differences = (sent.column(i).to_numpy() for i in range(2))
    order = np.argsort(words)
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, table, words[order], np.append(0.0, differences[order])))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, table, known, differences = shared.value
        for frame in frames:
            scores = []
            for text in frame["text"]:
                words = text_words(text)
                classes = word_classes(words, vocabulary)
                place = places(words[classes[1:] == 0], known)
                scores.append((len(words), int((place == 0).sum()), float(
                    table[classes[:-1], classes[1:]].sum(dtype=np.float64)), float(differences[place].sum())))
            yield pd.concat([frame[["doc_id", "text_key"]], pd.DataFrame(
                scores, columns=["n_words", "n_rare", "classes", "others"], index=frame.index)], axis=1)
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInPandas(run, f"doc_id {kind}, text_key long, n_words long, n_rare long, classes double, others double")
    rare = F.lit(0.0)
    if not all_sent:
        scored = scored.join(rare_differences(rows, shared, others), "text_key", "left")
        # Equal texts were added up, each with the same words.
        rare = F.coalesce(F.col("rare") / F.col("n") * F.col("n_rare"), F.lit(0.0))
    total = F.col("classes") + (F.col("others") + rare)
    return scored.select("doc_id", "n_words", F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("loss_difference"))


def rare_differences(rows: DataFrame, shared, others: DataFrame) -> DataFrame:
    """(text_key, rare, n): the summed differences and the number of the words that were not sent to the tasks."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, _, known, _ = shared.value
        for frame in frames:
            parts = [text_words(text) for text in frame["text"]]
            keys, words = frame["text_key"].to_numpy().repeat([len(p) for p in parts]), np.concatenate(parts)
            rare = (places(words, vocabulary) == 0) & (places(words, known) == 0)
            yield pd.DataFrame({"text_key": keys[rare], "word": words[rare]})
    return (rows.select("text_key", "text").mapInPandas(run, "text_key long, word long").join(others, "word")
            .groupBy("text_key").agg(F.sum("difference").alias("rare"), F.count("*").alias("n")))


def cross_entropy_difference(docs: DataFrame, good: DataFrame) -> DataFrame:
    """Scores of all documents; ``good`` (doc_id) names those that the target model learns from."""
    marks = stored(good.select("doc_id").distinct().withColumn("good", F.lit(True)), "good-ids")
    if marks.count() <= MAX_SENT_IDS:
        marks = F.broadcast(marks)
    marked = stored(docs.select("doc_id", "text").join(marks, "doc_id", "left")
                    .select("text", F.coalesce("good", F.lit(False)).alias("good")), "marked-documents")
    counts = stored(word_counts(marked), "word-counts")
    top = counts.orderBy(F.desc("background"), "word").limit(VOCABULARY).collect()
    vocabulary = np.sort(np.array([row["word"] for row in top], dtype=np.int64))
    if top:
        last = top[-1]
        counts = counts.where((F.col("background") < last["background"]) | (
            (F.col("background") == last["background"]) & (F.col("word") > last["word"])))
    others = stored(other_differences(counts), "other-words")
    return score_documents(docs, vocabulary, class_differences(marked, vocabulary), others)
