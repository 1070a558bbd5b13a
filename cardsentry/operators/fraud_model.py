"""A model of how likely a transaction is fraudulent, learnt from the source's labels.

Each transaction is described by itself and by its card's earlier transactions, with the same
columns that the rules look at. A random forest is trained on the labelled part, written, and
read back wherever new transactions are to be scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators import rules as R

FEATURES = ["amount", "card_limit", "of_limit", "n", "prev_mean", "of_mean", "z", "distance_km", "elapsed_seconds",
            "speed_kmh", "recent_count", "frequent_count", "at_unusual_place"]
_MISSING = -1.0
_LARGEST = 1e12
_STEPS = 1 << 16


def _number(value: Column) -> Column:
    """A finite number: missing values are told apart from all others, which are not negative, but for the z-score."""
    value = value.cast("double")
    return F.when(value.isNull() | F.isnan(value), _MISSING).otherwise(
        F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), value)))


def transaction_features(card_txns: DataFrame) -> DataFrame:
    """(seq, card_id, is_anomaly, features...): one row per seq, from nothing later than the transaction."""
    scored = R.scored_transactions(card_txns, keep=["distance_km", "elapsed_seconds", "is_anomaly"])
    columns = {name: F.col(name) for name in FEATURES if name in scored.columns} | {
        "of_limit": F.try_divide("amount", "card_limit"), "of_mean": F.try_divide("amount", "prev_mean"),
        "z": F.abs("z"), "at_unusual_place": F.col("place_alarm").cast("int")}
    return scored.select("seq", "card_id", "is_anomaly", *[_number(columns[name]).alias(name) for name in FEATURES])


def seq_at_rank(rows: DataFrame, rank: int) -> int | None:
    """The ``rank``-th smallest seq, counted from 0, or None if there are not so many rows.

    Counts rows in ranges of seq and looks closer at the range that holds the rank, so that
    no more than a fixed number of counts is ever gathered.
    """
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return None
    while True:
        width = (high - low) // _STEPS + 1
        step = F.expr(f"(seq - {low}L) div {width}L").alias("step")
        counts = rows.where(F.col("seq").between(low, high)).groupBy(step).count().collect()
        for index, n in sorted(counts):
            if rank < n:
                break
            rank -= n
        else:
            return None
        low, high = low + index * width, min(high, low + (index + 1) * width - 1)
        if width == 1:
            return low


def train(labelled: DataFrame, path: str, trees: int = 40, depth: int = 8, seed: int = 1) -> bool:
    """Train on rows with features and ``is_anomaly`` and write the model to ``path``.

    Rows without a label are left out. Returns False, and writes nothing, unless both labels occur.
    """
    known = labelled.where(F.col("is_anomaly").isNotNull()).select(
        *FEATURES, F.col("is_anomaly").cast("double").alias("label"))
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return False
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed)
    PipelineModel([vectors, forest.fit(vectors.transform(known))]).write().save(path)
    return True


def score(rows: DataFrame, path: str) -> DataFrame:
    """(seq, card_id, score): rows with features, scored from 0 to 1 by the model written to ``path``."""
    scored = PipelineModel.load(path).transform(rows.drop("is_anomaly"))
    return scored.select("seq", "card_id", vector_to_array("probability")[1].alias("score"))
