"""The fraud model finds labelled transactions and never looks at the labels it is to predict."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardsentry.operators import fraud_model as M
from cardsentry.plans import jobs


def write_archive(archive, path):
    archive.write.parquet(f"{path}/card_txns.parquet")
    return str(path)


def test_scores_find_fraud_and_do_not_depend_on_later_labels(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    scores = {r.seq: r.score for r in jobs.train_fraud_model(spark, folder).collect()}
    archive = spark.read.parquet(f"{folder}/card_txns.parquet")
    labels = {r.seq: r.is_anomaly for r in archive.select("seq", "is_anomaly").collect()}
    assert sorted(scores) == sorted(labels)[len(labels) * 7 // 10:]
    assert all(0 <= s <= 1 for s in scores.values())
    ranked = sorted((-s, seq) for seq, s in scores.items() if labels[seq] is not None)
    frauds = sum(labels[seq] for _, seq in ranked)
    assert frauds >= 100 and 2 * sum(labels[seq] for _, seq in ranked[:frauds]) >= frauds

    later = F.col("seq") >= min(scores)
    changed = archive.withColumn("is_anomaly", F.when(later, F.lit(None)).otherwise(F.col("is_anomaly"))).withColumn(
        "anomaly_type", F.when(later, F.lit("NONE")).otherwise(F.col("anomaly_type")))
    again = {r.seq: r.score for r in jobs.train_fraud_model(spark, write_archive(changed, tmp_path)).collect()}
    assert again == scores


def test_without_both_labels_scores_are_null(spark, data_root, tmp_path):
    archive = spark.read.parquet(f"{data_root}/sf0.001/card_txns.parquet").withColumn("is_anomaly", F.lit(False))
    rows = jobs.train_fraud_model(spark, write_archive(archive, tmp_path / "one")).collect()
    assert rows and all(r.score is None for r in rows)
    assert jobs.train_fraud_model(spark, write_archive(archive.limit(0), tmp_path / "none")).count() == 0


def test_ranks_of_seqs(spark):
    rng = random.Random(3)
    values = sorted({rng.randrange(1 << 60) for _ in range(200)} | set(range(50)))
    rows = spark.createDataFrame([(v,) for v in values], "seq long")
    for rank in (0, 49, 50, 137, len(values) - 1):
        assert M.seq_at_rank(rows, rank) == values[rank]
    assert M.seq_at_rank(rows, len(values)) is None and M.seq_at_rank(rows.limit(0), 0) is None
