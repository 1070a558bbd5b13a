import zlib
from collections import Counter

import pytest
from cardsentry.llm import mixing as M
from cardsentry.llm import sharding as H
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, prose


def test_raking_meets_every_target(spark):
    cells = spark.createDataFrame([("a", "en", None, 900), ("a", "de", "x", 50), ("b", "en", "x", 30), (None, "de", None, 20),
                                   ("b", "de", "x", 7)], "source string, lang string, topic string, tokens long")
    targets = {axis: M.tempered_targets(cells, axis, 0.5) for axis in M.AXES}
    raked = M.rake(cells, targets, tolerance=1e-6, max_sweeps=200)
    for axis, wanted in targets.items():
        got = {r[0]: r[1] for r in raked.groupBy(axis).agg(F.sum(F.col("tokens") * F.col("scale"))).collect()}
        assert got == {r.value: pytest.approx(r.target, rel=1e-3) for r in wanted.collect()}


def test_sample_is_repeatable_and_follows_the_probabilities(spark):
    docs = documents(spark, [prose(i, 30) for i in range(900)], "en", "big").union(
        documents(spark, [*ODD_TEXTS, *[prose(i, 30) for i in range(100)]], None, None).withColumn("doc_id", F.col("doc_id") + 5000))
    marked = M.with_probability(docs, evenness=0.5)
    assert marked.count() == docs.count() and marked.agg(F.max("_mix.probability")).first()[0] == pytest.approx(1)
    expected = marked.agg(F.sum("_mix.probability")).first()[0]
    ids = sorted(r.doc_id for r in M.sample_mixture(docs, 0.5).collect())
    assert ids == sorted(r.doc_id for r in M.sample_mixture(docs.repartition(3), 0.5).collect())
    assert abs(len(ids) - expected) < 5 * expected ** 0.5
    assert M.mixture_report(docs.limit(0)).count() == 0


def test_a_scarce_source_does_not_cost_the_others_their_text(spark):
    docs = documents(spark, [prose(i, 300) for i in range(300)], "en", "big").union(
        documents(spark, [prose(i, 300) for i in range(200)], "de", "other")).union(
        documents(spark, ["A few words."], "pl", "new"))
    marked = M.with_probability(docs, evenness=0.5)
    share = F.sum(F.col("_mix.tokens") * F.col("_mix.probability")) / F.sum("_mix.tokens")
    assert marked.agg(share).first()[0] == pytest.approx(M.KEPT_SHARE, rel=1e-3)
    p = {r.source: r[1] for r in marked.groupBy("source").agg(F.max("_mix.probability")).collect()}
    assert p["new"] == pytest.approx(1) and p["big"] < p["other"] < 1


def test_shards_grow_by_moving_rows_into_the_new_one_only(spark):
    docs = documents(spark, [*ODD_TEXTS, *[prose(i, 5) for i in range(800)]])
    docs = docs.union(docs.limit(20)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    rows = H.shard_plan(docs, 8, blocks=5).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id is not null").collect()}
    for r in rows:
        assert r.grown_shard in (r.shard, 8)
        if r.doc_id is not None:
            assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
    assert 40 < sum(r.grown_shard == 8 for r in rows) < 150
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n)) and 60 < n < 150
    assert H.shard_plan(docs.limit(0), 8, 5).count() == 0


def test_weights_set_the_shares(spark):
    ids = spark.range(4000).withColumn("key", F.col("id"))
    n = Counter(r.shard for r in H.assign_shards(ids, "key", [1.0, 3.0]).collect())
    assert n[1] / 4000 == pytest.approx(0.75, abs=0.03)
