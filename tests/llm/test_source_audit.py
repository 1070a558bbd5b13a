import random

import duckdb
import pytest
from cardsentry.llm import source_audit as A
from cardsentry.llm.source_audit_sql import SOURCE_GAPS_SQL
from rows import ODD_TEXTS, documents, prose


def expected(docs):
    connection = duckdb.connect()
    connection.register("documents", docs.select("lang", "source", "text").toPandas())
    return sorted(connection.sql(SOURCE_GAPS_SQL).fetchall())


def test_comparison_equals_sql(spark):
    rng = random.Random(4)
    docs = documents(spark, ODD_TEXTS, None, None)
    for source in ("a", "b", "c", None):
        for lang in ("en", "de"):
            texts = [prose(rng.randrange(12), rng.randrange(1, 80)) for _ in range(12)] + ["Same text", "same TEXT"] * 3
            docs = docs.union(documents(spark, texts, lang, source))
    # A source without terms, and a language in which no term is kept.
    docs = docs.union(documents(spark, ["12 34", None], "en", "empty")).union(documents(spark, ["one"], "fr", "x"))
    docs = docs.union(documents(spark, ["two"], "fr", "y"))
    got = sorted(map(tuple, A.compare_sources(docs).collect()))
    assert got == expected(docs)
    assert ("fr", "x", "pair", "y", 0, 1) in got


def test_no_documents(spark):
    assert A.compare_sources(documents(spark, [])).count() == 0


def test_terms_handed_on_early_add_up(spark, monkeypatch):
    docs = documents(spark, [prose(i % 20, 60) for i in range(200)])
    whole = sorted(map(tuple, A.compare_sources(docs).collect()))
    monkeypatch.setattr(A, "_MAX_COUNTERS", 50)
    assert sorted(map(tuple, A.compare_sources(docs).collect())) == whole


@pytest.mark.parametrize("text,found", [("Émile's A1b\u00a0c", ["Émile", "s", "a", "b\u00a0c"]), ("", []), ("@[`{", [])])
def test_terms(text, found):
    assert [t.decode() for t in A.terms(text.encode())] == found
