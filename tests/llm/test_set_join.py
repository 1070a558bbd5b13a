import random
import re

from cardsentry.llm import set_join as S
from rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_sets(texts, width=3):
    for text in texts:
        ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        yield frozenset(tuple(ws[i:i + width]) for i in range(len(ws) - width + 1)) or frozenset([tuple(ws)] if ws else [])


def brute_classes(texts, percent=90):
    """Each document's number of shingles and the smallest document that it reaches, from all pairs."""
    sets = list(brute_sets(texts))
    low = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = low[i], low[j]
                low = [min(x, y) if c in (x, y) else c for c in low]
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def variants(base, count, changes, seed):
    """Copies of a text with some words changed."""
    rng, words = random.Random(seed), base.split()
    for n in range(count):
        copy = list(words)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(len(copy))] = f"new{seed}x{n}x{rng.randrange(9)}"
        yield " ".join(copy)


def found(docs, **settings):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in S.similar_documents(docs, **settings).collect()}


def test_classes_equal_all_pairs(spark):
    passage = prose(50, 60)
    texts = [*ODD_TEXTS, "a b", "A b", "a  b\n", "a b c", "b a", *variants(prose(1, 300), 40, 8, 1),
             *variants(prose(2, 90), 30, 3, 2), *variants(prose(3, 30), 20, 1, 3)]
    texts += [f"{prose(100 + i, 40)} {passage} {prose(200 + i, 30 + i)}" for i in range(20)]
    texts += [" ".join(prose(4, 400).split()[:n]) for n in range(300, 400, 7)]
    random.Random(0).shuffle(texts)
    expected = brute_classes(texts)
    assert len({c for _, c in expected.values()}) < len(texts) - 60
    assert found(documents(spark, texts)) == expected


def test_lower_thresholds_find_all_links(spark):
    texts = [*variants(prose(5, 120), 25, 12, 5), *variants(prose(6, 20), 15, 2, 6)]
    for percent in (50, 80, 100):
        assert found(documents(spark, texts), percent=percent) == brute_classes(texts, percent)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = prose(7, 50)
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (None, None), (9, "")],
                                 "doc_id long, text string")
    rows = sorted(tuple(r) for r in S.similar_documents(docs).na.fill(-1).collect())
    assert rows == [(-1, 0, -1), (-1, 48, 2), (2, 48, 2), (3, 48, 2), (3, 48, 2), (9, 0, 9)]
    assert S.similar_documents(docs.limit(0)).count() == 0


def test_a_pair_side_that_is_dealt_over_parts_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(S, "_PAIRS_A_PART", 3)
    texts = list(variants(prose(8, 200), 30, 4, 8))
    assert found(documents(spark, texts)) == brute_classes(texts)


def test_similar_texts_that_do_not_link_are_not_compared(spark, monkeypatch):
    """Also among so many different shingles that only exact counts tell which ones few sets have."""
    written, store = {}, S.stored
    monkeypatch.setattr(S, "stored", lambda df, purpose: written.setdefault(purpose, []).append(store(df, purpose))
                        or written[purpose][-1])
    rng = random.Random(9)
    others = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20_000)) for _ in range(100)]
    families = [" ".join(f"own{n}x{i}" if i % 20 == n else w for i, w in enumerate(prose(300 + base, 300).split()))
                for base in range(15) for n in range(3)]
    assert {c for _, c in found(documents(spark, others + families)).values()} == set(range(145))
    assert sum(t.count() for t in written["met-groups"] + written["candidate-pairs"]) == 0
