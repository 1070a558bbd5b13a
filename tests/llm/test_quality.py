import random
import re

from cardsentry.llm import quality as Q
from rows import ODD_TEXTS, documents, prose


def brute(text):
    text = text or ""
    ws = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    covered = {p for i, w in enumerate(windows) if w in again for p in range(i, i + 8)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_counts_follow_the_definition():
    rng = random.Random(3)
    texts = [*ODD_TEXTS[:-1], "a b\na b\n\n\n a b", "was " * 40, "x " * 8, "x " * 9, prose(1, 30) + " # " + prose(1, 30)]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(120))) for _ in range(30)]
    for text in texts:
        assert Q.count_text(text) == brute(text), text


def test_outliers_of_a_group_go_and_its_bulk_stays(spark):
    clean = [prose(i, 40 + i) for i in range(120)]
    junk = [" ".join(w + "%%%" for w in prose(i, 80).split()) for i in range(12)]
    texts = clean + junk + ODD_TEXTS[:-1]
    docs = documents(spark, texts)
    verdicts = {r.doc_id: r for r in Q.quality_report(docs).collect()}
    assert all(verdicts[i].kept for i in range(120))
    assert not any(verdicts[i].kept for i in range(120, len(texts)))
    assert [verdicts[i].base_failed for i in range(120, 133)] == [False] * 12 + [True]
    kept = Q.drop_low_quality(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == 240


def test_small_groups_null_groups_and_empty_tables(spark):
    few = documents(spark, [prose(1, 50), None], lang=None, source=None)
    assert [(r.doc_id, r.kept) for r in Q.quality_report(few).orderBy("doc_id").collect()] == [(0, True), (1, False)]
    many = few
    for source in range(12):
        many = many.union(documents(spark, [prose(source * 9 + i, 60) for i in range(8)], None, f"s{source}"))
    rows = Q.quality_report(many).collect()
    assert len(rows) == 98 and sum(r.kept for r in rows) == 97 and sum(r.distance is not None for r in rows) == 98
    assert Q.quality_report(few.limit(0)).count() == 0
