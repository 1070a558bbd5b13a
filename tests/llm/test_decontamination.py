import hashlib
import re

from cardsentry.llm import decontamination as D
from rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(texts, items):
    out = []
    for i, text in enumerate(texts):
        ws, hit, found = words(text), set(), set()
        for item, wording in items:
            iw = words(wording)
            for k in range(max(len(iw) - 9, 1) if iw else 0):
                window = iw[k:k + 10]
                for p in range(len(ws) - len(window) + 1):
                    if ws[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found.add(str(item))
        out.append((i, len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def test_report_equals_brute_force(spark):
    long, other = prose(1, 25), prose(2, 14)
    items = [(2, long), (10, long.upper()), (3, other), (4, "One"), (5, None), (6, ""), (7, "tick tick tick"), (8, "É b")]
    texts = [*ODD_TEXTS[:-1], f"a {long} b", f"{prose(3, 9)}, {other}! {other}", " ".join(long.split()[5:16]),
             " ".join(long.split()[:9]), "tick " * 9, "é B É b", f"...{long}...", prose(4, 50)]
    report = D.contamination_report(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, report.collect())) == brute(texts, items)


def test_equal_rows_count_once_each_and_clean_documents_stay(spark):
    item = prose(1, 12)
    docs = documents(spark, [item, "clean words here", None, ""])
    items = spark.createDataFrame([(1, item), (None, "clean")], "item_id long, text string")
    twice = docs.union(docs)
    assert D.contamination_report(twice, items).count() == 8
    kept = D.drop_contaminated(twice, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 2, 3, 3]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    docs = documents(spark, ["some words"])
    assert D.contamination_report(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in D.contamination_report(docs, items.limit(0)).collect()] == [False]


def test_proximity_finds_reordered_terms(spark):
    docs = documents(spark, ["a gamma so beta then alpha z", "alpha beta"])
    windows = D.test_windows(spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"))
    rarest = D.rarest_terms(docs, windows)
    index = D.build_index(docs, rarest, reach=6)
    assert D.phrase_matches(index, rarest).count() == 0
    assert [r.doc_id for r in D.proximity_matches(index, rarest).collect()] == [0]
