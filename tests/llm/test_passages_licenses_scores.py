from cardsentry.llm import license_scan as N
from cardsentry.llm import line_dedup as L
from cardsentry.llm import lm_scoring as M
from rows import ODD_TEXTS, documents, prose


def test_long_repeated_passages_go_and_short_ones_stay(spark):
    passage, half = prose(1, 60), prose(2, 30)
    texts = [f"own a\n{passage}", f"own b\n{passage.upper()}\nend", f"{half}\n{prose(3, 40)}\nshort note",
             f"x\n{half}\nshort note", f"é \U0001f600\n{half}\n{prose(3, 40)}", *ODD_TEXTS[:-1]]
    docs = documents(spark, texts)
    found = L.repeated_lines(docs.union(docs))
    rows = sorted((r.doc_id, r.start, r.end, r.first_doc_id) for r in found.collect())
    assert [r[0] for r in rows] == [1, 4, 4] and [r[3] for r in rows] == [0, 2, 2]
    assert [texts[d][a:b].lower() for d, a, b, _ in rows] == [passage, half, prose(3, 40)]
    clean = L.remove_lines(docs, found)
    got = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert got == {**dict(enumerate(texts)), 1: "own b\nend", 4: "é \U0001f600"}
    assert L.repeated_lines(docs.limit(0)).count() == 0


def test_empty_lines_do_not_split_a_passage(spark):
    passage = f"{prose(1, 30)}\n\n \n{prose(2, 30)}"
    docs = documents(spark, [f"own\n{passage}", f"{passage}\nend"])
    found = L.repeated_lines(docs)
    assert sorted((r.doc_id, r.line) for r in found.collect()) == [(1, 0), (1, 3)]
    assert {r.doc_id: r.text.split() for r in L.remove_lines(docs, found).collect()}[1] == ["end"]


def test_licenses_are_told_apart_by_their_wording(spark):
    texts = ["a\nReleased under the MIT License.\nb", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
             "He lost his driving licence on the way home from the sea.", *ODD_TEXTS]
    docs = documents(spark, texts)
    rows = sorted(N.scan_licenses(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.license, r.differences) for r in rows] == [
        (0, "MIT", []), (1, "CC-BY-NC-4.0", []), (2, "CC-BY-4.0", [])]
    assert texts[0][rows[0].start:rows[0].end] == rows[0].notice
    assert N.word_differences("Released under the old MIT License.", "Released under the MIT License.") == ["+old"]
    assert N.scan_licenses(docs.limit(0)).count() == 0


def test_held_out_documents_are_ranked_by_likeness(spark):
    def text(seed, good):
        words = prose(seed, 120).split()
        return " ".join(w for pair in zip(words, ["fine" if good else "poor"] * 120, strict=True) for w in pair)
    texts = [text(i, i % 2 == 0) for i in range(80)] + ODD_TEXTS[:3]
    good = spark.createDataFrame([(i,) for i in range(0, 40, 2)] * 2, "doc_id long")
    scores = {r.doc_id: r for r in M.cross_entropy_difference(documents(spark, texts), good).collect()}
    held_out = range(40, 80)
    assert max(scores[i].loss_difference for i in held_out if i % 2 == 0) < min(
        scores[i].loss_difference for i in held_out if i % 2)
    assert [(scores[i].n_words, scores[i].loss_difference) for i in range(80, 83)] == [(0, None)] * 3
    assert M.cross_entropy_difference(documents(spark, texts).limit(0), good).count() == 0


def test_words_beyond_the_most_frequent_ones_count(spark, monkeypatch):
    frequent = " ".join(f"w{i}" for i in range(M.VOCABULARY))
    texts = [f"{frequent} " + " ".join(f"{'fine' if i % 2 == 0 else 'poor'}{(i + k) % 30}" for k in range(0, 30, 2))
             for i in range(40)] + ["own1 own2", "own1 own2", None]
    good = spark.createDataFrame([(i,) for i in range(0, 20, 2)], "doc_id long")

    def scores():
        return {r.doc_id: r.loss_difference for r in M.cross_entropy_difference(documents(spark, texts), good).collect()}
    sent = scores()
    assert max(sent[i] for i in range(20, 40, 2)) < min(sent[i] for i in range(21, 40, 2))
    assert sent[40] == sent[41] and sent[42] is None
    monkeypatch.setattr(M, "MAX_SENT_WORDS", 7)
    joined = scores()
    assert all(joined[i] is None if s is None else abs(joined[i] - s) < 1e-9 for i, s in sent.items())
