import random

from cardsentry.llm import line_dedup as L
from rows import ODD_TEXTS, documents, prose


def marked_words(spark, texts):
    """The words marked in each text, by number."""
    found = L.repeated_lines(documents(spark, texts)).collect()
    spans = {}
    for r in found:
        words_before = len(texts[r.doc_id][:r.start].split())
        spans.setdefault(r.doc_id, set()).update(range(words_before, words_before + len(texts[r.doc_id][r.start:r.end].split())))
    return spans


def repeated_words(texts, width):
    """By comparing all windows: the words of each text in a window that an earlier text has too."""
    seen, repeated = set(), {}
    for i, text in enumerate(texts):
        words = text.lower().split()
        windows = [tuple(words[k:k + width]) for k in range(len(words) - width + 1)]
        for k, window in enumerate(windows):
            if window in seen:
                repeated.setdefault(i, set()).update(range(k, k + width))
        seen.update(windows)
    return repeated


def test_passages_copied_into_paragraphs_are_found(spark):
    rng = random.Random(6)
    passages = [prose(1000 + i, rng.randint(60, 150)) for i in range(12)]
    texts = []
    for i in range(120):
        lines = [prose(10 * i + k, rng.randint(20, 90)).split() for k in range(3)]
        if i % 2:
            at = rng.randrange(len(lines[1]))
            lines[1][at:at] = f"É{i} {rng.choice(passages)}".split()
        texts.append("\n".join(map(" ".join, lines)))
    expected, found = repeated_words(texts, 50), marked_words(spark, texts)
    assert len(expected) > 40
    assert set(found) <= set(repeated_words(texts, L.UNIT_WORDS))
    assert len(set(found) & set(expected)) >= 0.9 * len(expected)
    for i, words in found.items():
        assert words <= repeated_words(texts, 5)[i]
    caught = sum(len(found.get(i, set()) & words) for i, words in expected.items())
    assert caught >= 0.8 * sum(map(len, expected.values()))


def test_passages_of_just_enough_words_are_found_whole(spark):
    rng = random.Random(7)
    texts = []
    for i in range(40):
        # Every passage stands in two texts; half of them are one word too short.
        words = prose(5000 + i, rng.randint(30, 90)).split()
        words[20:20] = prose(i // 2, L.MIN_WORDS - i // 2 % 2).split()
        texts.append(f"{' '.join(words[:45])}\n{' '.join(words[45:])}")
    expected = repeated_words(texts, L.MIN_WORDS)
    assert len(expected) == 10
    assert marked_words(spark, texts) == expected


def test_part_of_a_line_goes_and_the_rest_stays(spark):
    passage = prose(1, 80)
    texts = [f"own {passage} words", f"Über {prose(2, 20)} {passage} {prose(3, 20)}\nnext line", *ODD_TEXTS[:-1]]
    docs = documents(spark, texts)
    clean = {r.doc_id: r.text for r in L.remove_lines(docs, L.repeated_lines(docs)).collect()}
    assert clean[0] == texts[0] and clean[1] != texts[1]
    assert clean[1].startswith(f"Über {prose(2, 20)} ") and clean[1].endswith(f"{prose(3, 20)}\nnext line")
    assert len(clean[1].split()) < 43 + 30
    assert [clean[i] for i in range(2, len(texts))] == texts[2:]


def test_the_first_occurrence_is_listed_as_kept(spark):
    passage = prose(1, 80)
    docs = documents(spark, [f"own {passage} words", prose(2, 90), f"{prose(3, 20)} {passage}", passage])
    found = L.passage_occurrences(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.kept, r.first_doc_id) for r in found) == [(0, True, 0), (2, False, 0), (3, False, 0)]
    assert {r.first_start for r in found} == {len("own ")}
    assert L.passage_occurrences(documents(spark, [prose(4, 90)]).union(documents(spark, [prose(4, 90)]))).count() == 0


def test_spans():
    assert L.without_spans("a\nbc d\ne", [(2, 6)]) == "a\ne"
    assert L.without_spans("a\nbc d\ne", [(2, 5), (7, 8)]) == "a\nd"
    assert L.without_spans("a", [(0, 1)]) == ""
