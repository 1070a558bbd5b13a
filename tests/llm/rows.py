"""Small invented documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "grp string, term string, bits long, topic string, scale double, component string, item_id long")
VOCABULARY = [a + b for a in ("ba", "ko", "lu", "mi", "tra", "sen", "ov") for b in ("rem", "lin", "da", "sto", "pe", "qui")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, texts, lang="en", source="s"):
    """A table of ``texts`` with ids from 0 and extra columns whose names operators may use themselves."""
    rows = [(i, t, lang, source, len(t or ""), "g", "t", 1, "x", 0.5, "c", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, symbols only, one word, letters outside ASCII, an emoji, a very long text.
ODD_TEXTS = [None, "", " \n\t ", "###", "One", "Émile À b", "wörd \U0001f600 x", prose(99, 30_000)]
