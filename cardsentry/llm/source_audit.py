"""How the wording of sources differs, language by language.

Identical texts of a language are collapsed first: one copy is read into terms, and its
counts are added once for each document that held it, source by source. A language keeps
the terms that occur in at least ``MIN_DOCUMENTS`` of its documents. Each source then gives
every kept term a smoothed share, in billionths, and two sources are compared by the squared
difference of their shares relative to the second one's. All arithmetic is on whole numbers.

Only terms that occur are stored. A pair of sources is summed from the terms both have, from
the terms either has, and from one product for all the terms neither has.

Null texts, languages and sources are read as ''. Repeated rows are documents of their own.
A source without terms takes part with equal shares. Without documents the result is empty.
Other columns are ignored. Sums fit 64 bits up to 100 million kept terms a language; beyond
that the job stops with an error.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
_LETTERS = bytes((b + 32 if 65 <= b <= 90 else b) if chr(b).isalpha() or b > 127 else 32 for b in range(256))
_MAX_COUNTERS = 500_000


def terms(text: bytes) -> list[bytes]:
    """Runs of letters of a UTF-8 text, A-Z in lower case; characters beyond ASCII count as letters."""
    return text.translate(_LETTERS).split()


def collapse_copies(docs: DataFrame) -> DataFrame:
    """(lang, text, copies): each different text of a language once, with its number of documents by source."""
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up occurrences and documents of terms, handing them on whenever many have gathered."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            held = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                 pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                 pa.array([held[t] for t in found], pa.int64())], ["lang", "source", "term", "n", "docs"])
        counts.clear()
        documents.clear()

    for batch in batches:
        langs, copies = batch.column("lang").to_pylist(), batch.column("copies").to_pylist()
        for row, lang in enumerate(langs):
            words = terms(batch.column("text")[row].cast(pa.binary()).as_py())
            for copy in copies[row]:
                key = lang, copy["source"]
                if copy["n"] == 1:
                    counts[key].update(words)
                    documents[key].update(set(words))
                else:
                    for term, n in Counter(words).items():
                        counts[key][term] += n * copy["n"]
                        documents[key][term] += copy["n"]
            if row % 64 == 0 and sum(map(len, counts.values())) > _MAX_COUNTERS:
                yield from gathered()
    yield from gathered()


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, total, sources): the terms of each language that enough documents hold,
    with their occurrences in all and by source."""
    counted = collapse_copies(docs).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both groupings: each task hands on a term at most once a source.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= min_documents).drop("docs"))


def _share(count: Column, total: str, kept: str) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + kept))."""
    scaled = (count.cast("decimal(20,0)") + 1) * F.lit(UNIT)
    return F.call_function("div", scaled, (F.col(total) + F.col(kept)).cast("decimal(20,0)")) + 1


def _gap(p: str, q: str) -> Column:
    """Squared difference of two shares, relative to the second."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: for each source its distance to every other source
    of the language (part 'pair'), and the terms it uses more than the language does (part 'term')."""
    kept = stored(kept_terms(docs, min_documents), "kept-terms")
    single = kept.select("lang", "term", "total", F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("source_total"), F.count("*").alias("own"))
    sources = (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
               .join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
               .na.fill(0, ["kept", "lang_total", "source_total", "own"]))
    # Without a kept term there is nothing to share out, and no share is ever used.
    sources = stored(sources.withColumn("p0", F.when(F.col("kept") > 0, _share(F.lit(0), "source_total", "kept"))
                                        .otherwise(1)), "source-totals")
    shares = stored(single.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", "p0", _share(F.col("n"), "source_total", "kept").alias("p"),
        _share(F.col("total"), "lang_total", "kept").alias("q")), "term-shares")
    typical = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value")))
    return _ranked(typical, "term").where(F.col("rank") <= top_terms).unionByName(
        _ranked(_source_gaps(sources, shares), "pair"))


def _source_gaps(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each ordered pair of sources of a language.

    Starts as if neither source had any term, then corrects for the terms one has and for those both have.
    """
    base, other = sources.select("lang", "source", "kept", "p0"), sources.select(
        "lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = base.join(other, "lang").where("source <> item")
    neither = pairs.withColumn("value", F.col("kept") * _gap("p0", "q0"))
    # Many terms have the same share in a source, so each different share is compared once.
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    first = pairs.join(levels, ["lang", "source"]).withColumn(
        "value", F.col("n") * (_gap("p", "q0") - _gap("p0", "q0")))
    second = pairs.join(levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n"),
                        ["lang", "item"]).withColumn("value", F.col("n") * (_gap("p0", "q") - _gap("p0", "q0")))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("all"))
    both = (by_term.select("lang", "all", F.inline("all"))
            .select("lang", "source", "p", "p0", F.inline("all").alias("item", "q", "q0")).where("source <> item")
            .withColumn("value", _gap("p", "q") - _gap("p", "q0") - _gap("p0", "q") + _gap("p0", "q0")))
    columns = ["lang", "source", "item", "value"]
    parts = [d.select(columns).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             for d in (neither, first, second, both)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
