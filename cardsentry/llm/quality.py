"""Quality rules: fixed limits, then robust multivariate outliers.

Each text is reduced to a few counts. Texts within the fixed limits give a vector
of transformed statistics; for every language and source a minimum-covariance-
determinant estimate describes the bulk of these vectors, and a text too far from
its bulk by Mahalanobis distance is rejected.

The estimate is refined by concentration steps: take the nearest part of the group
under the present estimate, and estimate again from it. Each step is an aggregate
over all rows of a narrow table, so no group has to fit in one task. Groups with
fewer than ``MIN_ROWS`` rows are pooled by language, then altogether; if even that
is too small, no outlier is rejected.

Null and empty texts have no words and fail the limits. Null languages and sources
are groups of their own. Equal rows get equal verdicts. Other columns stay as they are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MIN_ROWS = 50
CORE_SHARE = 0.75
STEPS = 4
#: Squared distance beyond which a text is an outlier: 1 in 10,000 normal vectors lies farther out.
MAX_DISTANCE = 23.5
#: The least spread that a statistic is taken to have: most groups hold many texts
#: without any symbol or repeated line, which would leave no spread at all.
RESOLUTION = (0.05, 0.05, 0.15, 0.15)
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\x0b\f"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MIX = np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur more than once in ``words``."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    last = len(words) - window + 1
    codes = sum(ids[i:i + last] * _MIX[i] for i in range(window))
    order = np.argsort(codes, kind="stable")
    equal = codes[order][1:] == codes[order][:-1]
    if not equal.any():
        return 0
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    np.add.at(repeated, starts, 1)
    np.add.at(repeated, starts + window, -1)
    return int((np.cumsum(repeated) > 0).sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``_COUNTS``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS]))
def text_counts(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in text], columns=list(_COUNTS))


def _vector(counts: str) -> list[Column]:
    """Shares and a mean, each drawn towards its usual value for short texts."""
    c = {name: F.col(f"{counts}.{name}") for name in _COUNTS}
    return [F.log((c["word_chars"] + 500) / (c["n_words"] + 100)),
            F.asin(F.sqrt(c["n_symbols"] / (c["word_chars"] + 100))),
            F.asin(F.sqrt(c["n_repeat_words"] / (c["n_words"] + 100))),
            F.log1p(c["n_dup_lines"] / F.sqrt(c["n_words"] + 100))]


def _distance(center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of the vector columns x0, x1, ..."""
    size = len(RESOLUTION)
    return sum((F.col(f"x{i}") - center[i]) * (F.col(f"x{j}") - center[j]) * precision[i * size + j]
               for i in range(size) for j in range(size))


def _inverted(moments: DataFrame) -> DataFrame:
    """(grp, center, precision) from the means and covariances of each group."""
    size = len(RESOLUTION)
    pairs = list(combinations_with_replacement(range(size), 2))

    def run(frames):
        for frame in frames:
            covariance = np.zeros((len(frame), size, size))
            for i, j in pairs:
                covariance[:, i, j] = covariance[:, j, i] = frame[f"c{i}{j}"]
            inverse = np.linalg.inv(covariance + np.diag(np.square(RESOLUTION)))
            yield pd.DataFrame({"grp": frame["grp"], "center": list(frame[[f"m{i}" for i in range(size)]].to_numpy()),
                                "precision": list(inverse.reshape(len(frame), -1))})
    return moments.mapInPandas(run, "grp string, center array<double>, precision array<double>")


def _moments(rows: DataFrame) -> DataFrame:
    size = range(len(RESOLUTION))
    return rows.groupBy("grp").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in size],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in combinations_with_replacement(size, 2)])


def fit_bulk(rows: DataFrame, steps: int = STEPS, core_share: float = CORE_SHARE) -> DataFrame:
    """(grp, center, precision): where the bulk of each group's vectors x0, x1, ... lies."""
    size = range(len(RESOLUTION))
    medians = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(f"x{i}", 0.5) for i in size]).alias("center"))
    flat = np.diag(1 / np.square(RESOLUTION)).ravel().tolist()
    fit = stored(medians.withColumn("precision", F.array(*map(F.lit, flat))), "bulk")
    for _ in range(steps):
        placed = rows.join(fit, "grp").withColumn("distance", _distance(F.col("center"), F.col("precision")))
        limits = stored(placed.groupBy("grp").agg(F.percentile_approx("distance", core_share).alias("limit")), "limits")
        core = placed.join(limits, "grp").where("distance <= limit")
        fit = stored(_inverted(_moments(core)), "bulk")
    return fit


def _groups(rows: DataFrame, min_rows: int) -> DataFrame:
    """(lang, source, grp) for each pair; grp is null if no pool is large enough."""
    pairs = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    own = F.col("n") >= min_rows
    rest = pairs.where(~own)
    by_lang = rest.groupBy("lang").agg(F.sum("n").alias("in_lang"))
    total = by_lang.where(F.col("in_lang") < min_rows).agg(F.sum("in_lang")).first()[0] or 0
    pooled = pairs.alias("p").join(by_lang.alias("l"), F.expr("p.lang <=> l.lang"), "left")
    everything = F.lit("all") if total >= min_rows else F.lit(None).cast("string")
    return pooled.select("p.lang", "p.source", F.when(own, F.to_json(F.struct("p.lang", "p.source")))
                         .when(F.col("in_lang") >= min_rows, F.to_json(F.struct("p.lang"))).otherwise(everything)
                         .alias("grp"))


def judge(counted: DataFrame, counts: str, verdict: str, max_distance: float = MAX_DISTANCE,
          min_rows: int = MIN_ROWS) -> DataFrame:
    """``counted`` with the column ``verdict``: struct<base_failed, kept, distance>.
    The distance is squared, and null where there is no estimate.

    ``counted`` has the columns lang and source and the struct ``counts`` made by
    ``text_counts``. It is read several times, so pass a stored table.
    """
    failed = (F.col(f"{counts}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{counts}.n_words"))
    vector = [x.alias(f"x{i}") for i, x in enumerate(_vector(counts))]
    sound = stored(counted.where(~failed).select("lang", "source", *vector), "statistics")
    groups = stored(_groups(sound, min_rows), "groups")
    same = F.expr("r.lang <=> g.lang and r.source <=> g.source")
    fit = fit_bulk(sound.alias("r").join(groups.where("grp is not null").alias("g"), same)
                   .select("grp", *[f"x{i}" for i in range(len(vector))]))
    bulk = stored(groups.join(fit, "grp"), "bulk-by-source").alias("g")
    center, precision = F.col("g.center"), F.col("g.precision")
    size = range(len(vector))
    parts = _vector(f"r.{counts}")
    distance = sum((parts[i] - center[i]) * (parts[j] - center[j]) * precision[i * len(parts) + j]
                   for i in size for j in size)
    bad = (F.col(f"r.{counts}.n_words") < MIN_WORDS) | (
        100 * F.col(f"r.{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"r.{counts}.n_words"))
    near = F.coalesce(distance <= max_distance, F.lit(True))
    return counted.alias("r").join(bulk, same, "left").select(
        "r.*", F.struct(bad.alias("base_failed"), (~bad & near).alias("kept"), distance.alias("distance")).alias(verdict))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the counts and the verdict of every document."""
    counted = stored(docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")), "counts")
    return judge(counted, "counts", "verdict").select("doc_id", "counts.*", "verdict.*")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents, as given, that pass the limits and are no outliers."""
    counted = stored(docs.withColumn("_counts", text_counts("text")), "counted-documents")
    return judge(counted, "_counts", "_verdict").where("_verdict.kept").select(docs.columns)
