"""Mix sources to target weights by iterative proportional fitting.

Documents are counted by source, language and topic, in tokens. Raking scales
these cells until the totals by source, by language and by topic all match their
targets; a document is then drawn with a probability in proportion to its cell's
scale. If the largest probability can be 1 with at least ``KEPT_SHARE`` of all tokens
drawn, the expected mix meets every target and as much text is kept as that allows.

Otherwise a few scarce cells would cost all others their text. Then that share of the
tokens is the budget: cells that would need a probability above 1 are taken whole, and
the others are raked to what is left of the targets.

A null source, language or topic is a value of its own. An empty or null text has
one token. Equal rows are drawn alike. Other columns stay as they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored

#: Targets are the present shares to this power, which evens them out a little.
EVENNESS = 0.9
#: At least so much of all tokens is drawn.
KEPT_SHARE = 0.6
TOLERANCE = 1e-4
MAX_SWEEPS = 50
AXES = ("source", "lang", "topic")


def token_estimate(text: Column) -> Column:
    """A token for every four bytes, one at least."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text names: licences, contacts, or neither."""
    return (F.when(text.contains("icense"), "licensed").when(text.contains("@"), "contact").otherwise("general"))


def tempered_targets(cells: DataFrame, axis: str, evenness: float = EVENNESS) -> DataFrame:
    """(value, target): each value's share of all tokens to the power ``evenness``, summing to 1."""
    totals = cells.groupBy(F.col(axis).alias("value")).agg(F.sum("tokens").cast("double").alias("target"))
    scale = totals.agg(F.sum(F.pow("target", F.lit(evenness)))).first()[0] or 1.0
    return totals.select("value", (F.pow("target", F.lit(evenness)) / F.lit(scale)).alias("target"))


def reachable_targets(cells: DataFrame, axis: str, targets: DataFrame, budget: float) -> DataFrame:
    """``targets`` as shares of ``budget`` tokens, none above the tokens that its value has.

    What scarce values can't give is shared among the others in proportion to their targets.
    """
    totals = cells.groupBy(F.col(axis).alias("value")).agg(F.sum("tokens").alias("tokens"))
    known = stored(totals.alias("t").join(targets.alias("w"), F.expr("t.value <=> w.value"))
                   .select("t.value", (F.col("tokens") / F.lit(budget)).alias("most"), "target"), "reachable-targets")
    scarce, factor, before = F.col("most") <= F.col("target"), 1.0, None
    while True:
        n, given, rest = known.agg(F.count_if(scarce), F.sum(F.when(scarce, F.col("most")).otherwise(0.0)),
                                   F.sum(F.when(scarce, 0.0).otherwise(F.col("target")))).first()
        if n == before or not rest:
            return known.select("value", F.least("most", F.col("target") * factor).alias("target"))
        before, factor = n, (1 - given) / rest
        scarce = F.col("most") <= F.col("target") * factor


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         max_sweeps: int = MAX_SWEEPS, most: float = math.inf) -> DataFrame:
    """``cells`` with the column ``scale``, ``most`` at the most, that makes sum(tokens * scale) meet ``targets``.

    ``targets`` holds for each axis a table (value, target) whose targets sum to 1.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("scale", F.lit(1.0) / F.lit(float(total)))
    limited = F.least("scale", F.lit(most))
    now, full, target = F.col("now"), F.col("full"), F.col("target")
    # Only cells below the limit can grow.
    ratio = F.when((target > now) & (now - full > 1e-9 * now), (target - full) / (now - full)).otherwise(target / now)
    for _ in range(max_sweeps):
        off = F.lit(0.0)
        for axis, wanted in targets.items():
            sums = cells.groupBy(F.col(axis).alias("value")).agg(
                F.sum(F.col("tokens") * limited).alias("now"),
                F.sum(F.when(F.col("scale") >= most, F.col("tokens") * limited).otherwise(0.0)).alias("full"))
            ratios = (sums.alias("n").join(wanted.alias("w"), F.expr("n.value <=> w.value"))
                      .select("n.value", ratio.alias("ratio"), F.abs(target / now - 1).alias(f"_{axis}")))
            cells = (cells.alias("c").join(ratios.alias("f"), F.col(f"c.{axis}").eqNullSafe(F.col("f.value")))
                     .select("c.*", "ratio", f"_{axis}").withColumn("scale", F.col("scale") * F.col("ratio"))
                     .drop("ratio"))
            off = F.greatest(off, F.col(f"_{axis}"))
        cells = stored(cells.withColumn("_off", off).drop(*[f"_{a}" for a in targets]), "cells")
        worst = cells.agg(F.max("_off")).first()[0]
        cells = cells.drop("_off")
        if worst is None or worst < tolerance:
            break
    return cells.withColumn("scale", limited)


def with_probability(docs: DataFrame, evenness: float = EVENNESS, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``docs`` with the struct ``_mix``: topic, tokens and the probability to draw the document."""
    marked = docs.withColumn("_mix", F.struct(topic_of(F.col("text")).alias("topic"),
                                              token_estimate(F.col("text")).alias("tokens")))
    cells = stored(marked.groupBy("source", "lang", F.col("_mix.topic").alias("topic"))
                   .agg(F.sum("_mix.tokens").alias("tokens")), "cells")
    targets = {axis: stored(tempered_targets(cells, axis, evenness), "targets") for axis in AXES}
    scaled = rake(cells, targets)
    largest = scaled.agg(F.max("scale")).first()[0] or 1.0
    budget = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    if largest * budget > 1:
        largest = 1 / budget
        scaled = rake(cells, {axis: reachable_targets(cells, axis, wanted, budget) for axis, wanted in targets.items()},
                      most=largest)
    same = F.expr("d.source <=> c.source and d.lang <=> c.lang and d._mix.topic <=> c.topic")
    return marked.alias("d").join(scaled.alias("c"), same).select(
        *[F.col(f"d.`{c}`") for c in docs.columns],
        F.struct("d._mix.*", (F.col("c.scale") / F.lit(largest)).alias("probability")).alias("_mix"))


def drawn(keys: Sequence[Column], probability: Column, seed: int = 0) -> Column:
    """True with the given probability, decided by a hash of ``keys`` and so always alike."""
    unit = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / F.lit(2.0 ** 53)
    return unit < probability


def sample_mixture(docs: DataFrame, evenness: float = EVENNESS, seed: int = 0) -> DataFrame:
    """The drawn documents with the struct ``_mix``."""
    return with_probability(docs, evenness).where(
        drawn([F.col("doc_id"), F.octet_length("text")], F.col("_mix.probability"), seed))


def mixture_report(docs: DataFrame) -> DataFrame:
    """The drawn documents' ids, cells, tokens and probabilities."""
    return sample_mixture(docs).select("doc_id", "source", "lang", "_mix.*")
