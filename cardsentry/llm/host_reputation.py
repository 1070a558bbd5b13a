"""URL filter by rules and by empirical-Bayes host reputation.

A host's share of bad pages is shrunk towards that of its registered domain, which
is shrunk towards its suffix, and that towards all pages. How strongly is learnt
from the labelled outcomes: the beta-binomial prior of a level is as tight as the
rates below one parent are alike. A host is blocked if even the lower bound of its
posterior bad share is too high. Rules come first; the longest that fits decides.

A null url, or one without "://", has an empty host and path. Hosts without labelled
pages have their parent's rate. Equal rows get equal verdicts; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import ascii_lower, stored

#: Block a host if its bad share is above this with the certainty of the bound.
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 2.0
#: Suffixes of two labels under which domains are registered; others have one.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "org.uk")
#: (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """struct<rule, verdict> of the longest rule that fits, or null."""
    fitting = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                      F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting)


def _spread(children: DataFrame) -> float:
    """How many pages the prior weighs, from (bad, n) of each child and its parent's rate ``prior``."""
    expected = F.col("n") * F.col("prior")
    within = expected * (1 - F.col("prior"))
    row = children.agg(F.sum(F.pow(F.col("bad") - expected, 2)).alias("seen"), F.sum(within).alias("chance"),
                       F.sum(within * (F.col("n") - 1)).alias("pairs")).first()
    alike = ((row["seen"] or 0.0) - (row["chance"] or 0.0)) / row["pairs"] if row["pairs"] else 0.0
    alike = min(max(alike, 1e-3), 0.999)
    return (1 - alike) / alike


def host_posteriors(outcomes: DataFrame) -> DataFrame:
    """(host, rate, bound) from (host, bad, n): counts of bad and of labelled pages.

    ``rate`` is the posterior mean of the bad share and ``bound`` its lower bound.
    """
    hosts = stored(outcomes.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
                   .withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host")))
                   .withColumn("root", F.lit("")), "hosts")
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    parents = hosts.sparkSession.createDataFrame([("", (total[0] or 0) / total[1] if total[1] else 0.0)],
                                                 "root string, prior double")
    for parent, level in (("root", "suffix"), ("suffix", "domain"), ("domain", "host")):
        children = stored(hosts.groupBy(*dict.fromkeys([parent, level])).agg(
            F.sum("bad").alias("bad"), F.sum("n").alias("n")).join(parents, parent), f"{level}-outcomes")
        weight = F.lit(_spread(children))
        rate = (F.col("bad") + weight * F.col("prior")) / (F.col("n") + weight)
        if level == "host":
            deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
            return children.select("host", rate.alias("rate"), (rate - BOUND_DEVIATIONS * deviation).alias("bound"))
        parents = children.select(level, rate.alias("prior"))
    raise AssertionError


def judge_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``labels`` (page_id, bad) tells of some pages whether they turned out bad.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labels.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    outcomes = parsed.join(known, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
    posteriors = stored(host_posteriors(outcomes), "reputation")
    learnt = F.when(F.col("bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    ruled = rule_for(F.col("host"), F.col("path"))
    return parsed.join(posteriors, "host").select(
        "page_id", "host", "path", ruled["rule"].alias("rule"),
        F.coalesce(ruled["verdict"], learnt).alias("verdict"), "rate", "bound")
