"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, and covers the whole of the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    clustering,
    decontamination,
    host_reputation,
    html_text,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    set_join,
    sharding,
    simhash,
    source_audit,
)
from cardsentry.llm.common import read_table
from cardsentry.session import ship_package

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, name)


def shuffle_blocks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which test items occur in each document, and how many of its words they cover."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text_report(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return lm_scoring.cross_entropy_difference(_table(spark, folder, "documents"), good)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mix that evens out sources, languages and topics."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of each repeated passage, with its offsets and whether it is the one to keep."""
    return line_dedup.passage_occurrences(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    return sharding.shard_plan(_table(spark, folder, "documents"), SHARDS, shuffle_blocks(spark))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether to keep it."""
    return quality.quality_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page by its URL."""
    bad = _table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return host_reputation.judge_urls(_table(spark, folder, "pages"), bad)


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by sharing nearly all of their word shingles."""
    return set_join.similar_documents(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with its distance to the centroid."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie from each other, and the terms that set each apart."""
    return source_audit.compare_sources(_table(spark, folder, "documents"))
