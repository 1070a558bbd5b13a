"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder), applies one operator of ``cardsentry.llm`` to
all that the stage before it kept, and returns documents with the columns they came
with; the last one adds the shard. ``run`` writes every stage's result to the shared
work folder and goes on from there, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import decontamination, mixing, quality, sharding, simhash
from cardsentry.llm.common import read_table, stored
from cardsentry.session import ship_package

SHARDS = 8


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts outside the limits and outliers of their language and source."""
    ship_package(spark)
    return quality.drop_low_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come nearer to each other."""
    return mixing.sample_mixture(docs).drop("_mix")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
