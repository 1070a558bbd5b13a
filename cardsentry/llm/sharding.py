"""Rendezvous hashing of records over weighted shards.

Every shard draws a number for every key from a hash of the two, scaled by the
shard's weight, and the shard with the smallest one takes the record. A new
shard can only win records, so growing from n to n + 1 shards moves about
1 / (n + 1) of them, all into the new shard.

A null key is a key like any other. Equal rows go to the same shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that takes ``key``."""
    def draw(shard: int) -> Column:
        # 52 bits of the hash, as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.log(unit) / F.lit(float(weights[shard]))).alias("draw"), F.lit(shard).alias("shard"))
    return F.array_min(F.array(*[draw(i) for i in range(len(weights))]))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], column: str = "shard") -> DataFrame:
    """``records`` with the shard of each in ``column``; needs no shuffle."""
    return records.withColumn(column, shard_of(F.col(key), weights))


def number_slots(records: DataFrame, by: Sequence[str], blocks: int) -> DataFrame:
    """Give the rows of each shard the slots 0, 1, 2, ... without gaps.

    ``by`` names the columns kept beside ``shard``. Equal rows are counted before
    they meet, then each shard is numbered in ``blocks`` hash blocks side by side,
    every block starting where the ones before it end.
    """
    counted = (records.groupBy("shard", *by).agg(F.count("*").alias("_n"))
               .withColumn("_block", F.pmod(F.xxhash64(*by), F.lit(blocks))))
    sizes = counted.groupBy("shard", "_block").agg(F.sum("_n").alias("_size"))
    before = F.expr("sum(_size) over (partition by shard order by _block) - _size")
    starts = sizes.select("shard", "_block", before.alias("_start"))
    order = ", ".join(by)
    within = F.expr(f"sum(_n) over (partition by shard, _block order by {order}) - _n")
    return (counted.withColumn("_first", within).join(starts, ["shard", "_block"])
            .withColumn("_first", F.col("_first") + F.col("_start"))
            .select("shard", *by, F.explode(F.sequence("_first", F.col("_first") + F.col("_n") - 1)).alias("slot")))


def shard_plan(docs: DataFrame, shards: int, blocks: int) -> DataFrame:
    """Shard, slot and size of each document, and its shard if there were one more.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = assign_shards(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        "doc_id", [1.0] * shards)
    return number_slots(sized, ["doc_id", "size", "text_crc32"], blocks).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
