"""Versioned "current view" tables written from ``foreachBatch``.

A live panel (a running total, the latest alarms) is rewritten after every
micro-batch. Versions take turns in a few slots, so a view never takes more room
than that; a replayed micro-batch after a restart writes its slot again. A slot
counts once its write has finished, and readers take the newest that has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A reader has this many micro-batches, less one, to read the version it found.
SLOTS = 8


def _slot(path: str, batch_id: int) -> str:
    return f"{path}/slot-{batch_id % SLOTS}"


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_slot(path, batch_id))


def _finished_at(spark: SparkSession, folder: str) -> int | None:
    """When the folder's write finished, or None if it has not."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(mark).getModificationTime() if fs.exists(mark) else None


def read_version(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The newest complete version, or the one just before ``before``.

    A view that has no version yet is empty. If the version before a later
    micro-batch is missing, reading it fails rather than starting from nothing.
    """
    if before is not None:
        if before == 0:
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(_slot(path, before - 1))
        return rows.filter(F.col("_batch") == before - 1).select(*schema.fieldNames())
    slots = [_slot(path, i) for i in range(SLOTS)]
    finished = {slot: at for slot in slots if (at := _finished_at(spark, slot)) is not None}
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(max(finished, key=finished.get)).select(*schema.fieldNames())
