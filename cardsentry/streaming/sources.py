"""Streaming sources for the transaction and alarm topics.

A live deployment reads Kafka; a folder of Parquet files with the topic
record layout (``seq``, ``msg_key``, ``msg_value``, ``broker_ts``) stands in
for a topic in replays and tests, where files are taken in the order they
were written. Both give the same columns, so the jobs do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas as S

# Topic partitions are folded into the arrival position as its low bits.
_PARTITION_BITS = 20


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None,
                 partitions: int | None = None):
    """Stream a Parquet folder, or a single Parquet file through a name filter on its folder.

    With ``partitions``, each micro-batch is spread round-robin over that many
    tasks before decoding, for replays whose files are few and large.
    """
    df = _file_reader(spark, schema, path, max_files_per_trigger)
    return df.repartition(partitions) if partitions else df


def _file_reader(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent = hpath.getParent().toString()
        return reader.option("pathGlobFilter", hpath.getName()).parquet(parent)
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topics: str,
                starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                options: dict | None = None, partitions: int | None = None) -> DataFrame:
    """Read Kafka topics as raw records (needs the Kafka connector on the classpath).

    ``seq`` is the offset with the partition in its low bits: a card's
    messages stay in one partition, so their seq order is their offset order.
    ``partitions`` splits offset ranges into at least that many tasks, since
    topics often have fewer partitions than the cluster has cores.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if partitions:
        reader = reader.option("minPartitions", str(partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        (F.shiftleft(F.col("offset"), _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def unique_messages(messages: DataFrame, drop_copies: bool = True) -> DataFrame:
    """A raw stream with each seq once, whatever order and distance copies come in."""
    return messages.dropDuplicates(["seq"]) if drop_copies else messages


STAGED_SCHEMA = ("seq bigint, msg_value string, reason string, broker_ts timestamp, card_id string, "
                 "user_id string, lat double, lon double, amount double, card_limit double, "
                 "ts timestamp, is_anomaly boolean, anomaly_type string, outcome string")


def growing_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Another stream's Parquet sink as a stream; that stream need not have written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).parquet(path)


def staged_rows(spark: SparkSession, path: str) -> DataFrame:
    """A decoder's staged table as a stream."""
    return growing_table(spark, path, STAGED_SCHEMA)


def transaction_stream(spark: SparkSession, path: str | None = None, *,
                       bootstrap_servers: str | None = None,
                       topic: str = S.TRANSACTION_TOPIC, starting_offsets: str = "latest",
                       max_files_per_trigger: int | None = None,
                       max_offsets_per_trigger: int | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Raw transaction records as a stream: seq, msg_key, msg_value, broker_ts.

    From Kafka when ``bootstrap_servers`` is given, starting at the newest
    offset unless ``starting_offsets`` says otherwise; otherwise from a
    Parquet folder or file, where every existing row counts. Nothing is
    parsed or filtered here.
    """
    if bootstrap_servers:
        df = kafka_topic(spark, bootstrap_servers, topic, starting_offsets,
                         max_offsets_per_trigger, partitions=partitions)
    else:
        df = _file_stream(spark, S.TXN_MESSAGE_SCHEMA, path, max_files_per_trigger, partitions)
    return df.select("seq", "msg_key", "msg_value", "broker_ts")


def alarm_stream(spark: SparkSession, path: str | None = None, *,
                 bootstrap_servers: str | None = None, topic: str = S.ALARM_TOPIC,
                 starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Raw alarm records as a stream (seq, msg_value, broker_ts), from the start by default."""
    if bootstrap_servers:
        df = kafka_topic(spark, bootstrap_servers, topic, starting_offsets,
                         max_offsets_per_trigger, partitions=partitions)
    else:
        df = _file_stream(spark, S.ALARM_MESSAGE_SCHEMA, path, max_files_per_trigger, partitions)
    return df.select("seq", "msg_value", "broker_ts")
