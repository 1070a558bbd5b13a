"""Long-running streaming jobs: detection, alarm store and live dashboard panels.

Each ``start_*`` function wires a stream to its sink with a checkpoint under
the given folder and returns the started query (or queries). Sinks are
Parquet folders with exactly-once file commits, or versioned views written
from ``foreachBatch`` (see :mod:`cardsentry.streaming.views`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry import schemas as S
from cardsentry.operators import reports as RP
from cardsentry.sources.alarms import classify_alarm_messages
from cardsentry.sources.transactions import classify_messages
from cardsentry.streaming import detector, views
from cardsentry.streaming.sources import growing_table, staged_rows, unique_messages

# Messages replayed from files can repeat a seq, at any distance, so replays remember
# every seq. Kafka gives each offset once: pass drop_copies=False there and no such
# state is kept. Nothing is ever dropped for arriving late.


def _writer(df: DataFrame, checkpoint: str, trigger: dict, output_mode: str = "append"):
    return (df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(**trigger))


def start_detection(messages: DataFrame, alarm_path: str, quarantine_path: str,
                    checkpoint_dir: str, trigger: dict | None = None,
                    start_states: DataFrame | None = None,
                    drop_copies: bool = True) -> list[StreamingQuery]:
    """Decode, score with per-card state and append alarms; quarantine bad messages.

    Alarms go to ``alarm_path`` partitioned by alarm date (with a
    ``lateness_seconds`` column for late transactions); rejected messages go
    to ``quarantine_path`` with their reason.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    alarms = detector.stream_alarms(messages, start_states, drop_copies)
    q_alarms = (_writer(alarms, f"{checkpoint_dir}/alarms", trigger)
                .format("parquet").partitionBy("alarm_date").option("path", alarm_path).start())
    rejected = (classify_messages(messages).filter(F.col("reason").isNotNull())
                .select("seq", "msg_value", "reason"))
    q_rejected = (_writer(rejected, f"{checkpoint_dir}/rejected", trigger)
                  .format("parquet").option("path", quarantine_path).start())
    return [q_alarms, q_rejected]


def decoded_alarm_stream(messages: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Readable alarms of a raw alarm stream, each seq once."""
    decoded = classify_alarm_messages(messages).filter("valid")
    return unique_messages(decoded.select(*S.DECODED_ALARM_COLUMNS), drop_copies)


def decoded_transaction_stream(messages: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Valid transactions of a raw transaction stream, each seq once."""
    valid = classify_messages(messages).filter(F.col("reason").isNull())
    return unique_messages(valid.select(*S.TRANSACTION_COLUMNS), drop_copies)


def start_alarm_store(messages: DataFrame, history_path: str, quarantine_path: str,
                      checkpoint_dir: str, trigger: dict | None = None,
                      drop_copies: bool = True) -> list[StreamingQuery]:
    """Append every readable alarm to the history (by alarm date); skip the rest to quarantine."""
    trigger = trigger or {"processingTime": "5 seconds"}
    alarms = decoded_alarm_stream(messages, drop_copies)
    q_store = (_writer(alarms, f"{checkpoint_dir}/history", trigger)
               .format("parquet").partitionBy("alarm_date").option("path", history_path).start())
    rejected = classify_alarm_messages(messages).filter(~F.col("valid")).select("seq", "msg_value")
    q_rejected = (_writer(rejected, f"{checkpoint_dir}/rejected", trigger)
                  .format("parquet").option("path", quarantine_path).start())
    return [q_store, q_rejected]


def _complete_view(agg: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        views.write_version(batch, path, batch_id)

    return _writer(agg, checkpoint, trigger, "complete").foreachBatch(publish).start()


def start_alarm_metrics(messages: DataFrame, path: str, checkpoint_dir: str,
                        trigger: dict | None = None,
                        drop_copies: bool = True) -> StreamingQuery:
    """Keep alarm total, money at risk and largest |z| current as alarms arrive."""
    alarms = decoded_alarm_stream(messages, drop_copies)
    return _complete_view(RP.alarm_metrics(alarms), path, f"{checkpoint_dir}/alarm-metrics",
                          trigger or {"processingTime": "5 seconds"})


def start_alarms_by_type(messages: DataFrame, path: str, checkpoint_dir: str,
                         trigger: dict | None = None,
                         drop_copies: bool = True) -> StreamingQuery:
    """Keep the alarm count per type (missing type as UNKNOWN) current."""
    alarms = decoded_alarm_stream(messages, drop_copies)
    return _complete_view(RP.alarms_by_type(alarms), path, f"{checkpoint_dir}/alarms-by-type",
                          trigger or {"processingTime": "5 seconds"})


def start_alarm_publisher(alarms: DataFrame, checkpoint_dir: str, *,
                          bootstrap_servers: str | None = None, topic: str = S.ALARM_TOPIC,
                          path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of alarms as unkeyed JSON messages to Kafka or to a folder."""
    from cardsentry.sources.alarms import alarm_payload

    trigger = trigger or {"processingTime": "5 seconds"}
    messages = alarms.select("seq", "alarm_type", alarm_payload().alias("msg_value"))
    if bootstrap_servers:
        return (_writer(messages.select(F.col("msg_value").alias("value")),
                        f"{checkpoint_dir}/publish", trigger)
                .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())
    return (_writer(messages, f"{checkpoint_dir}/publish", trigger)
            .format("parquet").option("path", path).start())


def split_topics(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records of both topics, read together, into transaction and alarm records."""
    txns = (records.filter(F.col("topic") == F.lit(S.TRANSACTION_TOPIC))
            .select("seq", "msg_key", "msg_value", "broker_ts"))
    alarms = (records.filter(F.col("topic") == F.lit(S.ALARM_TOPIC))
              .select("seq", "msg_value", "broker_ts"))
    return txns, alarms


def transaction_metrics(txns: DataFrame) -> DataFrame:
    """Count, label split and amount totals of decoded transactions."""
    anomalous = F.coalesce(F.col("is_anomaly"), F.lit(False))
    return txns.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(~anomalous).alias("normal_count"),
        F.count_if(anomalous).alias("anomaly_count"),
        RP.money_sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("total_amount"),
    ).select(
        "transaction_count", "normal_count", "anomaly_count", "total_amount",
        F.coalesce(F.try_divide(F.col("total_amount"), F.col("transaction_count").cast("double")),
                   F.lit(0.0)).alias("mean_amount"))


def start_transaction_metrics(messages: DataFrame, path: str, checkpoint_dir: str,
                              trigger: dict | None = None,
                              drop_copies: bool = True) -> StreamingQuery:
    """Keep the transaction monitor current as messages arrive."""
    txns = decoded_transaction_stream(messages, drop_copies)
    return _complete_view(transaction_metrics(txns), path, f"{checkpoint_dir}/txn-metrics",
                          trigger or {"processingTime": "5 seconds"})


def start_unique_cards(messages: DataFrame, path: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the exact number of distinct cards current; state holds one entry per card."""
    valid = classify_messages(messages).filter(F.col("reason").isNull()).select("card_id")
    cards = valid.dropDuplicates(["card_id"]).agg(F.count(F.lit(1)).alias("unique_cards"))
    return _complete_view(cards, path, f"{checkpoint_dir}/unique-cards",
                          trigger or {"processingTime": "5 seconds"})


def _top_view(rows: DataFrame, path: str, checkpoint: str, trigger: dict, rank_fn,
              schema) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = views.read_version(spark, path, schema, before=batch_id)
        merged = rank_fn(batch, previous)
        views.write_version(merged, path, batch_id)

    return _writer(rows, checkpoint, trigger).foreachBatch(publish).start()


LATEST_ALARMS_SCHEMA = "alarm_type string, rank int, seq bigint, card_id string, ts timestamp"
LATEST_TXNS_SCHEMA = "rank int, seq bigint, card_id string, amount double, ts timestamp"


def start_latest_alarms(messages: DataFrame, path: str, checkpoint_dir: str, n: int = 20,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` latest alarms of each type current (top-k of old top-k and new batch)."""
    spark = messages.sparkSession
    schema = spark.createDataFrame([], LATEST_ALARMS_SCHEMA).schema
    # Views name a missing type UNKNOWN, so new alarms do too before copies are dropped.
    decoded = classify_alarm_messages(messages).filter("valid").select(
        "seq", F.coalesce("alarm_type", F.lit("UNKNOWN")).alias("alarm_type"), "card_id", "ts")

    def rank(batch: DataFrame, previous: DataFrame) -> DataFrame:
        prev = previous.select("seq", "alarm_type", "card_id", "ts")
        return RP.latest_alarms_per_type(batch.unionByName(prev).distinct(), n)

    return _top_view(decoded, path, f"{checkpoint_dir}/latest-alarms",
                     trigger or {"processingTime": "5 seconds"}, rank, schema)


def start_latest_transactions(messages: DataFrame, path: str, checkpoint_dir: str,
                              n: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` latest decoded transactions current (amount missing as 0)."""
    spark = messages.sparkSession
    schema = spark.createDataFrame([], LATEST_TXNS_SCHEMA).schema
    valid = (classify_messages(messages).filter(F.col("reason").isNull())
             .select("seq", "card_id", "amount", "ts"))

    def rank(batch: DataFrame, previous: DataFrame) -> DataFrame:
        rows = batch.unionByName(previous.select("seq", "card_id", "amount", "ts"))
        return RP.latest_by_seq(rows, n, ["card_id", "amount", "ts"])

    return _top_view(valid, path, f"{checkpoint_dir}/latest-txns",
                     trigger or {"processingTime": "5 seconds"}, rank, schema)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query (useful with an ``availableNow`` trigger) and surface failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """Alarms written by a detection job; no rows if it has raised none."""
    written = S.ALARM_SCHEMA.fields + [T.StructField("lateness_seconds", T.DoubleType())]
    return spark.read.schema(T.StructType(written)).parquet(path)


# Columns of the staged (decoded) message table written by the decoder.
STAGED_COLUMNS = ["seq", "msg_value", "reason", "broker_ts", "card_id", "user_id", "lat", "lon",
                  "amount", "card_limit", "ts", "is_anomaly", "anomaly_type"]


def start_decoder(messages: DataFrame, staged_path: str, checkpoint_dir: str,
                  trigger: dict | None = None, drop_copies: bool = True) -> StreamingQuery:
    """Parse each raw transaction message once and append it to a staged table.

    The table is partitioned by ``outcome``: valid rows keep their typed columns,
    rejected rows their raw text and reason. The streaming file sink makes a
    micro-batch visible as a whole, so a detector may read the table meanwhile.
    """
    from cardsentry.plans.batch import REJECTED, VALID

    valid = F.col("reason").isNull()
    # Copies go after parsing, so that their shuffle carries typed columns instead of the raw text.
    staged = unique_messages(classify_messages(messages).select(
        F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "seq", F.when(~valid, F.col("msg_value")).alias("msg_value"),
        *[c for c in STAGED_COLUMNS if c not in ("seq", "msg_value")]), drop_copies)
    return (_writer(staged, f"{checkpoint_dir}/decoder", trigger or {"processingTime": "5 seconds"})
            .format("parquet").partitionBy("outcome").option("path", staged_path).start())


def staged_stream(spark: SparkSession, staged_path: str) -> DataFrame:
    """The valid rows of a staged table as a stream, in the order they were staged."""
    from cardsentry.plans.batch import VALID

    return staged_rows(spark, staged_path).filter(F.col("outcome") == VALID)


def read_quarantine(spark: SparkSession, staged_path: str) -> DataFrame:
    """Rejected messages of a staged table, one row per seq."""
    from cardsentry.plans.batch import REJECTED

    return (spark.read.parquet(staged_path).filter(F.col("outcome") == REJECTED)
            .select("seq", "msg_value", "reason").distinct())


def staged_alarms(spark: SparkSession, staged_path: str,
                  start_states: DataFrame | None = None) -> DataFrame:
    """Alarms on the staged valid transactions, scored with per-card state, as a stream."""
    rows = detector.RS.transactions_input(
        staged_stream(spark, staged_path).withColumn("ts_us", F.unix_micros("ts")))
    if start_states is not None:
        rows = rows.unionByName(detector.RS.states_input(start_states))
    return detector.detect(rows)


def start_detection_from_staged(spark: SparkSession, staged_path: str, alarm_path: str,
                                checkpoint_dir: str, trigger: dict | None = None,
                                start_states: DataFrame | None = None) -> StreamingQuery:
    """Score the staged valid transactions and append the alarms by date."""
    alarms = staged_alarms(spark, staged_path, start_states)
    return (_writer(alarms, f"{checkpoint_dir}/alarms", trigger or {"processingTime": "5 seconds"})
            .format("parquet").partitionBy("alarm_date").option("path", alarm_path).start())


def start_live_detection(messages: DataFrame, work: str, trigger: dict | None = None,
                         drop_copies: bool = True) -> list[StreamingQuery]:
    """The whole live system under the folder ``work``, as three queries side by side.

    The decoder stages transactions (``staged``, rejected ones included), the detector
    publishes its alarms to a topic folder (``topic``), and the store appends what it
    reads from there to the history (``history``). Each resumes where it stopped when
    started again with the same folder.
    """
    spark = messages.sparkSession
    decoder = start_decoder(messages, f"{work}/staged", f"{work}/checkpoints", trigger, drop_copies)
    publisher = start_alarm_publisher(staged_alarms(spark, f"{work}/staged"), f"{work}/checkpoints",
                                      path=f"{work}/topic", trigger=trigger)
    # A transaction can raise several alarms of one seq, and the topic folder holds each once.
    topic = growing_table(spark, f"{work}/topic", S.ALARM_MESSAGE_SCHEMA)
    return [decoder, publisher, *start_alarm_store(topic, f"{work}/history", f"{work}/unreadable",
                                                   f"{work}/checkpoints/store", trigger, drop_copies=False)]


def finish(queries: list[StreamingQuery]) -> None:
    """Let each query, in order, take up all that is there, then stop them all."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
