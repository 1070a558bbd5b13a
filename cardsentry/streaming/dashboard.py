"""A dashboard that keeps running: every panel, current while both topics are read.

One stream reads both topics and parses each message once. Every micro-batch adds its
new rows to the running figures and to the latest alarms and transactions, and writes
the live view anew. A second stream does nothing but tick, and reads the history panels
again at each tick. Both resume where they stopped when started with the same folder.

Unreadable messages are skipped. The stream remembers every card, to count each once,
and every ``seq`` if the topics can hold copies; the RocksDB state store suits both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions import money_text, score_text
from cardsentry.operators import reports as RP
from cardsentry.sources.alarms import classify_alarm_messages
from cardsentry.sources.transactions import classify_messages
from cardsentry.streaming import views
from cardsentry.streaming.jobs import transaction_metrics

PANEL_SCHEMA = "panel string, item string, position int, value double, record string"
HISTORY_REFRESH = "5 seconds"
LATEST_ALARMS = 20
LATEST_TRANSACTIONS = 100
#: Figures that are shown, as 0, even before anything was read.
SINGLE_FIGURES = [
    ("alarms", "alarm_count"), ("alarms", "money_at_risk"), ("alarms", "max_abs_zscore"),
    ("transactions", "transaction_count"), ("transactions", "normal_count"), ("transactions", "anomaly_count"),
    ("transactions", "unique_cards"), ("history_total", "stored_alarm_count"),
]


def _entries(df: DataFrame, panel: str, item: Column, value: Column | None = None,
             position: Column | None = None, record: Column | None = None) -> DataFrame:
    """Panel rows from the rows of ``df``."""
    def or_null(column: Column | None) -> Column:
        return F.lit(None) if column is None else column
    return df.select(F.lit(panel).alias("panel"), item.alias("item"),
                     F.coalesce(or_null(position), F.lit(0)).cast("int").alias("position"),
                     or_null(value).cast("double").alias("value"), or_null(record).cast("string").alias("record"))


def _figures(one_row: DataFrame, panel: str) -> DataFrame:
    """Panel rows from the columns of a one-row table."""
    doubles = one_row.select([F.col(c).cast("double") for c in one_row.columns])
    return _entries(doubles.unpivot([], doubles.columns, "item", "value"), panel, F.col("item"), F.col("value"))


def topic_rows(transactions: DataFrame, alarms: DataFrame, drop_copies: bool = True) -> DataFrame:
    """The readable messages of both topics, and a row of the kind ``card`` for each card seen first."""
    txns = (classify_messages(transactions).filter(F.col("reason").isNull())
            .select(F.explode(F.array(F.lit("transaction"), F.lit("card"))).alias("kind"),
                    "seq", "card_id", "amount", "is_anomaly"))
    readable = (classify_alarm_messages(alarms).filter("valid")
                .select(F.lit("alarm").alias("kind"), "seq", "alarm_type", "amount", "attempted_amount", "z_score"))
    rows = txns.unionByName(readable, allowMissingColumns=True)
    is_card = F.col("kind") == "card"
    keyed = rows.withColumn("key", F.when(is_card, F.col("card_id")).otherwise(F.col("seq").cast("string")))
    if drop_copies:
        return keyed.dropDuplicates(["kind", "key"])
    return keyed.filter(~is_card).unionByName(keyed.filter(is_card).dropDuplicates(["kind", "key"]))


def update_panels(new: DataFrame, shown: DataFrame) -> DataFrame:
    """The live panels once the rows ``new`` are added to those ``shown``."""
    txns, alarms = new.filter("kind = 'transaction'"), new.filter("kind = 'alarm'")
    cards = new.agg(F.count_if(F.col("kind") == "card").alias("unique_cards"))
    types = RP.alarms_by_type(alarms)
    figures = (_figures(RP.alarm_metrics(alarms), "alarms")
               .unionByName(_figures(transaction_metrics(txns).drop("mean_amount"), "transactions"))
               .unionByName(_figures(cards, "transactions"))
               .unionByName(_entries(types, "alarms_by_type", F.col("alarm_type"), F.col("alarm_count")))
               .unionByName(shown.filter("record is null")))
    merged = F.when(F.col("item") == "max_abs_zscore", F.max("value")).otherwise(F.sum("value"))
    figures = figures.groupBy("panel", "item", "position").agg(merged.alias("value"))

    latest = (_entries(alarms, "latest_alarms", F.coalesce("alarm_type", F.lit("UNKNOWN")), record=F.col("seq"))
              .unionByName(_entries(txns, "latest_transactions", F.lit(""), record=F.col("seq")))
              .unionByName(shown.filter("record is not null")))
    newest = Window.partitionBy("panel", "item").orderBy(F.col("record").cast("long").desc())
    latest = (latest.withColumn("position", F.row_number().over(newest))
              .filter(F.col("position") <= LATEST_TRANSACTIONS)
              .filter((F.col("panel") == "latest_transactions") | (F.col("position") <= LATEST_ALARMS)))
    return figures.unionByName(latest, allowMissingColumns=True)


def history_panels(docs: DataFrame) -> DataFrame:
    """The panels over the stored alarm history."""
    kind = F.coalesce("alarm_type", F.lit("UNKNOWN"))
    by_type = docs.groupBy(kind.alias("item")).agg(F.count("*").alias("n"))
    return (_entries(by_type, "history_by_type", F.col("item"), F.col("n"))
            .unionByName(_figures(RP.stored_alarm_count(docs), "history_total"))
            .unionByName(_entries(RP.recent_alarms(docs), "history", F.lit(""), position=F.col("rank"),
                                  record=F.col("doc_id"))))


def start_dashboard(transactions: DataFrame, alarms: DataFrame, history_path: str, work: str,
                    trigger: dict | None = None, history_trigger: dict | None = None,
                    drop_copies: bool = True) -> list[StreamingQuery]:
    """Keep all panels current under the folder ``work``; ``read_panels`` shows them.

    ``transactions`` and ``alarms`` are streams of raw messages, ``history_path`` is the
    stored alarm history. By default a micro-batch starts as soon as there are messages.
    """
    spark = transactions.sparkSession
    schema = spark.createDataFrame([], PANEL_SCHEMA).schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        shown = views.read_version(batch.sparkSession, f"{work}/live", schema, before=batch_id)
        views.write_version(update_panels(batch, shown), f"{work}/live", batch_id)
        batch.unpersist()

    def refresh(tick: DataFrame, batch_id: int) -> None:
        docs = tick.sparkSession.read.parquet(history_path)
        views.write_version(history_panels(docs), f"{work}/history", batch_id)

    live = (topic_rows(transactions, alarms, drop_copies).writeStream.queryName("dashboard-live")
            .option("checkpointLocation", f"{work}/checkpoints/live")
            .trigger(**(trigger or {"processingTime": "0 seconds"})).foreachBatch(publish).start())
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    history = (ticks.writeStream.queryName("dashboard-history")
               .option("checkpointLocation", f"{work}/checkpoints/history")
               .trigger(**(history_trigger or {"processingTime": HISTORY_REFRESH})).foreachBatch(refresh).start())
    return [live, history]


def read_panels(spark: SparkSession, work: str) -> DataFrame:
    """Every panel's rows as they are now: panel, item, position, value and record.

    Figures have a value and position 0. Lists have positions from 1, newest first, and
    name their record: a message's ``seq`` or a stored alarm's id.
    """
    schema = spark.createDataFrame([], PANEL_SCHEMA).schema
    rows = views.read_version(spark, f"{work}/live", schema).unionByName(
        views.read_version(spark, f"{work}/history", schema))
    zeros = spark.createDataFrame([(*figure, 0, 0.0, None) for figure in SINGLE_FIGURES], schema)
    missing = zeros.join(rows, ["panel", "item"], "left_anti").select(*schema.fieldNames())

    def total(item: str) -> Column:
        return F.sum(F.when((F.col("panel") == "transactions") & (F.col("item") == item), F.col("value")))
    mean = rows.agg(F.coalesce(F.try_divide(total("total_amount"), total("transaction_count")), F.lit(0.0)).alias("mean"))
    return (rows.filter("not (panel = 'transactions' and item = 'total_amount')").unionByName(missing)
            .unionByName(_entries(mean, "transactions", F.lit("mean_amount"), F.col("mean"))))


def headline_figures(panels: DataFrame) -> DataFrame:
    """(item, text): the single figures of the panels on alarms and transactions, as people read them."""
    item, value = F.col("item"), F.col("value")
    text = (F.when(item.isin("money_at_risk", "mean_amount"), money_text(value))
            .when(item == "max_abs_zscore", score_text(value))
            .otherwise(value.cast("decimal(38,0)").cast("string")))
    return panels.where(F.col("panel").isin("alarms", "transactions")).select("item", text.alias("text"))
