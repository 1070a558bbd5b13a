"""Named jobs over a folder of tables, one function per report or job.

Each function takes a session and a folder holding the Parquet tables
(``txn_messages``, ``card_txns``, ``alarm_messages``, ``alarm_docs``) and
returns a batch DataFrame. Jobs that write (alarm table, state table,
history, streaming sinks) write under a fresh folder inside the session's
checkpoint folder and return what they wrote, read back. Streaming jobs run
with an ``availableNow`` trigger over the table read as a stream.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import utc_date
from cardsentry.operators import evidence, fraud_model, review, traffic, tuning
from cardsentry.operators import rule_list as RL
from cardsentry.operators import reports as RP
from cardsentry.operators import rules as R
from cardsentry.plans import batch as B
from cardsentry.session import fresh_work_dir, prepare_session, spread
from cardsentry.sources import alarms as AL
from cardsentry.sources import transactions as TX
from cardsentry.streaming import compaction, dashboard, rule_stream
from cardsentry.streaming import jobs as SJ
from cardsentry.streaming import sources as SS
from cardsentry.streaming import views

AVAILABLE_NOW = {"availableNow": True}


def _cores(spark: SparkSession) -> int | None:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a table lies; jobs that read it need this package on the workers."""
    prepare_session(spark)
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def _txn_messages(spark, folder):
    return spread(read_table(spark, folder, "txn_messages"))


def _card_txns(spark, folder):
    return read_table(spark, folder, "card_txns")


def _alarm_messages(spark, folder):
    return spread(read_table(spark, folder, "alarm_messages"))


def _alarm_docs(spark, folder):
    return read_table(spark, folder, "alarm_docs")


def _decoded_alarms(spark, folder):
    return AL.decode_alarms(_alarm_messages(spark, folder))


# --- transaction topic --------------------------------------------------------

def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return TX.decode_transactions(_txn_messages(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of unscorable messages, written to a quarantine table and read back."""
    path = f"{fresh_work_dir(spark, 'quarantine')}/rejected"
    TX.rejected_messages(_txn_messages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return TX.rejection_summary(_txn_messages(spark, folder))


def encode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows as keyed topic messages, written to a topic folder and read back."""
    path = f"{fresh_work_dir(spark, 'topic')}/raw_transactions"
    TX.write_messages(TX.encode_transactions(_card_txns(spark, folder)), path)
    return spark.read.parquet(path)


def transaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction topic replayed as a stream into a raw-record sink, read back."""
    work = fresh_work_dir(spark, "transaction-stream")
    raw = SS.transaction_stream(spark, table_path(spark, folder, "txn_messages"),
                                partitions=_cores(spark))
    q = (SS.unique_messages(raw).writeStream.format("parquet").option("path", f"{work}/records")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())
    SJ.await_all([q])
    return spark.read.parquet(f"{work}/records").select("seq", "msg_key", "msg_value", "broker_ts")


def traffic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts and places of the incoming transactions per source label, region by region."""
    path = f"{fresh_work_dir(spark, 'traffic')}/transactions"
    decode_transactions(spark, folder).select("anomaly_type", "lat", "lon", "card_id", "amount").write.parquet(path)
    return traffic.traffic_distribution(spark.read.parquet(path))


# --- alarm topic and history ----------------------------------------------------

def decode_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_alarms(spark, folder)


def rejected_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return AL.rejected_alarms(_alarm_messages(spark, folder))


def store_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm store job over the alarm topic replayed as a stream; history read back."""
    work = fresh_work_dir(spark, "alarm-store")
    raw = SS.alarm_stream(spark, table_path(spark, folder, "alarm_messages"), partitions=_cores(spark))
    SJ.await_all(SJ.start_alarm_store(raw, f"{work}/history", f"{work}/rejected",
                                      f"{work}/checkpoints", AVAILABLE_NOW))
    return AL.read_history(spark, f"{work}/history")


def consolidate_alarm_history(spark: SparkSession, folder: str) -> DataFrame:
    """The exported alarm store and the alarm topic merged into one history, each alarm once."""
    path = f"{fresh_work_dir(spark, 'merged-history')}/history"
    return B.consolidate_history(spark, _alarm_docs(spark, folder), _decoded_alarms(spark, folder), path)


def compact_alarm_history(spark: SparkSession, folder: str, slices: int = 12) -> DataFrame:
    """Alarms and data files per date of a history whose small files were merged while the store appended.

    The alarm topic is replayed in ``slices`` micro-batches, in arrival order.
    """
    work = fresh_work_dir(spark, "compacted-history")
    read_table(spark, folder, "alarm_messages").repartitionByRange(slices, "seq").write.parquet(f"{work}/topic")
    history = compaction.CompactedHistory(spark, f"{work}/history")
    store = history.start_store(SS.alarm_stream(spark, f"{work}/topic", max_files_per_trigger=1), AVAILABLE_NOW)
    while not store.awaitTermination(1):
        history.merge()
        history.remove_merged()
    while history.merge():
        pass
    history.remove_merged(keep_seconds=0)
    return history.files_per_date()


def encode_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Archive alarms as unkeyed topic messages, written to a topic folder and read back."""
    path = f"{fresh_work_dir(spark, 'topic')}/alarms"
    AL.encode_alarms(R.all_alarms(_card_txns(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics read together: topic, seq and whether the message can be read."""
    txn = (TX.classify_messages(_txn_messages(spark, folder))
           .select(F.lit(S.TRANSACTION_TOPIC).alias("topic"), "seq",
                   F.col("reason").isNull().alias("valid")))
    alarm = (AL.classify_alarm_messages(_alarm_messages(spark, folder))
             .select(F.lit(S.ALARM_TOPIC).alias("topic"), "seq", "valid"))
    return txn.unionByName(alarm).distinct()


def alarm_history(spark: SparkSession, folder: str, alarm_type: str | None = None) -> DataFrame:
    return AL.alarm_history(_alarm_docs(spark, folder), alarm_type)


# --- rules over the archive ------------------------------------------------------

def limit_exceeded(spark: SparkSession, folder: str) -> DataFrame:
    return R.limit_exceeded(_card_txns(spark, folder))


def amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return R.amount_zscore(_card_txns(spark, folder))


def high_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_frequency(_card_txns(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    return R.impossible_travel(_card_txns(spark, folder))


def unusual_location(spark: SparkSession, folder: str) -> DataFrame:
    return R.unusual_location(_card_txns(spark, folder))


def rolling_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.rolling_amount_stats(_card_txns(spark, folder))


def travel_legs(spark: SparkSession, folder: str) -> DataFrame:
    return R.travel_legs(_card_txns(spark, folder))


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.recent_activity(_card_txns(spark, folder))


def known_locations(spark: SparkSession, folder: str) -> DataFrame:
    return R.known_locations(_card_txns(spark, folder))


def all_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All five rules over the archive; the alarm table is written and read back."""
    path = f"{fresh_work_dir(spark, 'alarms')}/alarms"
    B.write_alarm_table(R.all_alarms(_card_txns(spark, folder)), path)
    return B.read_alarm_table(spark, path)


def multi_rule_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return R.multi_rule_transactions(_card_txns(spark, folder))


def label_alarm_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return R.label_alarm_agreement(_card_txns(spark, folder))


def tune_rule_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms, precision and recall of each rule with other thresholds, by the source's labels."""
    return tuning.tune_thresholds(_card_txns(spark, folder))


def alarm_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions that each archive alarm rests on."""
    return evidence.alarm_evidence(_card_txns(spark, folder))


def train_fraud_model(spark: SparkSession, folder: str, training_share: float = 0.7) -> DataFrame:
    """Fraud scores of the later transactions, by a model trained on the labels of the earlier ones.

    Without both labels in the training part there is no model, and scores are null.
    """
    work = fresh_work_dir(spark, "fraud-model")
    fraud_model.transaction_features(_card_txns(spark, folder)).write.parquet(f"{work}/features")
    rows = spark.read.parquet(f"{work}/features")
    first = fraud_model.seq_at_rank(rows, math.floor(rows.count() * Decimal(str(training_share))))
    if first is None:
        return rows.limit(0).select("seq", "card_id", F.lit(None).cast("double").alias("score"))
    later = rows.where(F.col("seq") >= first)
    if not fraud_model.train(rows.where(F.col("seq") < first), f"{work}/model"):
        return later.select("seq", "card_id", F.lit(None).cast("double").alias("score"))
    return fraud_model.score(later, f"{work}/model")


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's alarms gathered into cases by owner and time."""
    return review.fraud_cases(_card_txns(spark, folder))


def correct_late_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms that late arrivals caused or hid; the corrected alarm table is written."""
    work = fresh_work_dir(spark, "corrected-alarms")
    archive = _card_txns(spark, folder)
    B.write_alarm_table(review.alarms_in_event_order(archive), f"{work}/corrected")
    B.write_alarm_table(R.all_alarms(archive), f"{work}/arrival")
    return review.order_differences(B.read_alarm_table(spark, f"{work}/arrival"),
                                    B.read_alarm_table(spark, f"{work}/corrected"))


def compromise_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Where cards were used before they first travelled impossibly fast."""
    return review.compromise_areas(_card_txns(spark, folder))


CARD_RULE_STATE_COLUMNS = ["card_id", "amount_history", "recent_times", "last_seq", "last_ts",
                           "last_lat", "last_lon", "place_count"]


def card_rule_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's state after its archive history; the full state table is written."""
    path = f"{fresh_work_dir(spark, 'card-state')}/states"
    B.write_card_states(_card_txns(spark, folder), path)
    return spark.read.parquet(path).select(*CARD_RULE_STATE_COLUMNS)


def card_rule_state_full(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's complete state, learnt places included, from which detection can resume."""
    path = f"{fresh_work_dir(spark, 'card-state')}/states"
    B.write_card_states(_card_txns(spark, folder), path)
    return spark.read.schema(S.CARD_STATE_SCHEMA).parquet(path).select(
        *[c for c in CARD_RULE_STATE_COLUMNS if c != "place_count"], F.col("max_ts").alias("latest_ts"), "places")


def backfill_alarms_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms on the raw messages when each card's archive history comes first."""
    decoded = TX.decode_transactions(_txn_messages(spark, folder))
    return B.backfill_alarms_batch(_card_txns(spark, folder), decoded)


def detect_alarms_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Batch detection run one arrival day at a time, each day resuming from the card
    states the previous day wrote; gives the same alarms as one run over everything.

    A card's messages arrive in seq order and broker time grows with seq, so
    arrival days are seq ranges, and copies of a message share its day.
    """
    work = fresh_work_dir(spark, "detect-daily")
    messages = _txn_messages(spark, folder)
    day = utc_date(F.col("broker_ts"))
    days = [r[0] for r in messages.select(day.alias("d")).distinct().orderBy("d").collect()]
    states = None
    for d in days:
        start = dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc)
        # A range on the raw column, so the day's filter reaches the Parquet scan.
        today = messages.filter((F.col("broker_ts") >= F.lit(start))
                                & (F.col("broker_ts") < F.lit(start + dt.timedelta(days=1))))
        out = f"{work}/states/day={d.isoformat()}"
        B.detect_increment(spark, today, states, f"{work}/alarms/day={d.isoformat()}", out,
                           f"{work}/runs/day={d.isoformat()}")
        states = out
    if not days:
        return spark.createDataFrame([], S.ALARM_SCHEMA)
    return B.read_alarm_table(spark, f"{work}/alarms")


def detect_alarms_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch detection over raw messages; alarm table and quarantine written."""
    work = fresh_work_dir(spark, "detect-batch")
    return B.detect_alarms_batch(spark, _txn_messages(spark, folder), f"{work}/alarms",
                                 f"{work}/rejected", f"{work}/staged")


def detect_with_added_rule(spark: SparkSession, folder: str,
                           rules: Sequence[RL.Rule] = (*RL.BUILT_IN, RL.RepeatedTransaction())) -> DataFrame:
    """Batch detection over raw messages with a list of rules; alarm table and quarantine written."""
    work = fresh_work_dir(spark, "detect-rules")
    return B.detect_with_rules(spark, _txn_messages(spark, folder), rules, f"{work}/alarms",
                               f"{work}/rejected", f"{work}/staged")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """How the alarms of batch detection change once amounts sent as text are repaired."""
    work = fresh_work_dir(spark, "replay-quarantine")
    messages = _txn_messages(spark, folder)
    B.detect_alarms_batch(spark, messages, f"{work}/alarms", f"{work}/rejected", f"{work}/staged")
    return B.replay_quarantine(spark, messages, f"{work}/alarms", f"{work}/corrected-alarms",
                               f"{work}/changes", f"{work}/repaired")


# --- reports over the alarm topic ------------------------------------------------

def money_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return RP.money_at_risk(_decoded_alarms(spark, folder))


def alarms_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return RP.alarms_by_type(_decoded_alarms(spark, folder))


def max_abs_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return RP.max_abs_zscore(_decoded_alarms(spark, folder))


def alarm_total(spark: SparkSession, folder: str) -> DataFrame:
    return RP.alarm_total(_decoded_alarms(spark, folder))


def latest_alarms_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return RP.latest_alarms_per_type(_decoded_alarms(spark, folder))


def alarms_of_type(spark: SparkSession, folder: str,
                   alarm_type: str = S.IMPOSSIBLE_TRAVEL) -> DataFrame:
    return RP.alarms_of_type(_decoded_alarms(spark, folder), alarm_type)


# --- reports over the archive ------------------------------------------------------

def transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    return RP.transaction_count(_card_txns(spark, folder))


def unique_cards(spark: SparkSession, folder: str) -> DataFrame:
    return RP.unique_cards(_card_txns(spark, folder))


def unique_cards_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return RP.unique_cards_estimate(_card_txns(spark, folder))


def label_split(spark: SparkSession, folder: str) -> DataFrame:
    return RP.label_split(_card_txns(spark, folder))


def amount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return RP.amount_summary(_card_txns(spark, folder))


def transaction_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return RP.transaction_monitor(_card_txns(spark, folder))


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return RP.latest_transactions(_card_txns(spark, folder))


def flatten_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return RP.flatten_transactions(_card_txns(spark, folder))


# --- reports over the stored history -------------------------------------------------

def stored_alarm_count(spark: SparkSession, folder: str) -> DataFrame:
    return RP.stored_alarm_count(_alarm_docs(spark, folder))


def stored_alarms_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return RP.stored_alarms_by_type(_alarm_docs(spark, folder))


def sorted_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RP.sorted_type_counts(_alarm_docs(spark, folder))


def recent_alarms(spark: SparkSession, folder: str, n: int = 200,
                  alarm_type: str | None = None) -> DataFrame:
    return RP.recent_alarms(_alarm_docs(spark, folder), n, alarm_type)


def amount_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return RP.amount_at_risk(_alarm_docs(spark, folder))


def stored_money_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return RP.stored_money_at_risk(_alarm_docs(spark, folder))


def repeated_stored_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return RP.repeated_stored_alarms(_alarm_docs(spark, folder))


def flatten_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return RP.flatten_alarms(_alarm_docs(spark, folder))


# --- streaming ---------------------------------------------------------------------

def _run_detection(spark, folder, start_states=None):
    """Decode the topic once into a staged table, then stream it through the detector."""
    work = fresh_work_dir(spark, "stream-detect")
    raw = SS.transaction_stream(spark, table_path(spark, folder, "txn_messages"),
                                partitions=_cores(spark))
    SJ.await_all([SJ.start_decoder(raw, f"{work}/staged", f"{work}/checkpoints",
                                   AVAILABLE_NOW)])
    SJ.await_all([SJ.start_detection_from_staged(spark, f"{work}/staged", f"{work}/alarms",
                                                 f"{work}/checkpoints", AVAILABLE_NOW,
                                                 start_states)])
    return SJ.read_alarms(spark, f"{work}/alarms")


def stream_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming detection over the transaction topic replayed as a stream."""
    return _run_detection(spark, folder).select(*S.ALARM_COLUMNS)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms the streaming detector raised on late transactions, with their lateness."""
    alarms = _run_detection(spark, folder)
    return alarms.filter(F.col("lateness_seconds") > 0).select(*S.ALARM_COLUMNS,
                                                               "lateness_seconds")


def stream_alarms_from_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming detection whose cards start from state learnt from the archive."""
    work = fresh_work_dir(spark, "backfill")
    B.write_card_states(_card_txns(spark, folder), f"{work}/states")
    states = spark.readStream.schema(S.CARD_STATE_SCHEMA).parquet(f"{work}/states")
    return _run_detection(spark, folder, start_states=states).select(*S.ALARM_COLUMNS)


def detect_publish_store(spark: SparkSession, folder: str) -> DataFrame:
    """The live system end to end: transactions scored as they arrive, alarms published to
    a topic and stored from there; the history read back."""
    work = fresh_work_dir(spark, "live-detection")
    raw = SS.transaction_stream(spark, table_path(spark, folder, "txn_messages"), partitions=_cores(spark))
    SJ.finish(SJ.start_live_detection(raw, work, {"processingTime": "0 seconds"}))
    return AL.read_history(spark, f"{work}/history").select(
        "alarm_type", "card_id", "event_time", "ts", "alarm_date", *S.DETAIL_NAMES)


def _view_job(spark, folder, name, start, table, schema_of):
    work = fresh_work_dir(spark, name)
    read = SS.alarm_stream if table == "alarm_messages" else SS.transaction_stream
    raw = read(spark, table_path(spark, folder, table), partitions=_cores(spark))
    q = start(raw, f"{work}/view", f"{work}/checkpoints", trigger=AVAILABLE_NOW)
    SJ.await_all([q])
    return views.read_version(spark, f"{work}/view", schema_of(spark))


def _schema(ddl):
    return lambda spark: spark.createDataFrame([], ddl).schema


ALARM_METRICS_SCHEMA = "alarm_count bigint, money_at_risk double, max_abs_zscore double"
TXN_METRICS_SCHEMA = ("transaction_count bigint, normal_count bigint, anomaly_count bigint, "
                      "total_amount double, mean_amount double")


def update_live_rules(spark: SparkSession, folder: str,
                      at: dt.datetime = dt.datetime(2026, 2, 8, tzinfo=dt.timezone.utc),
                      rules: Sequence[RL.Rule] = (RL.LimitExceeded(), RL.AmountZscore(5.0), RL.HighFrequency(),
                                                  RL.ImpossibleTravel(2000.0), RL.UnusualLocation())) -> DataFrame:
    """Alarms of a running detector whose thresholds change at a time, with what it has learnt kept.

    The first detector stops before the earliest message from ``at`` on; the second one starts
    from its card states, with ``rules``, and goes on from there.
    """
    work = fresh_work_dir(spark, "update-rules")
    cut = (read_table(spark, folder, "txn_messages").where(F.col("broker_ts") >= F.lit(at))
           .agg(F.min("seq")).first()[0])
    raw = SS.transaction_stream(spark, table_path(spark, folder, "txn_messages"), partitions=_cores(spark))
    SJ.await_all([SJ.start_decoder(raw, f"{work}/staged", f"{work}/checkpoints", AVAILABLE_NOW)])
    rows = SJ.staged_stream(spark, f"{work}/staged").withColumn("ts_us", F.unix_micros("ts"))
    before = rows if cut is None else rows.where(F.col("seq") < cut)
    SJ.await_all([rule_stream.start_rules(before, RL.BUILT_IN, f"{work}/alarms-1", f"{work}/checkpoints/detector-1",
                                          AVAILABLE_NOW)])
    first = rule_stream.read_alarms(spark, f"{work}/alarms-1").select(F.lit(1).alias("detector"), "*")
    if cut is None:
        return first
    rule_stream.saved_states(spark, f"{work}/checkpoints/detector-1").write.parquet(f"{work}/states")
    states = spark.readStream.schema(rule_stream.STATES).parquet(f"{work}/states")
    SJ.await_all([rule_stream.start_rules(rows.where(F.col("seq") >= cut), rules, f"{work}/alarms-2",
                                          f"{work}/checkpoints/detector-2", AVAILABLE_NOW, states)])
    return first.unionByName(rule_stream.read_alarms(spark, f"{work}/alarms-2", rules).select(
        F.lit(2).alias("detector"), "*"), allowMissingColumns=True)


def stream_alarm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _view_job(spark, folder, "alarm-metrics", SJ.start_alarm_metrics, "alarm_messages",
                     _schema(ALARM_METRICS_SCHEMA))


def stream_transaction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _view_job(spark, folder, "txn-metrics", SJ.start_transaction_metrics, "txn_messages",
                     _schema(TXN_METRICS_SCHEMA))


def stream_unique_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _view_job(spark, folder, "unique-cards", SJ.start_unique_cards, "txn_messages",
                     _schema("unique_cards bigint"))


def stream_latest_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return _view_job(spark, folder, "latest-alarms", SJ.start_latest_alarms, "alarm_messages",
                     _schema(SJ.LATEST_ALARMS_SCHEMA))


def stream_latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _view_job(spark, folder, "latest-txns", SJ.start_latest_transactions, "txn_messages",
                     _schema(SJ.LATEST_TXNS_SCHEMA))


def dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel, live and historical, as (panel, metric, value) rows.

    Live panels run as streams over both topics; history panels query the
    stored alarm documents. Each panel is melted to long form and the panels
    are stacked, so no join is needed to put them side by side.
    """
    def melt(df: DataFrame, panel: str) -> DataFrame:
        cols = [c for c in df.columns]
        return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
                .unpivot([], cols, "metric", "value")
                .select(F.lit(panel).alias("panel"), "metric", "value"))

    docs = _alarm_docs(spark, folder)
    by_type = RP.stored_alarms_by_type(docs).select(
        F.lit("stored_alarms_by_type").alias("panel"),
        F.coalesce(F.col("alarm_type"), F.lit("")).alias("metric"),
        F.col("stored_count").cast("double").alias("value"))
    latest = stream_latest_alarms(spark, folder).groupBy("alarm_type").agg(
        F.max("seq").cast("double").alias("value")).select(
        F.lit("latest_alarm_seq").alias("panel"), F.col("alarm_type").alias("metric"), "value")
    recent = RP.recent_alarms(docs).agg(F.count(F.lit(1)).alias("recent_alarms"))
    live_by_type = _view_job(spark, folder, "alarms-by-type", SJ.start_alarms_by_type,
                             "alarm_messages", _schema("alarm_type string, alarm_count bigint"))
    panels = [
        live_by_type.select(F.lit("alarms_by_type").alias("panel"),
                            F.col("alarm_type").alias("metric"),
                            F.col("alarm_count").cast("double").alias("value")),
        melt(stream_alarm_metrics(spark, folder), "alarm_metrics"),
        melt(stream_transaction_metrics(spark, folder), "transaction_metrics"),
        melt(stream_unique_cards(spark, folder), "unique_cards"),
        melt(stream_latest_transactions(spark, folder).agg(
            F.max("seq").alias("latest_seq")), "latest_transactions"),
        melt(RP.stored_alarm_count(docs), "stored_alarm_count"),
        melt(recent, "recent_alarms"),
        by_type,
        latest,
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of the running dashboard once it has read all of both topics."""
    work = fresh_work_dir(spark, "dashboard")
    txns = SS.transaction_stream(spark, table_path(spark, folder, "txn_messages"), partitions=_cores(spark))
    alarms = SS.alarm_stream(spark, table_path(spark, folder, "alarm_messages"), partitions=_cores(spark))
    SJ.await_all(dashboard.start_dashboard(txns, alarms, table_path(spark, folder, "alarm_docs"), work,
                                           AVAILABLE_NOW, AVAILABLE_NOW))
    return dashboard.read_panels(spark, work)


def headline_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures on alarms and transactions as formatted texts."""
    return dashboard.headline_figures(live_dashboard(spark, folder))
