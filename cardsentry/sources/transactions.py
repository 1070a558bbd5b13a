"""Transaction topic: decode raw messages, quarantine bad ones, encode typed rows.

A raw message is parsed once into a VARIANT; every field check and extraction
reads that value, so validity, the rejection reason and the typed columns
come from a single pass with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import format_iso_utc, parse_iso_instant
from cardsentry.sources import json_fields as J

# Rejection reasons, in the order they are tested.
NOT_OBJECT = "not_object"
NO_CARD = "no_card"
BAD_TIMESTAMP = "bad_timestamp"
BAD_LOCATION = "bad_location"
BAD_FIELD = "bad_field"
REJECTION_REASONS = (NOT_OBJECT, NO_CARD, BAD_TIMESTAMP, BAD_LOCATION, BAD_FIELD)


_PATHS = {
    "card_id": "$.card_id", "user_id": "$.user_id", "timestamp": "$.timestamp",
    "location": "$.location", "lat": "$.location.lat", "lon": "$.location.lon",
    "amount": "$.amount", "limit": "$.limit", "is_anomaly": "$.is_anomaly",
    "anomaly_type": "$.anomaly_type",
}


def _optional_ok(name: str, check) -> Column:
    return J.absent_or_null(name) | check(name)


def _amount_reader(repair: bool):
    """How amounts are checked and read: numbers only, or also strings that spell one."""
    if not repair:
        return J.is_number, J.double_at
    return (lambda name: J.is_number(name) | J.is_spelled_number(name, _PATHS[name]),
            lambda name, path: F.coalesce(J.double_at(name, path), J.spelled_double_at(name, path)))


def classify_messages(messages: DataFrame, repair_amounts: bool = False) -> DataFrame:
    """Every raw message with its typed fields and its rejection reason (null if valid).

    Keeps ``seq``, ``msg_value`` and ``broker_ts``; does not de-duplicate. With
    ``repair_amounts``, amounts and limits sent as text count as the numbers they spell,
    and the column ``repaired`` tells the messages that are valid only thanks to that.
    """
    is_amount, amount_at = _amount_reader(repair_amounts)
    text = F.col("msg_value")
    parsed = messages.select("seq", "msg_value", "broker_ts", J.parse(text).alias(J.PARSED))
    typed = J.with_types(parsed, _PATHS)
    values = typed.select(
        "seq", "msg_value", "broker_ts",
        J.is_object(text, F.col(J.PARSED)).alias("_object"),
        J.is_string("card_id").alias("_card_ok"),
        (J.is_json_object("location") & J.is_number("lat") & J.is_number("lon")).alias("_loc_ok"),
        (_optional_ok("amount", is_amount) & _optional_ok("limit", is_amount)
         & _optional_ok("is_anomaly", J.is_boolean) & _optional_ok("anomaly_type", J.is_string)
         & _optional_ok("user_id", J.is_string)).alias("_fields_ok"),
        J.string_at("timestamp", "$.timestamp").alias("_ts_text"),
        J.string_at("card_id", "$.card_id").alias("card_id"),
        J.string_at("user_id", "$.user_id").alias("user_id"),
        J.double_at("lat", "$.location.lat").alias("lat"),
        J.double_at("lon", "$.location.lon").alias("lon"),
        F.coalesce(amount_at("amount", "$.amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(amount_at("limit", "$.limit"), F.lit(0.0)).alias("card_limit"),
        F.coalesce(J.boolean_at("is_anomaly", "$.is_anomaly"), F.lit(False)).alias("is_anomaly"),
        F.coalesce(J.string_at("anomaly_type", "$.anomaly_type"),
                   F.lit("NONE")).alias("anomaly_type"),
        (J.is_string("amount") | J.is_string("limit")).alias("_spelled"),
    )
    stamped = values.withColumn("ts", parse_iso_instant(F.col("_ts_text")))
    reason = (F.when(~F.col("_object"), F.lit(NOT_OBJECT))
              .when(~F.col("_card_ok"), F.lit(NO_CARD))
              .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
              .when(~F.col("_loc_ok"), F.lit(BAD_LOCATION))
              .when(~F.col("_fields_ok"), F.lit(BAD_FIELD)))
    repaired = [(reason.isNull() & F.col("_spelled")).alias("repaired")] if repair_amounts else []
    return J.materialize(stamped.select(
        "seq", "msg_value", "broker_ts", reason.alias("reason"), "card_id", "user_id", "lat",
        "lon", "amount", "card_limit", "ts", "is_anomaly", "anomaly_type", *repaired))


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed transactions from raw messages: valid messages only, one row per seq."""
    return (classify_messages(messages).filter(F.col("reason").isNull())
            .select(*S.TRANSACTION_COLUMNS).distinct())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: one row per seq whose message cannot be scored, with the first reason."""
    return (classify_messages(messages).filter(F.col("reason").isNotNull())
            .select("seq", "msg_value", "reason").distinct())


def rejection_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason and their share of all distinct messages.

    One aggregation gives counts for every outcome, valid included; the total
    is a sum over those few rows, so no second scan or join is needed.
    """
    per_seq = classify_messages(messages).select("seq", "reason").distinct()
    counts = per_seq.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("messages") / total)
            .filter(F.col("reason").isNotNull())
            .select("reason", "messages", "share"))


def transaction_payload(card_id: Column, user_id: Column, lat: Column, lon: Column,
                        amount: Column, card_limit: Column, ts: Column, is_anomaly: Column,
                        anomaly_type: Column) -> Column:
    """The wire JSON of a transaction; null columns are left out of the object."""
    location = F.when(lat.isNotNull() | lon.isNotNull(),
                      F.struct(lat.alias("lat"), lon.alias("lon")))
    return F.to_json(F.struct(
        card_id.alias("card_id"), user_id.alias("user_id"), location.alias("location"),
        amount.alias("amount"), card_limit.alias("limit"),
        format_iso_utc(ts).alias("timestamp"),
        is_anomaly.alias("is_anomaly"), anomaly_type.alias("anomaly_type"),
    ), {"ignoreNullFields": "true"})


def encode_transactions(card_txns: DataFrame) -> DataFrame:
    """Typed archive rows as topic messages keyed by card, one per seq."""
    rows = card_txns.distinct()
    return rows.select(
        "seq",
        F.col("card_id").alias("msg_key"),
        transaction_payload(
            F.col("card_id"), F.col("user_id"), F.col("location.lat"), F.col("location.lon"),
            F.col("amount"), F.col("card_limit"), F.col("ts"), F.col("is_anomaly"),
            F.col("anomaly_type"),
        ).alias("msg_value"),
    )


def write_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write keyed topic messages to a folder (a file stand-in for the topic)."""
    messages.write.mode(mode).parquet(path)


def kafka_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``msg_key``/``msg_value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
