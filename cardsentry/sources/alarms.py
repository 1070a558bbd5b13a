"""Alarm topic and alarm history: decode, quarantine, encode and scan.

Alarm messages are parsed once into a VARIANT. Detail fields are taken only
when they have the right JSON type, so a stray string in a number field
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import format_iso_utc, parse_iso_instant, utc_date
from cardsentry.sources import json_fields as J

_DETAIL_PATHS = {
    "prev_lat": "$.details.previous_location.lat",
    "prev_lon": "$.details.previous_location.lon",
    "cur_lat": "$.details.current_location.lat",
    "cur_lon": "$.details.current_location.lon",
}


def _detail_path(name: str) -> str:
    return _DETAIL_PATHS.get(name, f"$.details.{name}")


_PATHS = {"alarm_type": "$.alarm_type", "card_id": "$.card_id", "timestamp": "$.timestamp",
          **{name: _detail_path(name) for name in S.DETAIL_NAMES}}


def _detail(name: str, dtype) -> Column:
    path = _detail_path(name)
    if dtype.typeName() == "integer":
        return J.int_at(name, path)
    if dtype.typeName() == "string":
        return J.string_at(name, path)
    return J.double_at(name, path)


def classify_alarm_messages(messages: DataFrame) -> DataFrame:
    """Every raw alarm message with ``valid`` and its decoded columns; not de-duplicated."""
    text = F.col("msg_value")
    parsed = messages.select("seq", "msg_value", "broker_ts", J.parse(text).alias(J.PARSED))
    typed = J.with_types(parsed, _PATHS)
    values = typed.select(
        "seq", "msg_value", "broker_ts",
        J.is_object(text, F.col(J.PARSED)).alias("valid"),
        J.string_at("alarm_type", "$.alarm_type").alias("alarm_type"),
        J.string_at("card_id", "$.card_id").alias("card_id"),
        J.string_at("timestamp", "$.timestamp").alias("event_time"),
        *[_detail(name, dtype).alias(name) for name, dtype in S.DETAIL_COLUMNS],
    )
    stamped = values.withColumn("ts", parse_iso_instant(F.col("event_time")))
    return J.materialize(stamped.select(
        "seq", "msg_value", "broker_ts", "valid", "alarm_type", "card_id", "event_time", "ts",
        utc_date(F.col("ts")).alias("alarm_date"), *S.DETAIL_NAMES))


def decode_alarms(messages: DataFrame) -> DataFrame:
    """Typed alarms: one row per seq whose message is a JSON object."""
    return (classify_alarm_messages(messages).filter("valid")
            .select(*S.DECODED_ALARM_COLUMNS).distinct())


def rejected_alarms(messages: DataFrame) -> DataFrame:
    """Quarantine: one row per seq whose message is null, not JSON or not an object."""
    return (classify_alarm_messages(messages).filter(~F.col("valid"))
            .select("seq", "msg_value").distinct())


def _location(lat: str, lon: str) -> Column:
    return F.when(F.col(lat).isNotNull() | F.col(lon).isNotNull(),
                  F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")))


def alarm_payload() -> Column:
    """Wire JSON of an alarm row in the common layout; null details are left out."""
    details = []
    for name in S.DETAIL_NAMES:
        if name in ("prev_lat", "cur_lat"):
            prefix = name.split("_")[0]
            key = "previous_location" if prefix == "prev" else "current_location"
            details.append(_location(f"{prefix}_lat", f"{prefix}_lon").alias(key))
        elif name in ("prev_lon", "cur_lon"):
            continue
        else:
            details.append(F.col(name).alias(name))
    return F.to_json(F.struct(
        F.col("alarm_type").alias("alarm_type"),
        F.col("card_id").alias("card_id"),
        format_iso_utc(F.col("ts")).alias("timestamp"),
        F.struct(*details).alias("details"),
    ), {"ignoreNullFields": "true"})


def encode_alarms(alarms: DataFrame) -> DataFrame:
    """Alarms as unkeyed topic messages: seq, alarm_type and the JSON value."""
    return alarms.select("seq", "alarm_type", alarm_payload().alias("msg_value"))


def history_columns(docs: DataFrame) -> list[Column]:
    """Alarm document fields flattened to the detail columns (no store ids)."""
    d = F.col("details")
    cols = [F.col("alarm_type"), F.col("card_id"), F.col("event_time")]
    for name in S.DETAIL_NAMES:
        if name in _DETAIL_PATHS:
            loc = "previous_location" if name.startswith("prev") else "current_location"
            cols.append(d[loc][name.split("_")[1]].alias(name))
        else:
            cols.append(d[name].alias(name))
    return cols


def alarm_history(docs: DataFrame, alarm_type: str | None = None) -> DataFrame:
    """Scan stored alarm documents without store ids, optionally for one exact type.

    The type filter is a plain column predicate, so it reaches the Parquet scan.
    """
    if alarm_type is not None:
        docs = docs.filter(F.col("alarm_type") == F.lit(alarm_type))
    return docs.select(*history_columns(docs))


def read_history(spark, path: str, alarm_type: str | None = None) -> DataFrame:
    """Read a written alarm history (Parquet, partitioned by alarm date)."""
    history = spark.read.schema(S.DECODED_ALARM_SCHEMA).parquet(path)
    if alarm_type is not None:
        history = history.filter(F.col("alarm_type") == F.lit(alarm_type))
    return history.select(*S.DECODED_ALARM_COLUMNS)


def write_history(alarms: DataFrame, path: str, mode: str = "append") -> None:
    """Append decoded alarms to the history, partitioned by alarm date."""
    alarms.select(*S.DECODED_ALARM_COLUMNS).write.mode(mode).partitionBy("alarm_date").parquet(path)
