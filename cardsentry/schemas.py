"""Column layouts shared by the sources, rules, reports and streaming jobs.

Every table the library produces has an explicit schema. Alarms of all five
types share one wide layout: the common envelope (card, arrival position,
type, event time) and one nullable column per detail field, so that a type
fills only its own columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Alarm type names, as written on the alarm topic.
LIMIT_EXCEEDED = "AMOUNT_LIMIT_EXCEEDED"
AMOUNT_ZSCORE = "AMOUNT_ZSCORE_ANOMALY"
HIGH_FREQUENCY = "HIGH_FREQUENCY_TRANSACTIONS"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
UNUSUAL_LOCATION = "UNUSUAL_LOCATION"
ALARM_TYPES = (LIMIT_EXCEEDED, AMOUNT_ZSCORE, HIGH_FREQUENCY, IMPOSSIBLE_TRAVEL, UNUSUAL_LOCATION)

# Text carried by every unusual-location alarm.
UNUSUAL_LOCATION_NOTE = "Far from all frequent locations of this card"

# Topic names used when both topics are read together.
TRANSACTION_TOPIC = "raw_transactions"
ALARM_TOPIC = "alarms"

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Detail fields of an alarm, flattened: locations become prev_/cur_ lat and lon.
DETAIL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("attempted_amount", T.DoubleType()),
    ("available_limit", T.DoubleType()),
    ("amount", T.DoubleType()),
    ("window_mean", T.DoubleType()),
    ("window_std", T.DoubleType()),
    ("z_score", T.DoubleType()),
    ("window_size", T.IntegerType()),
    ("transaction_count", T.IntegerType()),
    ("time_window_seconds", T.DoubleType()),
    ("speed_kmh", T.DoubleType()),
    ("prev_lat", T.DoubleType()),
    ("prev_lon", T.DoubleType()),
    ("cur_lat", T.DoubleType()),
    ("cur_lon", T.DoubleType()),
    ("frequent_locations", T.IntegerType()),
    ("note", T.StringType()),
]
DETAIL_NAMES = [name for name, _ in DETAIL_COLUMNS]

# Detail fields as they appear nested inside an alarm message or document.
DETAILS_STRUCT = T.StructType([
    T.StructField("attempted_amount", T.DoubleType()),
    T.StructField("available_limit", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("window_mean", T.DoubleType()),
    T.StructField("window_std", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("time_window_seconds", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("previous_location", LOCATION),
    T.StructField("current_location", LOCATION),
    T.StructField("frequent_locations", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

# Alarms raised by the rules: envelope plus every detail column.
ALARM_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("alarm_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in DETAIL_COLUMNS]
)
ALARM_COLUMNS = ALARM_SCHEMA.fieldNames()

# Alarms read back from the alarm topic.
DECODED_ALARM_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("alarm_type", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("alarm_date", T.DateType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in DETAIL_COLUMNS]
)
DECODED_ALARM_COLUMNS = DECODED_ALARM_SCHEMA.fieldNames()

# Typed transactions, as decoded from the transaction topic.
TRANSACTION_COLUMNS = [
    "seq", "card_id", "user_id", "lat", "lon", "amount", "card_limit", "ts",
    "is_anomaly", "anomaly_type",
]

# Raw topic records.
TXN_MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])
ALARM_MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# Per-card rule state, enough to resume scoring where a history ended.
PLACE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("visits", T.IntegerType()),
])
CARD_STATE_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("amount_history", T.ArrayType(T.DoubleType())),
    T.StructField("recent_times", T.ArrayType(T.TimestampType())),
    T.StructField("last_seq", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("last_lat", T.DoubleType()),
    T.StructField("last_lon", T.DoubleType()),
    T.StructField("place_count", T.IntegerType()),
    T.StructField("places", T.ArrayType(PLACE)),
    T.StructField("max_ts", T.TimestampType()),
])
