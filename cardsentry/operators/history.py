"""One durable alarm history from the alarm store's export and the alarm topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import parse_iso_instant, utc_date
from cardsentry.sources.alarms import alarm_history

# Two alarms are the same when all of these are equal, nulls included.
IDENTITY = [c for c in S.DECODED_ALARM_COLUMNS if c != "seq"]
COPIES = ["stored_copies", "topic_copies"]
MERGED_SCHEMA = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in S.DECODED_ALARM_SCHEMA
                        if f.name in IDENTITY) + ", ".join(f"{c} bigint" for c in COPIES)


def merge_history(docs: DataFrame, alarms: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Each different alarm once, with its number of stored documents and of topic messages.

    ``docs`` are stored alarm documents, ``alarms`` decoded alarm messages. An alarm
    without stored copies is one that the store missed. ``earlier`` is a history merged
    before: its alarms stay although the topic may have dropped them since, and the
    larger count of copies holds, so merging the same input again changes nothing.
    """
    ts = parse_iso_instant(F.col("event_time"))
    stored = alarm_history(docs).withColumns({"ts": ts, "alarm_date": utc_date(ts)})
    sides = (stored.select(*IDENTITY, F.lit(1).alias("stored"), F.lit(0).alias("sent"))
             .unionByName(alarms.select(*IDENTITY, F.lit(0).alias("stored"), F.lit(1).alias("sent"))))
    merged = sides.groupBy(*IDENTITY).agg(F.sum("stored").alias(COPIES[0]), F.sum("sent").alias(COPIES[1]))
    if earlier is None:
        return merged
    return (merged.unionByName(earlier.select(*IDENTITY, *COPIES)).groupBy(*IDENTITY)
            .agg(*[F.max(c).alias(c) for c in COPIES]))
