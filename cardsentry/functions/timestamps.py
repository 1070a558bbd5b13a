"""ISO-8601 parsing and formatting that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire form: date, 'T', time, optional 1-6 digit fraction, optional Z or +-HH:MM.
_OFFSET = r"[+-]([01]\d|2[0-3]):[0-5]\d"
ISO_INSTANT_PATTERN = rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|{_OFFSET})?\z"


def parse_iso_instant(text: Column) -> Column:
    """Instant named by an ISO-8601 string, or null.

    The shape is checked first, so bare years or epoch digits are refused even
    though Spark's cast would take them; impossible dates fail the cast and
    give null. A string with no zone is read as UTC whatever the session zone.
    Spark's cast takes offsets up to 18 hours; longer ones are subtracted here.
    """
    long_offset = text.rlike(r"[+-](1[89]|2\d):\d{2}\z")
    local = F.try_to_timestamp(F.regexp_replace(text, r".{6}\z", "Z"))
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(text, -2, 2).try_cast("long")
    east = F.when(F.substring(text, -6, 1) == "+", minutes).otherwise(-minutes)
    shifted = F.timestamp_micros(F.unix_micros(local) - east * 60_000_000)
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.when(long_offset, shifted).otherwise(F.try_to_timestamp(zoned)))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def format_iso_utc(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC."""
    us = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    days = F.floor(us / day_us).cast("int")
    of_day = us - days.cast("long") * day_us
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+00:00",
            F.date_from_unix_date(days).cast("string"),
            (of_day / F.lit(3_600_000_000)).cast("long"),
            ((of_day / F.lit(60_000_000)).cast("long") % 60),
            ((of_day / F.lit(1_000_000)).cast("long") % 60),
            of_day % F.lit(1_000_000),
        ),
    )
