"""Money and score helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Nudge added before rounding: 1e-9 plus a few units in the last place of x.
ROUND_NUDGE_ABS = 1e-9
ROUND_NUDGE_REL = 1e-15


def round2(x: Column) -> Column:
    """Round half up to two decimal places, as alarm details are reported.

    Means of cent amounts often land on a half cent, where the decimal form
    of a double decides the result and differs between engines and Java
    versions. A tiny upward nudge, far below a cent, moves such ties off the
    boundary so every engine rounds them the same way (upward). Only reported
    values are rounded; thresholds are tested on the exact values.
    """
    nudged = x + F.lit(ROUND_NUDGE_ABS) + F.abs(x) * F.lit(ROUND_NUDGE_REL)
    return F.round(nudged, 2)


def amount_at_risk(attempted_amount: Column, amount: Column) -> Column:
    """Money an alarm puts at risk: the attempted amount, else the amount, else 0."""
    return F.coalesce(attempted_amount, amount, F.lit(0.0))


def score_text(x: Column) -> Column:
    """A score with two decimals and no separators: 15.90."""
    return F.translate(_two_decimals(x), ",", "")


def money_text(x: Column) -> Column:
    """An amount as people read it: $1,234,567.80."""
    return F.concat(F.lit("$"), _two_decimals(x))


def _two_decimals(x: Column) -> Column:
    # Adding zero turns a negative zero, which rounding can leave, into a plain one.
    return F.format_number(F.round(x, 2) + F.lit(0.0), 2)
