"""Column expressions used inside the jobs: geography, time and money."""

from cardsentry.functions.geo import haversine_km
from cardsentry.functions.money import amount_at_risk, money_text, round2, score_text
from cardsentry.functions.timestamps import (
    epoch_micros,
    format_iso_utc,
    parse_iso_instant,
    utc_date,
)

__all__ = [
    "amount_at_risk",
    "epoch_micros",
    "format_iso_utc",
    "haversine_km",
    "money_text",
    "parse_iso_instant",
    "round2",
    "score_text",
    "utc_date",
]
