"""Reviews across alarms: cases by owner, alarms that late arrivals changed, and compromised areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.operators import rules as R
from cardsentry.operators import scoring as SC

CASE_GAP_MINUTES = 30


def fraud_cases(card_txns: DataFrame, gap_minutes: float = CASE_GAP_MINUTES) -> DataFrame:
    """One row per case: an owner's alarms, on all cards, with no longer gap between them than given.

    A card belongs to the owner that its latest transaction with one names, else to itself.
    """
    # Which alarms to count, and the amount at risk once a transaction, come from each scored row.
    types = F.transform(SC.hits_array(), lambda hit: hit["alarm_type"])
    scored = R.scored_transactions(card_txns, keep=["user_id"])
    named = scored.groupBy("card_id").agg(F.max(F.when(F.col("user_id").isNotNull(), F.struct("seq", "user_id"))).alias("latest"))
    at_risk = F.arrays_overlap("types", F.array(F.lit(S.LIMIT_EXCEEDED), F.lit(S.AMOUNT_ZSCORE)))
    alarmed = (scored.select("card_id", "seq", "ts_us", "amount", types.alias("types")).where(F.size("types") > 0)
               .withColumn("at_risk", F.when(at_risk, F.col("amount")).otherwise(0.0)))
    owned = alarmed.join(named, "card_id").withColumn("owner", F.coalesce("latest.user_id", "card_id"))
    in_time = Window.partitionBy("owner").orderBy("ts_us")
    starts = F.coalesce(F.col("ts_us") - F.lag("ts_us").over(in_time) > int(gap_minutes * 60_000_000), F.lit(False))
    return (owned.withColumn("starts", starts.cast("int")).withColumn("case", F.sum("starts").over(in_time))
            .groupBy("owner", "case").agg(
                F.timestamp_micros(F.min("ts_us")).alias("first_ts"), F.timestamp_micros(F.max("ts_us")).alias("last_ts"),
                F.sum(F.size("types")).cast("long").alias("alarms"), F.count("*").alias("transactions"),
                F.sort_array(F.collect_set("card_id")).alias("cards"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("types")))).alias("alarm_types"),
                F.sum("at_risk").alias("amount_at_risk"))
            .drop("case"))


def alarms_in_event_order(card_txns: DataFrame) -> DataFrame:
    """All five rules with each card's transactions in the order they happened, not arrived."""
    scored = SC.score(SC.normalize_card_txns(card_txns), order=("ts_us", "seq"))
    return SC.explode_alarms(scored).select(*S.ALARM_COLUMNS)


def order_differences(arrival: DataFrame, corrected: DataFrame) -> DataFrame:
    """Alarms in only one of two sets: 'false' if only arrival order raises them, else 'missed'."""
    key, columns = ["seq", "alarm_type"], ["card_id", "seq", "ts", "alarm_type"]
    false = arrival.join(corrected.select(*key), key, "left_anti").select(F.lit("false").alias("verdict"), *columns)
    missed = corrected.join(arrival.select(*key), key, "left_anti").select(F.lit("missed").alias("verdict"), *columns)
    return false.unionByName(missed)


def compromise_areas(card_txns: DataFrame) -> DataFrame:
    """For each square degree, the cards used there before their first impossible-travel alarm
    (exposed), those that never raise one (clean), and the exposed share."""
    firsts = R.impossible_travel(card_txns).groupBy("card_id").agg(F.min("seq").alias("first_seq"))
    lat, lon = F.col("location.lat"), F.col("location.lon")
    # A card counts once an area: by its earliest transaction there.
    visits = (card_txns.where(lat.isNotNull() & lon.isNotNull())
              .groupBy("card_id", F.floor(lat).cast("int").alias("area_lat"),
                       F.floor(F.when(lon == 180, -180.0).otherwise(lon)).cast("int").alias("area_lon"))
              .agg(F.min("seq").alias("seq")))
    exposed = F.count_if(F.col("seq") < F.col("first_seq"))
    clean = F.count_if(F.col("first_seq").isNull())
    return (visits.join(firsts, "card_id", "left").groupBy("area_lat", "area_lon")
            .agg(exposed.alias("exposed_cards"), clean.alias("clean_cards"))
            .withColumn("exposed_share", F.try_divide("exposed_cards", F.col("exposed_cards") + F.col("clean_cards"))))
