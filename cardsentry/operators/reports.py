"""Reports over alarms, transactions and the stored alarm history.

Running totals, per-type counts, most-recent views and display flattening.
Every aggregate is a single built-in ``agg`` with map-side partial
aggregation; top-k views use ``WindowGroupLimit`` or ``TakeOrderedAndProject``
so only the candidates of each partition reach the final ranking. Money is
summed as a decimal, so totals do not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas as S
from cardsentry.functions import amount_at_risk as risk_expr
from cardsentry.functions import parse_iso_instant

# Exact decimal used for money totals before they are reported as doubles.
MONEY = "decimal(38,10)"
# Larger amounts are summed as doubles.
MAX_EXACT = 1e15


def money_sum(x: Column) -> Column:
    """Sum of money, 0 when there are no rows; exact but for amounts no decimal can hold."""
    fits = F.abs(x) < F.lit(MAX_EXACT)
    exact = F.sum(F.when(fits, x).cast(MONEY)).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~fits, x)), F.lit(0.0))


# --- alarms seen on the alarm topic (decoded, one row per seq) -------------

def alarm_risk(alarms: DataFrame) -> Column:
    return risk_expr(F.col("attempted_amount"), F.col("amount"))


def max_abs_zscore_expr() -> Column:
    z = F.when(F.col("alarm_type") == F.lit(S.AMOUNT_ZSCORE),
               F.abs(F.coalesce(F.col("z_score"), F.lit(0.0))))
    return F.coalesce(F.max(z), F.lit(0.0))


def money_at_risk(alarms: DataFrame) -> DataFrame:
    """Sum of amount at risk over all alarms; an alarm of each type counts on its own."""
    return alarms.agg(money_sum(alarm_risk(alarms)).alias("money_at_risk"))


def alarms_by_type(alarms: DataFrame) -> DataFrame:
    """Alarm count per type as sent; a missing type is reported as UNKNOWN."""
    return (alarms.groupBy(F.coalesce(F.col("alarm_type"), F.lit("UNKNOWN")).alias("alarm_type"))
            .agg(F.count(F.lit(1)).alias("alarm_count")))


def max_abs_zscore(alarms: DataFrame) -> DataFrame:
    """Largest absolute z-score among z-score alarms, 0 when there are none."""
    return alarms.agg(max_abs_zscore_expr().alias("max_abs_zscore"))


def alarm_total(alarms: DataFrame) -> DataFrame:
    """Number of alarms."""
    return alarms.agg(F.count(F.lit(1)).alias("alarm_count"))


def alarm_metrics(alarms: DataFrame) -> DataFrame:
    """Alarm total, money at risk and largest absolute z-score in one row."""
    return alarms.agg(
        F.count(F.lit(1)).alias("alarm_count"),
        money_sum(alarm_risk(alarms)).alias("money_at_risk"),
        max_abs_zscore_expr().alias("max_abs_zscore"),
    )


def latest_alarms_per_type(alarms: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-seq alarms of each type (null type grouped as UNKNOWN).

    The rank filter becomes a per-partition group limit before the shuffle,
    so a type with very many alarms only ships its top candidates.
    """
    typed = alarms.select(
        F.coalesce(F.col("alarm_type"), F.lit("UNKNOWN")).alias("alarm_type"),
        "seq", "card_id", "ts")
    w = Window.partitionBy("alarm_type").orderBy(F.desc("seq"))
    return (typed.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("alarm_type", "rank", "seq", "card_id", "ts"))


def alarms_of_type(alarms: DataFrame, alarm_type: str = S.IMPOSSIBLE_TRAVEL) -> DataFrame:
    """Alarms whose type equals ``alarm_type`` exactly."""
    return (alarms.filter(F.col("alarm_type") == F.lit(alarm_type))
            .select("seq", "alarm_type", "card_id", "event_time", "ts"))


# --- transactions ----------------------------------------------------------

def distinct_transactions(card_txns: DataFrame, *cols: str) -> DataFrame:
    """The given columns of card_txns, one row per seq (copies are identical)."""
    return card_txns.select("seq", *cols).distinct()


def transaction_count(card_txns: DataFrame) -> DataFrame:
    """Number of distinct transactions (seq values)."""
    return card_txns.agg(F.count_distinct("seq").alias("transaction_count"))


def unique_cards(card_txns: DataFrame) -> DataFrame:
    """Exact number of distinct card ids as stored."""
    return card_txns.agg(F.count_distinct("card_id").alias("unique_cards"))


def unique_cards_estimate(card_txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct cards; mergeable and bounded."""
    return card_txns.agg(
        F.approx_count_distinct("card_id", rsd=rsd).cast("double").alias("unique_cards_estimate"))


def _is_anomaly() -> Column:
    return F.coalesce(F.col("is_anomaly"), F.lit(False))


def label_split(card_txns: DataFrame) -> DataFrame:
    """Counts of transactions the source labelled normal (or unlabelled) and anomalous."""
    rows = distinct_transactions(card_txns, "is_anomaly")
    return rows.agg(F.count_if(~_is_anomaly()).alias("normal_count"),
                    F.count_if(_is_anomaly()).alias("anomaly_count"))


def amount_summary(card_txns: DataFrame) -> DataFrame:
    """Total and mean amount; a missing amount counts as 0 and stays in the divisor."""
    rows = distinct_transactions(card_txns, "amount")
    total = money_sum(F.coalesce(F.col("amount"), F.lit(0.0)))
    return rows.agg(total.alias("total_amount"), F.count(F.lit(1)).alias("_n")).select(
        "total_amount",
        F.coalesce(F.try_divide(F.col("total_amount"), F.col("_n").cast("double")),
                   F.lit(0.0)).alias("mean_amount"))


def transaction_monitor(card_txns: DataFrame) -> DataFrame:
    """Count, distinct cards, label split and mean amount in one row."""
    rows = distinct_transactions(card_txns, "card_id", "is_anomaly", "amount")
    total = money_sum(F.coalesce(F.col("amount"), F.lit(0.0)))
    return rows.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("card_id").alias("unique_cards"),
        F.count_if(~_is_anomaly()).alias("normal_count"),
        F.count_if(_is_anomaly()).alias("anomaly_count"),
        total.alias("_total"),
    ).select(
        "transaction_count", "unique_cards", "normal_count", "anomaly_count",
        F.coalesce(F.try_divide(F.col("_total"), F.col("transaction_count").cast("double")),
                   F.lit(0.0)).alias("mean_amount"))


def latest_by_seq(rows: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """The ``n`` rows with the highest distinct seq, ranked 1 for the highest.

    ``dense_rank`` keeps every copy of a candidate seq, so the per-partition
    group limit before the single-partition exchange never drops a distinct
    seq; copies are removed among the few candidates that remain.
    """
    w = Window.orderBy(F.desc("seq"))
    candidates = (rows.select("seq", *cols)
                  .withColumn("_dr", F.dense_rank().over(w))
                  .filter(F.col("_dr") <= n).drop("_dr").distinct())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "seq", *cols))


def latest_transactions(card_txns: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest-arriving transactions (highest seq), newest first."""
    return latest_by_seq(card_txns, n, ["card_id", "amount", "ts"])


def flatten_transactions(card_txns: DataFrame) -> DataFrame:
    """Archive rows with the location split into plain columns, one row per seq."""
    return card_txns.select(
        "seq", "card_id", "user_id",
        F.col("location.lat").alias("location_lat"), F.col("location.lon").alias("location_lon"),
        "amount", "card_limit", "ts", "is_anomaly", "anomaly_type",
    ).distinct()


# --- stored alarm history (alarm documents) ---------------------------------

def doc_risk() -> Column:
    return risk_expr(F.col("details.attempted_amount"), F.col("details.amount"))


def amount_at_risk(docs: DataFrame) -> DataFrame:
    """Per stored alarm: attempted amount, else amount, else 0."""
    return docs.select("doc_id", doc_risk().alias("amount_at_risk"))


def stored_money_at_risk(docs: DataFrame) -> DataFrame:
    """Money at risk over the whole history; an alarm stored twice counts twice."""
    return docs.agg(money_sum(doc_risk()).alias("money_at_risk"))


def stored_alarm_count(docs: DataFrame) -> DataFrame:
    """Number of stored alarm documents."""
    return docs.agg(F.count(F.lit(1)).alias("stored_alarm_count"))


def stored_alarms_by_type(docs: DataFrame) -> DataFrame:
    """Stored documents per type exactly as stored; null types form one null row."""
    return docs.groupBy("alarm_type").agg(F.count(F.lit(1)).alias("stored_count"))


def sorted_type_counts(docs: DataFrame) -> DataFrame:
    """Per-type stored counts in code-point order of the type, null last, numbered."""
    w = Window.orderBy(F.asc_nulls_last("alarm_type"))
    return (stored_alarms_by_type(docs)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "alarm_type", "stored_count"))


def recent_alarms(docs: DataFrame, n: int = 200, alarm_type: str | None = None) -> DataFrame:
    """Newest ``n`` stored alarms by alarm time (unreadable times last), ranked.

    Ties break on storing time, then doc id, both newest first. The sort and
    limit run as a per-partition top-k before a single small merge.
    """
    if alarm_type is not None:
        docs = docs.filter(F.col("alarm_type") == F.lit(alarm_type))
    order = [F.desc_nulls_last("ts"), F.desc_nulls_last("stored_at"), F.desc("doc_id")]
    top = (docs.select("doc_id", "alarm_type", "card_id", "event_time", "stored_at",
                       parse_iso_instant(F.col("event_time")).alias("ts"))
           .orderBy(*order).limit(n))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "doc_id", "alarm_type", "card_id", "event_time", "ts"))


def repeated_stored_alarms(docs: DataFrame) -> DataFrame:
    """Alarms stored two or more times: same type, card, time and details.

    Grouping treats nulls as equal. The first copy is the earliest stored,
    ties going to the smallest doc id.
    """
    first = F.min(F.struct("stored_at", "doc_id"))
    return (docs.groupBy("alarm_type", "card_id", "event_time", "details")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .filter(F.col("copies") >= 2)
            .select("alarm_type", "card_id", "event_time", "copies",
                    F.col("_first.doc_id").alias("first_doc_id")))


def flatten_alarms(docs: DataFrame) -> DataFrame:
    """Stored alarms as display text: one string column per field, '' for missing."""
    def text(c: Column, name: str) -> Column:
        return F.coalesce(c.cast("string"), F.lit("")).alias(name)

    d = F.col("details")
    cols = [text(F.col("alarm_type"), "alarm_type"), text(F.col("card_id"), "card_id"),
            text(F.col("event_time"), "event_time")]
    for field in S.DETAILS_STRUCT.fields:
        if field.name in ("previous_location", "current_location"):
            for part in ("lat", "lon"):
                cols.append(text(d[field.name][part], f"details_{field.name}_{part}"))
        else:
            cols.append(text(d[field.name], f"details_{field.name}"))
    return docs.select(*cols)
