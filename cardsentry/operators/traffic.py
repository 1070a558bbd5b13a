"""How amounts and places of the incoming transactions are distributed per source label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 10
ALL_CELLS = "all"
OUTSIDE = "outside"
# Amounts within about one percent of each other share a bin.
_BINS_PER_DOUBLING = 64


def cell_of(lat: Column, lon: Column) -> Column:
    """South-west corner of the 10-degree square as 'lat,lon', or 'outside' the globe."""
    def corner(x: Column) -> Column:
        return (F.floor(x / CELL_DEGREES) * CELL_DEGREES).cast("string")
    return F.when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit(OUTSIDE)).otherwise(
        F.concat_ws(",", corner(lat), corner(lon)))


def traffic_distribution(txns: DataFrame) -> DataFrame:
    """Per label and 10-degree cell, and per label over all cells: transactions, cards, amounts.

    The median and the 95th percentile are exact: the smallest amount that at least
    that share of the group does not exceed. Equal amounts are counted first and then
    ranked within narrow bins, each starting where the bins below it end, so that no
    task sorts all amounts of a label. ``txns`` is read twice; pass a stored table.
    """
    cells = F.explode(F.array(F.lit(ALL_CELLS), cell_of(F.col("lat"), F.col("lon"))))
    placed = txns.select("anomaly_type", cells.alias("cell"), "card_id", "amount")
    totals = placed.groupBy("anomaly_type", "cell").agg(
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("card_id").alias("unique_cards"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))

    amount_bin = F.floor(F.signum("amount") * F.log2(F.abs("amount") + 1) * _BINS_PER_DOUBLING)
    counted = (placed.groupBy("anomaly_type", "cell", "amount").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("bin", amount_bin))
    bins = counted.groupBy("anomaly_type", "cell", "bin").agg(F.sum("n").alias("in_bin")).select(
        "anomaly_type", "cell", "bin",
        F.expr("sum(in_bin) over (partition by anomaly_type, cell order by bin) - in_bin").alias("below"),
        F.expr("sum(in_bin) over (partition by anomaly_type, cell)").alias("total"))
    rank = F.col("below") + F.expr("sum(n) over (partition by anomaly_type, cell, bin order by amount)")
    ranked = counted.join(bins, ["anomaly_type", "cell", "bin"]).withColumn("rank", rank)
    shares = ranked.groupBy("anomaly_type", "cell").agg(
        F.min(F.when(F.col("rank") * 100 >= F.col("total") * 50, F.col("amount"))).alias("median_amount"),
        F.min(F.when(F.col("rank") * 100 >= F.col("total") * 95, F.col("amount"))).alias("p95_amount"))
    return totals.join(shares, ["anomaly_type", "cell"]).select(
        "anomaly_type", "cell", "transactions", "unique_cards", "min_amount", "median_amount", "p95_amount",
        "max_amount")
