"""Exact splitting of very busy cards for the window features.

The z-score history (previous 30 amounts) and the travel leg (previous
transaction) only look a bounded number of rows back, so a card with very
many transactions can be cut into seq-range chunks that are scored in
parallel, each chunk carrying the up to 30 rows before it as a halo. Cards
below the threshold stay whole (one chunk), so the plan is unchanged for
them.

The halo of a chunk is the last 30 rows of the card before the chunk. Only
the last 30 rows of each chunk (its tail) can ever be in a later chunk's
halo, so the tails are numbered per card in seq order and each tail row is
keyed to the (at most 30) chunk boundaries that need it; an equi-join on
those keys gives every chunk exactly its halo, without pairing rows within a
card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators import card_state as K

# Rows per chunk of a busy card; cards with more rows than this are split.
DEFAULT_ROWS_PER_CHUNK = 2_000_000

# At most so many cards are split, so the tables that describe them can be broadcast.
MAX_BUSY_CARDS = 100_000

HALO = K.ZSCORE_WINDOW


def chunk_size(card_txns: DataFrame, rows_per_chunk: int | None) -> int | None:
    """How many rows a chunk should have, or None if no card has more.

    Counts rows per card, reading no other column. Fewer than ``MAX_BUSY_CARDS``
    cards can each hold more than that part of all rows, so larger inputs get
    larger chunks.
    """
    if rows_per_chunk is None:
        return None
    total, largest = (card_txns.groupBy("card_id").count()
                      .agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first())
    size = max(rows_per_chunk, total // MAX_BUSY_CARDS)
    return size if largest > size else None


def busy_cards(card_txns: DataFrame, size: int) -> DataFrame:
    """The cards with more rows than ``size``, as :func:`chunk_size` gave it: few enough to broadcast."""
    return card_txns.groupBy("card_id").count().where(F.col("count") > size).select("card_id")


def assign_chunks(txns: DataFrame, rows_per_chunk: int) -> tuple[DataFrame, DataFrame]:
    """Add ``chunk``: an even split of each busy card's seq range, 0 for other cards.

    Returns the rows and the busy-card table (card, seq range, pieces), which
    is broadcast: ``chunk_size`` bounds its entries.
    """
    stats = txns.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    busy = stats.filter(F.col("_rows") > rows_per_chunk).select(
        "card_id", "_lo", "_hi",
        F.ceil(F.col("_rows") / F.lit(rows_per_chunk)).cast("long").alias("_pieces"))
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.col("_pieces"))
    rows = (txns.join(F.broadcast(busy), "card_id", "left")
            .withColumn("chunk", F.coalesce(
                F.floor((F.col("seq") - F.col("_lo")) / width).cast("long"), F.lit(0).cast("long")))
            .drop("_lo", "_hi", "_pieces"))
    return rows, busy


def burst_segments(txns: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``segment``: pieces of each card that the burst rule can score independently.

    A transaction more than 10 s after every earlier time of its card empties
    the burst buffer whatever came before, so it can start a segment. Each
    chunk of a busy card is re-cut at its first such row: rows before it
    belong to the segment of the latest earlier chunk that has one. Needs
    ``ts_us``. Other cards are one segment and take no extra work; the
    per-chunk tables cover busy cards only, so they are small and broadcast.
    """
    rows, busy = assign_chunks(txns, rows_per_chunk)
    busy_cards = F.broadcast(busy.select("card_id"))
    plain = rows.join(busy_cards, "card_id", "left_anti").withColumn(
        "segment", F.lit(0).cast("long"))
    hot = rows.join(busy_cards, "card_id", "left_semi")

    in_chunk = Window.partitionBy("card_id", "chunk").orderBy("seq")
    by_chunk = Window.partitionBy("card_id").orderBy("chunk")
    earlier = (hot.groupBy("card_id", "chunk").agg(F.max("ts_us").alias("_chunk_max"))
               .withColumn("_prior_max", F.max("_chunk_max").over(
                   by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_chunk_max"))
    window_us = int(K.BURST_WINDOW_SECONDS * 1_000_000)
    marked = (hot.join(F.broadcast(earlier), ["card_id", "chunk"])
              .withColumn("_prev_max", F.greatest(
                  F.max("ts_us").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                  F.col("_prior_max")))
              .withColumn("_reset", F.col("_prev_max").isNull()
                          | (F.col("ts_us") - F.col("_prev_max") > F.lit(window_us)))
              .withColumn("_seen", F.max(F.col("_reset").cast("int")).over(
                  in_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    owners = (marked.groupBy("card_id", "chunk").agg(F.max("_seen").alias("_has"))
              .withColumn("_owner_before", F.max(F.when(F.col("_has") == 1, F.col("chunk")))
                          .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
              .drop("_has"))
    segmented = (marked.join(F.broadcast(owners), ["card_id", "chunk"])
                 .withColumn("segment", F.when(F.col("_seen") == 1, F.col("chunk"))
                             .otherwise(F.col("_owner_before"))))
    cols = [c for c in txns.columns] + ["segment"]
    return plain.select(*cols).unionByName(segmented.select(*cols))


def chunk_cards(txns: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``chunk`` (seq-range piece of a busy card, 0 otherwise) and ``is_halo`` (rows
    copied in from earlier chunks) to normalized transactions.
    """
    rows, busy = assign_chunks(txns, rows_per_chunk)
    split = rows.join(F.broadcast(busy.select("card_id")), "card_id", "left_semi")

    by_chunk = Window.partitionBy("card_id", "chunk").orderBy(F.desc("seq"))
    tails = (split.withColumn("_back", F.row_number().over(by_chunk))
             .filter(F.col("_back") <= HALO).drop("_back"))
    # Number tail rows per card; a chunk's halo is the 30 tail rows just before
    # the first tail row of that chunk.
    tail_rank = Window.partitionBy("card_id").orderBy("seq")
    numbered = tails.withColumn("_pos", F.row_number().over(tail_rank))
    starts = (numbered.groupBy("card_id", "chunk").agg(F.min("_pos").alias("_first"))
              .filter(F.col("_first") > 1)
              .select(F.col("card_id").alias("_card"), F.col("chunk").alias("_for"), "_first"))
    keyed = numbered.withColumn("_need", F.explode(F.sequence(
        F.col("_pos") + 1, F.col("_pos") + HALO)))
    halo = (keyed.join(starts, (F.col("card_id") == F.col("_card"))
                       & (F.col("_need") == F.col("_first")))
            .drop("chunk", "_pos", "_need", "_card", "_first")
            .withColumnRenamed("_for", "chunk")
            .withColumn("is_halo", F.lit(True)))
    return rows.withColumn("is_halo", F.lit(False)).unionByName(halo.select(*rows.columns,
                                                                           "is_halo"))
