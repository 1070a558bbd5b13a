"""Helpers shared by the corpus operators."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import fresh_work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15  # any large odd number: values are digits to this base, modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=None)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(length, axis=1)
    bases[:, 0] = 1
    return tuple(np.multiply.accumulate(bases, axis=1))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``, the same wherever the range stands."""
    up, down = _powers(max(1 << 16, 1 << len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte and hash of each word of a UTF-8 text; only A-Z are lower-cased."""
    letters = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    return edges[::2], edges[1::2], range_hashes(letters, edges[::2], edges[1::2])


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and the
    planner knows the table's size when it chooses between join strategies.
    """
    path = f"{fresh_work_dir(df.sparkSession, purpose)}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
