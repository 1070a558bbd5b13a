"""License notices in documents, by conditional compression.

Lines that speak of rights are candidates. Each different candidate is compressed
with every license text as a zstandard raw dictionary; the license that shrinks it
most is the likely one. The words in which the candidate then differs from the
license's closest passage decide whether it is that license.

Null and empty texts have no candidates. On equal reductions the first license by
name wins. Equal rows give equal findings, one set each. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import stored
from cardsentry.llm.license_texts import LICENSES

#: Share of a notice's words that may differ from the license's own.
MAX_DIFFERENCE = 0.25
_CUE = re.compile(r"licen[cs]|copyright|all rights reserved|permission|warrant|redistribut|creative commons|"
                  r"public domain|spdx|merchantab", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")


def candidate_lines(text: str | None) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised wording of each line that speaks of rights."""
    if not text or not _CUE.search(text):
        return
    start = 0
    for line in text.split("\n"):
        if _CUE.search(line):
            yield start, start + len(line), " ".join(line.split())
        start += len(line) + 1


def find_candidates(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(doc, *line) for doc, text in frame.itertuples(index=False)
                                for line in candidate_lines(text)], columns=["doc_id", "start", "end", "notice"])
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start int, end int, notice string")


@lru_cache
def _compressor(text: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if text else None
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)


def reduction(notice: str, license_text: str) -> float:
    """The share of the notice's compressed size that knowing the license saves."""
    data = notice.encode("utf-8", "surrogatepass")
    return 1 - len(_compressor(license_text).compress(data)) / len(_compressor("").compress(data))


def word_differences(notice: str, license_text: str) -> list[str]:
    """Words that the notice adds (+) to, or leaves out (-) of, the license's closest passage."""
    ours, theirs = (_WORD.findall(x.lower()) for x in (notice, license_text))
    steps = SequenceMatcher(None, theirs, ours, autojunk=False).get_opcodes()
    equal = [i for i, step in enumerate(steps) if step[0] == "equal"]
    if not equal:
        return [f"+{w}" for w in ours]
    changed = []
    for i, (kind, a, b, c, d) in enumerate(steps):
        if kind != "equal":
            changed += [f"-{w}" for w in theirs[a:b] if equal[0] < i < equal[-1]] + [f"+{w}" for w in ours[c:d]]
    return changed


def identify(notice: str, licenses: Mapping[str, str] = LICENSES) -> tuple[str | None, float, list[str]]:
    """The license, or None if the wording differs too much; the reduction; the differences."""
    saved, name = min((-reduction(notice, text), name) for name, text in licenses.items())
    changed = word_differences(notice, licenses[name])
    close = len(changed) <= MAX_DIFFERENCE * max(1, len(_WORD.findall(notice)))
    return (name if close else None), -saved, changed


@F.pandas_udf(T.StructType([T.StructField("license", T.StringType()), T.StructField("reduction", T.DoubleType()),
                            T.StructField("differences", T.ArrayType(T.StringType()))]))
def _identified(notices: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([identify(n) for n in notices], columns=["license", "reduction", "differences"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, start, end, notice, license, reduction and differences of every notice found."""
    candidates = stored(find_candidates(docs), "notices")
    known = stored(candidates.select("notice").distinct().withColumn("found", _identified("notice")), "licenses")
    return (candidates.join(known.where("found.license is not null"), "notice")
            .select("doc_id", "start", "end", "notice", "found.*"))
