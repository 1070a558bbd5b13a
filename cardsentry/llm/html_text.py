"""Main text of web pages, by markup and by differencing pages of one host.

A page is cut into lines at its block elements, leaving out what its markup names as
navigation, advert, form and the like. What it shares with a neighbour is page
furniture: every page is aligned with the page of the same host nearest to it by URL
path, by longest common subsequence of their lines, and the shared lines are deleted,
unless the page marks them as part of its article. Pages of a host with the same lines
count as one, so a copy never deletes a page's own text.

A null html or url counts as empty; a page without text gives an empty one. Equal
rows get equal results. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import stored
from cardsentry.llm.host_reputation import host_of, path_of

_FURNITURE_TAGS = frozenset(
    "nav aside footer form script style noscript template button select textarea iframe svg object title".split())
#: Words in an element's class, id or role that name furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new element of the first kind ends an open one of the second.
_ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}


class _Lines(HTMLParser):
    """Collects a page's lines: those inside its article, and all."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, in furniture, in article
        self.text: list[str] = []
        self.lines: list[tuple[str, bool]] = []

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self._state()[1]))
        self.text = []

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._close("p", _BLOCK_TAGS - {"p"})
        if tag in _ENDS:
            self._close(_ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        if tag in _VOID_TAGS:
            return
        furniture, article = self._state()
        names = re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag in ("article", "main"):
            furniture, article = furniture and article, True
        elif tag not in ("html", "body"):
            furniture |= (tag in _FURNITURE_TAGS or tag == "header" and not article or hidden
                          or not _FURNITURE_NAMES.isdisjoint(names))
        self.open.append((tag, furniture, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)


def marked_lines(html: str | None) -> list[tuple[str, bool]]:
    """The page's lines, each with whether it stands in an article that the page marks."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """What a page's markup alone says: the lines of its article and True, or all its lines and False."""
    lines = marked_lines(html)
    article = [line for line, inside in lines if inside]
    return (article, True) if article else ([line for line, _ in lines], False)


def _common_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each prefix of ``b``."""
    places: dict[int, int] = {}
    for i, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for item in a:
        hit = row & places.get(item, 0)
        row = (row + hit | row - hit) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[:len(b)].astype(np.int64))])


def shared_lines(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, in memory that grows with their lengths only."""
    found, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                found.append(a0)
            continue
        middle = (a0 + a1) // 2
        before = _common_lengths(a[a0:middle], b[b0:b1])
        after = _common_lengths(a[middle:a1][::-1], b[b0:b1][::-1])[::-1]
        cut = b0 + int(np.argmax(before + after))
        parts += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
    return sorted(found)


def parse_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host, path, lines, whether each is marked as part of the article, and their digests."""
    rows = pages.select("page_id", "url", "html")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [marked_lines(html) for html in frame["html"]]
            lines, marked = ([[line[i] for line in page] for page in found] for i in (0, 1))
            digests = [[xxhash.xxh3_64_intdigest(x) - 2**63 for x in page] for page in lines]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "lines": lines,
                                "marked": marked, "digests": digests})
    return (rows.mapInPandas(run, f"page_id {types['page_id']}, url string, lines array<string>, marked array<boolean>, "
                                  "digests array<long>")
            .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumn("page_key", F.xxhash64("digests")))


def url_neighbours(parsed: DataFrame) -> DataFrame:
    """(host, page_key, other_key): each different page of a host with the one nearest by path.

    That is the one before it in path order, or after it for the first. The order is
    cut into ranges that are handled side by side; the first page of a range looks
    to the last one of the range before.
    """
    order = ["host", "path", "page_key"]
    pages = parsed.groupBy("host", "page_key").agg(F.min("path").alias("path"))
    ranged = stored(pages.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "page-order")
    place = F.struct(*order)
    last = ranged.groupBy("range").agg(F.max(place).alias("last"))
    ends = last.select("range", F.lag("last").over(Window.orderBy("range")).alias("end_before"))
    before = F.lag(place).over(Window.partitionBy("range").orderBy(*order))
    pairs = stored(ranged.withColumn("before", before).join(ends, "range")
                   .withColumn("before", F.coalesce("before", "end_before"))
                   .select("host", "page_key", F.when(F.col("before.host") == F.col("host"), F.col("before.page_key"))
                           .alias("other_key")), "page-pairs")
    first = pairs.where("other_key is null").select("host", F.col("page_key").alias("other_key"))
    return pairs.where("other_key is not null").unionByName(
        pairs.join(first, ["host", "other_key"]).select(
            "host", F.col("other_key").alias("page_key"), F.col("page_key").alias("other_key")))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shared(mine: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([shared_lines(list(a), list(b)) for a, b in zip(mine, others, strict=True)], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page, a line for each block."""
    parsed = stored(parse_pages(pages), "page-lines")
    lines_of = parsed.groupBy("host", "page_key").agg(F.first("digests").alias("digests"))
    shared = (url_neighbours(parsed).join(lines_of, ["host", "page_key"])
              .join(lines_of.toDF("host", "other_key", "others"), ["host", "other_key"])
              .select("host", "page_key", _shared("digests", "others").alias("shared")))
    # Only the lines to delete are joined with the texts: where they are few, no text is shuffled.
    furniture = stored(parsed.select("host", "page_key", "marked").distinct().join(shared, ["host", "page_key"])
                       .select("host", "page_key", "marked", F.filter("shared", lambda i: ~F.get("marked", i)).alias("deleted"))
                       .where(F.size("deleted") > 0), "page-furniture")
    own = F.filter("lines", lambda _, i: ~F.array_contains(F.coalesce("deleted", F.array().cast("array<int>")), i))
    return (parsed.join(furniture, ["host", "page_key", "marked"], "left")
            .select("page_id", "url", F.array_join(own, "\n").alias("text")))


def main_text_report(pages: DataFrame) -> DataFrame:
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
