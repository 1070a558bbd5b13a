"""An alarm history whose small files are merged while the alarm store keeps appending.

Every micro-batch of the store and every merge writes a folder of its own, split by alarm
date, and never touches another one::

    files=appended/batch=<micro-batch>/attempt=<n>/alarm_date=<date>/
    files=merged/batch=<micro-batch>/attempt=<n>/alarm_date=<date>/

A folder counts once Spark has marked its write as finished. A merged date stands for all
alarms of that date up to its micro-batch, so a reader takes the date's newest merged files
and what was appended later. An interrupted write is never read, and whoever writes next
simply starts a new folder.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry import schemas as S
from cardsentry.streaming.jobs import decoded_alarm_stream

FILE_BYTES = 128 << 20
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_MARK_FINISHED = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Part(NamedTuple):
    """One alarm date within one finished folder."""
    date: str
    merged: bool
    batch: int
    attempt: str
    path: str
    sizes: tuple[int, ...]


class CompactedHistory:
    """The alarm history in the folder ``path``: one store appends, one job merges, anyone reads."""

    def __init__(self, spark: SparkSession, path: str, file_bytes: int = FILE_BYTES):
        self.spark, self.path, self.file_bytes = spark, path.rstrip("/"), file_bytes
        self._written: set[str] = set()
        self._replaced: dict[str, float] = {}

    # --- storing ---------------------------------------------------------------------

    def start_store(self, messages: DataFrame, trigger: dict | None = None,
                    drop_copies: bool = True) -> StreamingQuery:
        """Append every readable alarm of a raw alarm stream.

        The stream's checkpoint lies in the history's own folder: micro-batch numbers
        tell which alarms a merge has taken in, so the two belong together.
        """
        return (decoded_alarm_stream(messages, drop_copies).writeStream
                .option("checkpointLocation", f"{self.path}/_store")
                .trigger(**(trigger or {"processingTime": "5 seconds"})).foreachBatch(self.append).start())

    def append(self, alarms: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; one that was stored before a restart is left as it is."""
        if not self._list(f"files=appended/batch={batch_id}/*/_SUCCESS"):
            self._write(alarms, "appended", batch_id)

    def _write(self, alarms: DataFrame, kind: str, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folder = f"files={kind}/batch={batch_id}/attempt={attempt}"
        self._written.add(folder)
        (alarms.select(*S.DECODED_ALARM_COLUMNS).write.option(_MARK_FINISHED, "true")
         .partitionBy("alarm_date").parquet(f"{self.path}/{folder}"))

    # --- reading ---------------------------------------------------------------------

    def read(self) -> DataFrame:
        """All alarms stored so far, each once. The result stays readable while merges go on,
        for as long as ``remove_merged`` keeps replaced files."""
        return self._rows(self._current())

    def files_per_date(self) -> DataFrame:
        """Alarms of each alarm date and the number of data files that hold them."""
        return (self.read().select("alarm_date", F.col("_metadata.file_path").alias("file"))
                .groupBy("alarm_date", "file").agg(F.count("*").alias("n"))
                .groupBy("alarm_date").agg(F.sum("n").alias("alarms"), F.count("*").alias("files")))

    def _rows(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], S.DECODED_ALARM_SCHEMA).select(*S.DECODED_ALARM_COLUMNS)
        return (self.spark.read.schema(S.DECODED_ALARM_SCHEMA).option("basePath", self.path)
                .parquet(*[f"{self.path}/{p.path}" for p in parts]).select(*S.DECODED_ALARM_COLUMNS))

    def _list(self, pattern: str) -> list[tuple[str, int]]:
        """Paths below the history's folder that match, with their sizes."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, pattern))
        return [("files=" + s.getPath().toString().rsplit("/files=", 1)[1], s.getLen()) for s in found or []]

    def _finished(self) -> list[_Part]:
        """Dates of all finished folders. Merged ones are listed first: a merge that ends in
        between is then not seen yet, and what it merged still is."""
        parts = []
        for kind in ("merged", "appended"):
            finished = {path.rsplit("/", 1)[0] for path, _ in self._list(f"files={kind}/*/*/_SUCCESS")}
            sizes = defaultdict(list)
            for path, size in self._list(f"files={kind}/*/*/alarm_date=*/*.parquet"):
                sizes[path.rsplit("/", 1)[0]].append(size)
            for path, of_files in sizes.items():
                folder, date = path.rsplit("/", 1)
                if folder in finished:
                    _, batch, attempt = (level.split("=", 1)[1] for level in folder.split("/"))
                    parts.append(_Part(date.split("=", 1)[1], kind == "merged", int(batch), attempt, path, tuple(of_files)))
        return parts

    def _current(self, parts: list[_Part] | None = None) -> list[_Part]:
        """Each date's newest merged files and those appended after them."""
        parts = self._finished() if parts is None else parts
        newest: dict[str, _Part] = {}
        for p in parts:
            if p.merged and (p.date not in newest or (p.batch, p.attempt) > (newest[p.date].batch, newest[p.date].attempt)):
                newest[p.date] = p
        return [*newest.values(), *[p for p in parts if not p.merged
                                    and (p.date not in newest or p.batch > newest[p.date].batch)]]

    # --- merging ---------------------------------------------------------------------

    def merge(self) -> int:
        """Merge the files of every date that has more than one per started ``file_bytes``.

        Returns the number of dates merged, 0 if there was nothing to do. Dates are
        rewritten side by side in one job, each into files of its own.
        """
        by_date = defaultdict(list)
        current = self._current()
        for part in current:
            by_date[part.date].append(part)
        due, pieces = [], {}
        for date, parts in by_date.items():
            sizes = [size for p in parts for size in p.sizes]
            if len(sizes) > -(-sum(sizes) // self.file_bytes):
                due += parts
                # Merged files shrink, so aim at twice the size; a date still split too finely is due again.
                pieces[date] = max(1, sum(sizes) // (2 * self.file_bytes))
        if not due:
            return 0
        split = [F.lit(value) for date, n in pieces.items() if n > 1 for value in (date, n)]
        date = F.coalesce(F.col("alarm_date").cast("string"), F.lit(_NO_DATE))
        piece = F.pmod(F.xxhash64("seq"), F.coalesce(F.create_map(*split)[date], F.lit(1))) if split else F.lit(0)
        self._write(self._rows(due).repartition("alarm_date", piece), "merged", max(p.batch for p in current))
        return len(pieces)

    def remove_merged(self, keep_seconds: float = 86_400) -> int:
        """Delete files that merges replaced at least ``keep_seconds`` ago; returns the number of folders.

        Give the time that the longest reader needs. Only files that this object wrote
        are deleted; ``replaced`` also names those left by earlier runs.
        """
        now, removed = time.monotonic(), 0
        for path in self.replaced():
            since = self._replaced.setdefault(path, now)
            if path.rsplit("/", 1)[0] in self._written and now - since >= keep_seconds:
                target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{path}")
                removed += target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        return removed

    def replaced(self) -> list[str]:
        """Date folders, relative to the history, that newer merged files stand for."""
        parts = self._finished()
        current = {p.path for p in self._current(parts)}
        return [p.path for p in parts if p.path not in current]
