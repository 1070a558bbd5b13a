"""Merging the history's files never changes what its readers find."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, spark_rows

from cardsentry import schemas as S
from cardsentry.plans import jobs
from cardsentry.sources.alarms import decode_alarms
from cardsentry.streaming.compaction import CompactedHistory
from cardsentry.streaming.sources import alarm_stream

COLUMNS = S.DECODED_ALARM_COLUMNS


@pytest.fixture
def alarms(spark, data_root):
    return decode_alarms(spark.read.parquet(f"{data_root}/odd/alarm_messages.parquet")).persist()


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_readers_find_each_alarm_once_before_during_and_after_merges(spark, alarms, tmp_path):
    history = CompactedHistory(spark, str(tmp_path / "history"))
    assert history.read().count() == 0 and history.merge() == 0
    parts = [alarms.where(f"pmod(xxhash64(seq), 4) = {i}") for i in range(4)]
    history.append(parts[0], 0)
    history.append(parts[1], 1)
    opened = history.read()
    first_two = seqs(parts[0].union(parts[1]))
    assert history.merge() > 0
    assert seqs(opened) == seqs(history.read()) == first_two
    history.append(parts[2], 2)
    history.append(parts[3], 3)  # later alarms of dates merged before
    assert seqs(history.read()) == seqs(alarms)
    assert history.merge() > 0 and history.merge() == 0
    assert history.remove_merged() == 0 and seqs(opened) == first_two
    assert history.remove_merged(keep_seconds=0) > 0 and history.replaced() == []
    assert_same_rows(spark_rows(history.read(), COLUMNS), spark_rows(alarms, COLUMNS), COLUMNS)
    assert {r.files for r in history.files_per_date().collect()} == {1}


def test_interrupted_writes_and_repeated_micro_batches_count_for_nothing(spark, alarms, tmp_path):
    path = tmp_path / "history"
    history = CompactedHistory(spark, str(path))
    history.append(alarms.where("pmod(xxhash64(seq), 2) = 0"), 0)
    history.append(alarms.where("pmod(xxhash64(seq), 2) = 1"), 1)
    history.merge()
    # A merge and a micro-batch that broke off: files are there, the mark of a finished write is not.
    for kind, batch in (("merged", 1), ("appended", 2)):
        history._write(alarms, kind, batch)
        newest = max((path / f"files={kind}" / f"batch={batch}").iterdir())
        (newest / "_SUCCESS").unlink()
    assert seqs(history.read()) == seqs(alarms)
    history.remove_merged(keep_seconds=0)
    restarted = CompactedHistory(spark, str(path))
    restarted.append(alarms.where("pmod(xxhash64(seq), 2) = 1"), 1)  # stored and merged before the restart
    assert seqs(restarted.read()) == seqs(alarms)
    restarted.append(alarms.limit(0), 2)
    assert restarted.merge() == 0 and seqs(restarted.read()) == seqs(alarms)


def test_large_dates_keep_several_files(spark, alarms, tmp_path):
    history = CompactedHistory(spark, str(tmp_path / "history"), file_bytes=4_000)
    for i in range(6):
        history.append(alarms.where(f"pmod(xxhash64(seq), 6) = {i}"), i)
    while history.merge():
        pass
    assert seqs(history.read()) == seqs(alarms)
    assert max(r.files for r in history.files_per_date().collect()) > 1


def test_a_store_that_stops_and_goes_on_while_files_are_merged(spark, alarms, data_root, tmp_path):
    topic, path = str(tmp_path / "topic"), str(tmp_path / "history")
    messages = spark.read.parquet(f"{data_root}/odd/alarm_messages.parquet")
    for condition in ("xxhash64(seq) % 3 = 0", "xxhash64(seq) % 3 <> 0"):
        messages.where(condition).repartition(2).write.mode("append").parquet(topic)
        history = CompactedHistory(spark, path)
        history.start_store(alarm_stream(spark, topic, max_files_per_trigger=1), {"availableNow": True}).awaitTermination()
        history.merge()
    assert_same_rows(spark_rows(history.read(), COLUMNS), spark_rows(alarms, COLUMNS), COLUMNS)


def test_the_job_counts_every_alarm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.compact_alarm_history(spark, folder).collect()
    expected = {r.alarm_date: r["count"] for r in jobs.store_alarms(spark, folder).groupBy("alarm_date").count().collect()}
    assert {r.alarm_date: r.alarms for r in rows} == expected and {r.files for r in rows} == {1}
