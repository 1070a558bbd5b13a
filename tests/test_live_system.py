"""The live system stores exactly the alarms that the batch job raises."""

from __future__ import annotations

from compare import assert_same_rows, spark_rows

from cardsentry import schemas as S
from cardsentry.plans import jobs


def test_published_and_stored_alarms_equal_the_batch_job(spark, data_root):
    path = f"{data_root}/odd"
    columns = [c for c in S.ALARM_COLUMNS if c != "seq"]
    stored = jobs.detect_publish_store(spark, path)
    assert_same_rows(spark_rows(stored, columns), spark_rows(jobs.detect_alarms_batch(spark, path), columns), columns)


def test_full_state_agrees_with_the_short_one(spark, data_root):
    path = f"{data_root}/sf0.001"
    full = {r.card_id: r for r in jobs.card_rule_state_full(spark, path).collect()}
    short = jobs.card_rule_state(spark, path).collect()
    assert len(full) == len(short) > 0
    for row in short:
        assert len(full[row.card_id].places) == row.place_count and full[row.card_id].latest_ts >= row.last_ts
