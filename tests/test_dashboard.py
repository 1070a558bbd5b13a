"""The running dashboard shows what the reports give over the whole tables."""

from __future__ import annotations

import time

import pytest
from compare import close

from cardsentry.operators import reports as RP
from cardsentry.plans import jobs
from cardsentry.streaming import dashboard
from cardsentry.streaming import jobs as SJ
from cardsentry.streaming import sources as SS

ONCE = {"availableNow": True}


def expected_panels(spark, path):
    """(panel, item, position) -> value or record, from the batch reports."""
    want = {}
    alarms = jobs.decode_alarms(spark, path)
    txns = jobs.decode_transactions(spark, path)
    for panel, row in (("alarms", RP.alarm_metrics(alarms)), ("transactions", RP.transaction_monitor(txns)),
                       ("history_total", jobs.stored_alarm_count(spark, path))):
        want |= {(panel, item, 0): float(value) for item, value in row.first().asDict().items()}
    want |= {("alarms_by_type", r[0], 0): float(r[1]) for r in RP.alarms_by_type(alarms).collect()}
    for r in jobs.stored_alarms_by_type(spark, path).collect():
        key = ("history_by_type", r[0] or "UNKNOWN", 0)
        want[key] = want.get(key, 0.0) + r[1]
    want |= {("latest_alarms", r.alarm_type, r["rank"]): str(r.seq)
             for r in RP.latest_alarms_per_type(alarms).collect()}
    want |= {("latest_transactions", "", r["rank"]): str(r.seq)
             for r in RP.latest_by_seq(txns, 100, ["card_id"]).collect()}
    return want | {("history", "", r["rank"]): r.doc_id for r in jobs.recent_alarms(spark, path).collect()}


def shown(panels):
    rows = panels.collect()
    found = {(r.panel, r.item, r.position): r.record if r.value is None else r.value for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same_panels(found, want):
    assert found.keys() == want.keys()
    assert [k for k in want if not close(found[k], want[k], 1e-6)] == []


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_panels_equal_the_reports(spark, data_root, data):
    path = f"{data_root}/{data}"
    assert_same_panels(shown(jobs.live_dashboard(spark, path)), expected_panels(spark, path))


@pytest.mark.parametrize("drop_copies", [True, False])
def test_panels_stay_current_across_a_restart(spark, data_root, tmp_path, drop_copies):
    path, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    topics = {name: str(tmp_path / name) for name in ("txn_messages", "alarm_messages")}
    for name, folder in topics.items():
        table = spark.read.parquet(f"{path}/{name}.parquet")
        (table if drop_copies else table.dropDuplicates(["seq"])).repartition(3).write.parquet(folder)

    def start(**triggers):
        return dashboard.start_dashboard(
            SS.transaction_stream(spark, topics["txn_messages"], max_files_per_trigger=1),
            SS.alarm_stream(spark, topics["alarm_messages"], max_files_per_trigger=1),
            f"{path}/alarm_docs.parquet", work, drop_copies=drop_copies, **triggers)
    live, history = start()
    while not (live.lastProgress and history.lastProgress):
        assert live.exception() is None and history.exception() is None
        time.sleep(0.2)
    live.stop()
    history.stop()
    SJ.await_all(start(trigger=ONCE, history_trigger=ONCE))
    assert_same_panels(shown(dashboard.read_panels(spark, work)), expected_panels(spark, path))


def test_figures_are_zero_before_anything_was_read(spark, tmp_path):
    found = shown(dashboard.read_panels(spark, str(tmp_path / "none")))
    assert set(found.values()) == {0.0} and len(found) == 9


def test_figures_read_as_people_write_them(spark):
    # Made-up figures.
    values = {"money_at_risk": 1234567.8, "mean_amount": -5.0, "max_abs_zscore": 1215.9, "alarm_count": 12045.0,
              "transaction_count": 3e15, "unique_cards": 0.0}
    rows = [("alarms", item, value) for item, value in values.items()]
    rows += [("history_total", "stored_alarm_count", 5.0), ("transactions", "mean_amount", -0.001),
             ("alarms", "money_at_risk", 1e21)]
    found = dashboard.headline_figures(spark.createDataFrame(rows, "panel string, item string, value double"))
    assert [r.text for r in found.collect()] == [
        "$1,234,567.80", "$-5.00", "1215.90", "12045", "3000000000000000", "0", "$0.00",
        "$1,000,000,000,000,000,000,000.00"]
