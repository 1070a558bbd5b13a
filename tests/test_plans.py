"""Physical-plan checks: one card shuffle, no row-at-a-time Python, pushdown and top-k."""

from __future__ import annotations

import pytest
from tables import folder

from cardsentry.operators import reports as RP
from cardsentry.operators import rules as R
from cardsentry.operators.rule_list import alarms_of_rules
from cardsentry.operators.scoring import normalize_card_txns
from cardsentry.sources import alarms as AL


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    path = folder(data_root, "sf0.001")
    return {name: spark.read.parquet(f"{path}/{name}.parquet")
            for name in ("card_txns", "alarm_messages", "alarm_docs")}


def test_all_rules_share_one_card_exchange(tables):
    text = plan(R.all_alarms(tables["card_txns"]))
    assert text.count("Exchange hashpartitioning(card_id") == 1
    assert text.count("Exchange") == 1
    assert "MapInPandas" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Union" not in text


def test_copies_go_in_the_order_that_the_rules_need(tables):
    """A very busy card's rows are sorted once and never gathered in a table of different rows."""
    archive = tables["card_txns"]
    listed = alarms_of_rules(normalize_card_txns(archive))
    for df in (R.all_alarms(archive), listed, R.alarms_from_transactions(archive.select("*", "location.*"))):
        text = plan(df)
        assert "Aggregate" not in text
        assert text.count("Sort [") == 1


def test_window_rules_stay_in_the_jvm(tables):
    for df in (R.amount_zscore(tables["card_txns"]), R.impossible_travel(tables["card_txns"]),
               R.limit_exceeded(tables["card_txns"])):
        text = plan(df)
        assert "Python" not in text and "MapInPandas" not in text


def test_one_exchange_when_no_card_is_busy(tables):
    for rule in (R.amount_zscore, R.impossible_travel, R.rolling_amount_stats, R.travel_legs):
        assert plan(rule(tables["card_txns"])).count("Exchange") == 1


def test_limit_rule_filters_before_shuffle(tables):
    text = plan(R.limit_exceeded(tables["card_txns"]))
    assert text.index("Exchange") < text.rindex("Filter")


def test_type_filter_reaches_the_scan(tables):
    text = plan(AL.alarm_history(tables["alarm_docs"], "IMPOSSIBLE_TRAVEL"))
    assert "PushedFilters: [IsNotNull(alarm_type), EqualTo(alarm_type,IMPOSSIBLE_TRAVEL)]" in text


def test_counts_read_only_needed_columns(tables):
    text = plan(RP.transaction_count(tables["card_txns"]))
    assert "ReadSchema: struct<seq:bigint>" in text


def test_top_k_views_limit_before_merging(tables):
    assert "TakeOrderedAndProject" in plan(RP.recent_alarms(tables["alarm_docs"]))
    decoded = AL.decode_alarms(tables["alarm_messages"])
    assert "WindowGroupLimit" in plan(RP.latest_alarms_per_type(decoded))
    assert "WindowGroupLimit" in plan(RP.latest_transactions(tables["card_txns"]))
