"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan, settings
from wagewheel.reports.payloads import parse_couriers, parse_deliveries
from wagewheel.reports.settlements import courier_ledger, order_pay
from wagewheel.reports.trends import reward_year_to_date, top_couriers


@pytest.fixture
def plan(spark, messy, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: get_executed_plan(query(spark, messy))


def test_ledger_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(courier_ledger)
    assert "EqualTo(order_status,CLOSED)" in plan_text
    assert "GreaterThanOrEqual(ts,2025-06-20T00:00)" in plan_text
    assert "ReadSchema: struct<order_id:bigint,total_sum:decimal(14,2)>" in plan_text
    assert "order_key" not in plan_text and "delivery_id" not in plan_text


def test_ledger_partially_aggregates_before_shuffling_by_courier(plan):
    plan_text = plan(courier_ledger)
    assert not re.search("Window|Python|Broadcast|SinglePartition", plan_text)
    exchange_pattern = r"Exchange hashpartitioning\(courier_id.*settlement_month"
    assert re.search(rf"{exchange_pattern}.*\n.*partial_sum", plan_text)


def test_tier_lookup_uses_broadcast_join_for_skewed_months(plan):
    assert plan(order_pay).count("BroadcastHashJoin") == 1


@pytest.mark.parametrize("query", [parse_couriers, parse_deliveries])
def test_payloads_are_parsed_once_without_shuffle(plan, query):
    plan_text = plan(query)
    assert plan_text.count("StructField(items") == 1
    assert not re.search("Exchange|Python", plan_text)


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*10, Partial", plan(top_couriers))


def test_year_to_date_windows_share_one_shuffle(plan):
    assert plan(reward_year_to_date).count("Exchange") == 1
