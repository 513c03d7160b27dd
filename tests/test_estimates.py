"""Tests comparing sketch-based estimates and samples with exact results."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from math import ceil, sqrt
from statistics import mean

import pytest

from tests.support import (
    make_feed_run,
    collect_sorted_rows,
    run_crosscheck_query,
    write_tables,
)
from wagewheel.reports.estimates import (
    approx_feed_distincts,
    approx_hot_keys,
    approx_pay_percentiles,
    audit_sample,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy) -> str:
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def test_percentiles_are_within_half_a_percentile(spark, folder):
    values = defaultdict(list)
    for order in run_crosscheck_query("order_pay", folder):
        if order["total_sum"] is not None:
            for measure in ("total_sum", "order_pay", "tip_sum"):
                period = order["settlement_year"], order["settlement_month"]
                values[*period, measure].append(order[measure])
    estimates = collect_sorted_rows(approx_pay_percentiles(spark, folder))
    assert [row[:4] for row in estimates] == [
        (*k, p) for k in sorted(values) for p in (50, 90, 99)
    ]
    for year, month, measure, pct, order_count, estimate in estimates:
        exact_values = values[year, month, measure]
        assert order_count == len(exact_values)
        assert estimate in exact_values
        assert (
            sum(value < estimate for value in exact_values)
            <= order_count * (pct + 0.5) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in exact_values)
            >= order_count * (pct - 0.5) / 100 - 1
        )


def test_distinct_counts_are_within_five_percent(spark, folder):
    records_by_day = defaultdict(list)
    for row in run_crosscheck_query("archive_delivery_records", folder):
        record = json.loads(row["payload"])
        for day in (str(row["run_date"]), "all"):
            records_by_day[day].append(
                (row["payload"], record.get("order_id"), record.get("courier_id"))
            )
    estimates = collect_sorted_rows(approx_feed_distincts(spark, folder))
    assert [row[:2] for row in estimates] == [
        (day, len(records_by_day[day])) for day in sorted(records_by_day)
    ]
    for day, _, *counts in estimates:
        for estimate, values in zip(
            counts, zip(*records_by_day[day], strict=True), strict=True
        ):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark, tmp_path):
    pages = make_feed_run(1, "2026-01-01", [{"order_id": "", "courier_id": None}])
    estimates_df = approx_feed_distincts(
        spark, write_tables(tmp_path, delivery_pages=pages)
    )
    assert collect_sorted_rows(estimates_df) == [
        ("2026-01-01", 1, 1, 1, 0),
        ("all", 1, 1, 1, 0),
    ]


def test_hot_keys_include_keys_at_two_percent_and_exclude_below_one_percent(
    spark, folder
):
    order_totals = run_crosscheck_query("stream_order_totals", folder)
    exact_counts = {
        "courier": Counter(
            row["courier_key"]
            for row in run_crosscheck_query("parse_deliveries", folder)
        ),
        "order": Counter(
            {str(row["order_id"]): row["lines_count"] for row in order_totals}
        ),
    }
    hot_keys = {
        (kind, key): stats
        for kind, key, *stats in collect_sorted_rows(approx_hot_keys(spark, folder))
    }
    for kind, counts in exact_counts.items():
        two_percent = counts.total() / 50
        assert {
            (kind, key) for key, row_count in counts.items() if row_count >= two_percent
        } <= hot_keys.keys()
    for (kind, key), (estimate, total) in hot_keys.items():
        assert total == exact_counts[kind].total()
        assert exact_counts[kind][key] >= total / 100
        assert estimate == pytest.approx(exact_counts[kind][key], abs=total / 100)


def test_audit_sample_is_an_unbiased_two_percent_stratified_sample(spark, folder):
    orders = {
        order["order_id"]: order for order in run_crosscheck_query("order_pay", folder)
    }

    def get_stratum(order) -> tuple:
        return order["settlement_year"], order["settlement_month"], order["tier"]

    strata = defaultdict(list)
    for order_id in sorted(orders):
        strata[get_stratum(orders[order_id])].append(order_id)

    sampled_rows = [row.asDict() for row in audit_sample(spark, folder).collect()]
    assert len({row["order_id"] for row in sampled_rows}) == len(sampled_rows)
    assert Counter(map(get_stratum, sampled_rows)) == {
        key: ceil(len(ids) / 50) for key, ids in strata.items()
    }
    positions = []
    for row in sampled_rows:
        ids = strata[get_stratum(row)]
        assert row.pop("stratum_orders") == len(ids)
        assert row.items() <= orders[row["order_id"]].items()
        positions.append((ids.index(row["order_id"]) + 0.5) / len(ids))
    assert mean(positions) == pytest.approx(0.5, abs=1.5 / sqrt(len(sampled_rows)))


def test_estimates_handle_empty_tables(spark, empty):
    assert collect_sorted_rows(approx_feed_distincts(spark, empty)) == [
        ("all", 0, 0, 0, 0)
    ]
    for query in (approx_pay_percentiles, approx_hot_keys, audit_sample):
        assert query(spark, empty).collect() == []
