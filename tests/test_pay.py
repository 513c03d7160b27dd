"""Tests for the pay rules, using handcrafted monthly data with known results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import parse_timestamp, collect_sorted_rows, write_tables
from wagewheel.reports.settlements import (
    courier_ledger,
    courier_month_rating,
    order_pay,
)
from wagewheel.reports.tariffs import Scenario, flat_minimum_fit, tariff_what_if
from wagewheel.reports.trends import top_couriers
from wagewheel.rules import Rules, Tariff, Tier
from wagewheel.schema import AMOUNTS

FLAT_TARIFF = Tariff((Tier(1, Decimal("0.125"), Decimal(10)),))


def write_july_orders(output_dir, orders: list[tuple], status: str = "CLOSED") -> str:
    """Write core tables with one order dated 1 July 2025 per (courier, rate, total, tip) tuple."""
    indexed_orders = list(enumerate(orders))
    return write_tables(
        output_dir,
        dm_timestamps=[(1, "2025-07-01", 2025, 7)],
        dm_orders=[(n, f"o{n}", status, 1) for n, _ in indexed_orders],
        fct_product_sales=[
            (n, 1, 1, total, total) for n, (_, _, total, _) in indexed_orders
        ],
        dm_deliveries=[
            (n, n, "d", courier, rate, tip)
            for n, (courier, rate, _, tip) in indexed_orders
        ],
        dm_couriers=[(c, f"c{c}", "Namesake") for c in {order[0] for order in orders}],
    )


def to_decimals(*values: str | None) -> tuple:
    return tuple(value and Decimal(value) for value in values)


def test_tier_uses_unrounded_mean_rating(spark, tmp_path):
    cases = [
        ([4] * 99 + [3], "4.0", 1, 1),
        ([4], "4.0", 2, 2),
        ([4] * 13 + [5] * 7, "4.4", 2, 7),
        ([4] * 11 + [5] * 9, "4.5", 2, 3),
        ([4, 5], "4.5", 2, 1),
        ([4] * 49 + [5] * 51, "4.5", 3, 390),
        ([4] * 11 + [5] * 89, "4.9", 3, 10),
        ([4] + [5] * 9, "4.9", 4, None),
        ([5], "5.0", 4, None),
    ]
    orders = [
        (courier, rate, 10, 0) for courier, case in enumerate(cases) for rate in case[0]
    ]
    ratings_df = courier_month_rating(spark, write_july_orders(tmp_path, orders))
    assert collect_sorted_rows(
        ratings_df, "courier_id", "rate_avg", "tier", "fives_needed"
    ) == [
        (courier, Decimal(mean), tier, fives_needed)
        for courier, (_, mean, tier, fives_needed) in enumerate(cases)
    ]


def test_minimum_pay_applies_per_order_unless_total_is_null(spark, tmp_path):
    totals = ["1999.99", "2000.00", "2000.21", "-50", None]
    pay_df = order_pay(
        spark, write_july_orders(tmp_path, [(1, 3, total, 0) for total in totals])
    )
    assert collect_sorted_rows(pay_df, "order_id", "order_pay", "at_minimum") == [
        (0, 100, True),
        (1, 100, False),
        (2, Decimal("100.0105"), False),
        (3, 100, True),
        (4, None, None),
    ]


def test_amounts_are_rounded_last_and_nulls_propagate(spark, tmp_path):
    max_amount = "999999999999.99"
    orders = [
        (1, 3, "2000.10", 0),
        (2, 3, None, 7),
        (3, 3, 10, max_amount),
        (3, 3, 10, max_amount),
    ]
    assert collect_sorted_rows(
        courier_ledger(spark, write_july_orders(tmp_path, orders)),
        "courier_id",
        *AMOUNTS,
    ) == [
        # The reward is 95% of the unrounded 100.005; rounding the pay first would give 95.01.
        ("1", *to_decimals("2000.10", "500.03", "100.01", "0", "95.00")),
        ("2", *to_decimals(None, None, None, "7", None)),
        ("3", *to_decimals("20", "5", "200", None, None)),
    ]


def test_all_pay_rules_are_configurable(spark, tmp_path):
    source = write_july_orders(
        tmp_path, [(1, 5, 1000, 15), (1, 1, 8, 0)], status="it's done"
    )
    shares = {"fee_share": Decimal("0.1"), "payout_share": Decimal("0.5")}

    def collect_amounts(cutoff) -> list[tuple]:
        rules = Rules(cutoff, "it's done", FLAT_TARIFF, **shares)
        return collect_sorted_rows(courier_ledger(spark, source, rules=rules), *AMOUNTS)

    assert collect_amounts(None) == [to_decimals("1008", "100.8", "135", "15", "75")]
    assert collect_amounts(parse_timestamp("2025-07-01")) == collect_amounts(None)
    assert collect_amounts(parse_timestamp("2025-07-01 00:00:00.000001")) == []


@pytest.mark.parametrize("edges", [[], [4], [None, None], [4, 4, None], [5, 4, None]])
def test_tariff_must_cover_all_ratings_in_order(edges):
    with pytest.raises(ValueError):
        Tariff(
            tuple(
                Tier(n + 1, Decimal("0.1"), None, bound)
                for n, bound in enumerate(edges)
            )
        )


def test_what_if_accepts_alternative_tariffs(spark, tmp_path):
    source = write_july_orders(tmp_path, [(1, 5, 4000, 0), (2, 5, 40, 0)])
    comparison_df = tariff_what_if(
        spark, source, alternatives={"flat": Scenario(FLAT_TARIFF)}
    )
    assert collect_sorted_rows(comparison_df) == [
        ("current", 2025, 7, 600, 0, 0, 0),
        ("flat", 2025, 7, 510, -90, 1, 1),
    ]


@pytest.mark.parametrize(
    ("orders", "minimum", "pay", "lifted"),
    [
        ([(1, 3, 9000, 0)], "200", "450", 0),
        ([(1, 3, 3000, 0)], "150", "150", 0),
        ([(1, 3, "3000.10", 0)], "150", "150.005", 0),
        ([(1, 3, 2000, 0)], "100", "100", 0),
        ([(1, 3, 10, 0), (1, 3, 10, 0), (2, 5, 10, 0)], "133.33", "399.99", 3),
    ],
)
def test_flat_minimum(spark, tmp_path, orders, minimum, pay, lifted):
    fit_df = flat_minimum_fit(spark, write_july_orders(tmp_path, orders))
    expected = (*to_decimals(minimum, pay), lifted)
    assert collect_sorted_rows(
        fit_df, "flat_minimum", "flat_pay", "orders_at_minimum"
    ) == [expected]


def test_top_couriers_includes_ties_with_same_rank(spark, tmp_path):
    tips = [400, 100, 100, 0]
    source = write_july_orders(
        tmp_path, [(courier, 3, 10, tip) for courier, tip in enumerate(tips)]
    )
    top_df = top_couriers(spark, source, places=2)
    assert collect_sorted_rows(top_df, "reward_rank", "reward_share") == [
        (1, 0.5),
        (2, 0.2),
        (2, 0.2),
    ]
