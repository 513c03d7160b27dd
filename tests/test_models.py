"""Tests for model accuracy on holdout data and for data leakage."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    compact,
    make_delivery,
    collect_sorted_rows,
    run_crosscheck_query,
    write_tables,
)
from wagewheel.models.anomalies import suspicious_settlements
from wagewheel.models.forecast import month_end_reward_forecast
from wagewheel.models.ratings import low_rating_model
from wagewheel.models.segments import courier_segments
from wagewheel.schema import COURIER_MONTH


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def make_core_tables(orders: list[tuple]) -> dict[str, list]:
    """Build core table rows from (courier, day, rate, tip) orders, each with a total of 3000."""
    indexed_orders = list(enumerate(orders))
    return {
        "dm_timestamps": [
            (n, o[1], parse_timestamp(o[1]).year, parse_timestamp(o[1]).month)
            for n, o in indexed_orders
        ],
        "dm_orders": [(n, f"o{n}", "CLOSED", n) for n, _ in indexed_orders],
        "fct_product_sales": [(n, 1, 1, 3000, 3000) for n, _ in indexed_orders],
        "dm_deliveries": [
            (n, n, "d", c, rate, tip) for n, (c, _, rate, tip) in indexed_orders
        ],
        "dm_couriers": [(c, f"c{c}", "Name") for c in {order[0] for order in orders}],
    }


def make_timed_payloads(orders: list[tuple]) -> list[tuple]:
    """Build staging rows from (courier, day, minutes, rate) orders."""
    rows = []
    for n, (courier, day, minutes, rate) in enumerate(orders):
        timestamps = {
            "order_ts": f"{day} 12:00:00",
            "delivery_ts": f"{day} 12:{minutes:02d}:00",
        }
        rows.append(
            (
                n,
                compact(make_delivery(f"o{n}", courier, rate, 10 * rate, **timestamps)),
                day,
            )
        )
    return rows


def test_low_rating_model_outperforms_base_rate(spark, sample):
    orders = run_crosscheck_query("latest_deliveries", sample)
    timestamped_orders = [o for o in orders if o["order_ts"] and o["delivery_ts"]]
    valid_orders = [o for o in timestamped_orders if o["delivery_ts"] > o["order_ts"]]
    base_rate = mean(
        o["rate"] < 4
        for o in valid_orders
        if o["order_ts"] < parse_timestamp("2026-05-01")
    )
    holdout_orders = [
        o for o in valid_orders if o["order_ts"] >= parse_timestamp("2026-05-01")
    ]

    predictions = collect_sorted_rows(low_rating_model(spark, sample))
    expected = sorted(
        (o["order_key"], o["courier_key"], o["rate"] < 4) for o in holdout_orders
    )
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    brier_score = mean(
        (probability - is_low) ** 2 for *_, is_low, probability in predictions
    )
    assert brier_score <= 0.9 * mean(
        (base_rate - is_low) ** 2 for *_, is_low, _ in predictions
    )


def test_low_rating_model_has_no_target_leakage(spark, tmp_path, as_if_large):
    rng = Random(1)
    training_orders = [
        (rng.choice("ab"), "2026-01-05", rng.randint(1, 59), rng.randint(2, 5))
        for _ in range(60)
    ]
    probabilities = []
    for rate in (1, 5):
        holdout_orders = [
            (courier, "2026-05-01", 30, rate) for courier in ("a", "a", "b", "unseen")
        ]
        source = write_tables(
            tmp_path / str(rate),
            api_deliveries=make_timed_payloads(training_orders + holdout_orders),
        )
        probabilities.append(
            [row[-1] for row in collect_sorted_rows(low_rating_model(spark, source))]
        )
    assert len(probabilities[0]) == 4
    assert probabilities[0] == pytest.approx(probabilities[1])


@pytest.mark.parametrize(
    ("past_rates", "chances"), [([], []), ([5, 4], [(0.0,)]), ([1], [(1.0,)])]
)
def test_low_rating_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, past_rates, chances
):
    orders = [("a", "2026-01-05", 9, rate) for rate in past_rates] + [
        ("a", "2026-06-01", 9, 3)
    ]
    source = write_tables(tmp_path, api_deliveries=make_timed_payloads(orders))
    assert collect_sorted_rows(low_rating_model(spark, source), "low_chance") == chances


def test_forecast_covers_exactly_months_payable_at_mid_month_and_month_end(
    spark, sample, messy
):
    for source in (sample, messy):
        forecasts_df = month_end_reward_forecast(spark, source)
        assert_same_rows(
            forecasts_df.drop("forecast_reward"),
            run_crosscheck_query("mid_and_final_rewards", source),
        )
        assert np.isfinite(collect_sorted_rows(forecasts_df, "forecast_reward")).all()


def test_forecast_outperforms_doubling_baseline(spark, sample):
    rewards = {
        tuple(row[column] for column in COURIER_MONTH): row["courier_reward_sum"]
        for row in run_crosscheck_query("payable_settlements", sample)
    }
    rows = month_end_reward_forecast(spark, sample).collect()
    assert len(rows) >= 500
    assert {row[1:3] for row in rows} == {(2026, 4), (2026, 5), (2026, 6)}
    assert all(
        row.final_reward == rewards[row[:3]] and row.forecast_reward >= 0
        for row in rows
    )
    mae = mean(abs(row.forecast_reward - float(row.final_reward)) for row in rows)
    assert mae < 0.9 * float(
        mean(abs(2 * row.mid_reward - row.final_reward) for row in rows)
    )


@pytest.mark.parametrize("couriers", [1, 2, 8])
def test_forecast_ignores_data_after_the_fifteenth(spark, tmp_path, couriers):
    training_orders = [(c, "2026-03-10", 5, 0) for c in range(couriers)]
    training_orders += [(c, "2026-03-20", 5, 10 * c) for c in range(couriers)]
    first_half_orders = [(0, "2026-04-15 23:59:59", 5, 100), (0, "2026-05-01", 5, 100)]
    results = []
    for second_half_orders in ([], [(0, "2026-04-16", 1, 50)]):
        tables = make_core_tables(
            training_orders + first_half_orders + second_half_orders
        )
        source = write_tables(tmp_path / str(len(second_half_orders)), **tables)
        results.append(collect_sorted_rows(month_end_reward_forecast(spark, source)))
    assert [row[3:5] for row in results[1]] == [(380, 427.5), (380, 380)]
    assert [row[5] for row in results[0]] == pytest.approx(
        [row[5] for row in results[1]]
    )


def test_forecast_is_empty_without_training_months(spark, tmp_path):
    source = write_tables(tmp_path, **make_core_tables([(1, "2026-04-01", 5, 0)]))
    assert month_end_reward_forecast(spark, source).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_form_compact_converged_clusters(spark, data_dir, scale):
    orders_by_courier = defaultdict(list)
    for order in run_crosscheck_query("settled_orders", data_dir / scale):
        orders_by_courier[order["courier_id"]].append(
            (order["rate"], order["tip_sum"] > 0)
        )
    actual = np.array(
        collect_sorted_rows(courier_segments(spark, str(data_dir / scale)))
    )
    expected = [
        (courier, len(orders), *np.mean(orders, axis=0))
        for courier, orders in sorted(orders_by_courier.items())
    ]
    np.testing.assert_allclose(actual[:, :4], expected)

    features = np.column_stack([np.log(actual[:, 1]), actual[:, 2:4]])
    segments = actual[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_segments = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize("rates", [[5], [5, 5, 5], [5, 5, 1, 1]])
def test_couriers_with_identical_features_share_a_segment(spark, tmp_path, rates):
    orders = [(courier, "2026-01-01", rate, 0) for courier, rate in enumerate(rates)]
    segments_df = courier_segments(
        spark, write_tables(tmp_path, **make_core_tables(orders))
    )
    pairs = collect_sorted_rows(segments_df, "mean_rate", "segment")
    assert len(pairs) == len(rates)
    assert len(set(pairs)) == len({segment for _, segment in pairs}) == len(set(rates))


def test_only_months_with_injected_anomalies_are_flagged(spark, tmp_path):
    # Twenty couriers with three months of ten orders each, all with a mean rating of 4.5.
    initial_orders = [
        (courier, f"2026-0{month}-1{n}", 4 + n % 2, 10 * (n % 3))
        for courier in range(20)
        for month in (1, 2, 3)
        for n in range(10)
    ]
    initial_orders[95] = (*initial_orders[95][:3], 900)
    final_orders = list(initial_orders)
    final_orders[0] = (*final_orders[0][:2], 5, final_orders[0][3])
    for n in range(40, 48):
        final_orders[n] = (*final_orders[n][:3], final_orders[n][3] + 1)

    versions = [(n, order, order[1]) for n, order in enumerate(initial_orders)]
    versions += [
        (n, order, "2026-09-01")
        for n, order in enumerate(final_orders)
        if order != initial_orders[n]
    ]
    staged_rows = [
        (row_id, compact(make_delivery(f"o{n}", f"c{courier}", rate, tip)), update_ts)
        for row_id, (n, (courier, _, rate, tip), update_ts) in enumerate(versions)
    ]
    source = write_tables(
        tmp_path, api_deliveries=staged_rows, **make_core_tables(final_orders)
    )
    scores_df = suspicious_settlements(spark, source)
    assert scores_df.count() == 60
    flagged_df = scores_df.where("score >= 3 OR reasons <> ''")
    assert collect_sorted_rows(
        flagged_df, "courier_id", "settlement_month", "reasons", "pay_gained"
    ) == [
        (0, 1, "tier_lifted", 300),
        (1, 2, "late_corrections", 0),
        (3, 1, "tips", 0),
    ]


def test_every_settlement_gets_a_finite_score(spark, messy):
    scores = [
        score
        for (score,) in collect_sorted_rows(
            suspicious_settlements(spark, messy), "score"
        )
    ]
    assert len(scores) == len(run_crosscheck_query("courier_ledger", messy))
    assert np.isfinite(scores).all()


@pytest.mark.parametrize(
    "model",
    [
        low_rating_model,
        month_end_reward_forecast,
        courier_segments,
        suspicious_settlements,
    ],
)
def test_model_returns_no_rows_for_empty_tables(spark, empty, model):
    assert model(spark, empty).collect() == []
