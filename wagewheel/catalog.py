"""Registry of the jobs, streams, exports, reports and tables available from the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wagewheel import schema
from wagewheel.feeds import FEEDS
from wagewheel.models import anomalies, forecast, ratings, segments, tips
from wagewheel.plans import exports, ledger, loading, maintenance, settlement, staging
from wagewheel.quality import constraints, payouts, reconciliation
from wagewheel.reports import (
    estimates,
    feeds,
    history,
    payloads,
    settlements,
    tariffs,
    trends,
)
from wagewheel.streaming import aggregates, core, upstream
from wagewheel.streaming import ledger as streaming_ledger
from wagewheel.streaming import settlement as streaming_settlement

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


# Called as job(spark, source, warehouse).
JOBS = _index_by_name(
    settlement.settlement_run,
    settlement.settlement_catch_up,
    settlement.settlement_first_run,
    settlement.settlement_restart,
    settlement.rebuild_from_staging,
    staging.stage_couriers,
    staging.stage_deliveries,
    loading.load_couriers,
    loading.load_deliveries,
    ledger.refresh_ledger,
    ledger.ledger_incremental,
    ledger.ledger_sales_corrections,
    ledger.ledger_backfill,
    maintenance.payload_quarantine,
    maintenance.unresolved_deliveries,
    maintenance.late_delivery_retry,
    maintenance.replay_deliveries,
    maintenance.advance_marks,
    maintenance.compact_staging,
    maintenance.payload_to_json,
    maintenance.extend_time_dimension,
)

# Called as stream(spark, source, warehouse, schedule=...).
STREAMS = _index_by_name(
    streaming_settlement.stream_settlement,
    upstream.stream_upstream_settlement,
    streaming_settlement.stream_stage_deliveries,
    core.stream_load_couriers,
    core.stream_late_orders,
    aggregates.stream_order_totals,
    aggregates.stream_intake_windows,
    streaming_ledger.stream_ledger,
    streaming_ledger.stream_tier_changes,
)

# Called as export(spark, location, destination).
EXPORTS = _index_by_name(
    exports.export_payout_files,
    exports.export_delivery_pages,
    exports.archive_delivery_records,
)

# Called as report(spark, location).
REPORTS = _index_by_name(
    settlements.courier_ledger,
    settlements.order_totals,
    settlements.order_pay,
    settlements.courier_month_rating,
    settlements.ledger_last_week,
    settlements.ledger_adjustments,
    tariffs.tariff_tier_costs,
    tariffs.tariff_what_if,
    tariffs.flat_minimum_fit,
    trends.ledger_rollup,
    trends.top_couriers,
    trends.tier_transitions,
    trends.reward_year_to_date,
    trends.rolling_week_rating,
    trends.month_boundary_deliveries,
    feeds.feed_run_cursors,
    feeds.feed_page_audit,
    feeds.feed_reread_stats,
    feeds.courier_roster_diff,
    payloads.parse_couriers,
    payloads.parse_deliveries,
    payloads.payload_field_profile,
    history.courier_name_history,
    history.delivery_corrections,
    history.handover_groups,
    constraints.dq_not_null,
    constraints.dq_unique,
    constraints.dq_check,
    constraints.dq_foreign_key,
    constraints.dq_calendar,
    reconciliation.unsettled_orders,
    reconciliation.sales_control_totals,
    reconciliation.feed_sum_reconciliation,
    reconciliation.core_staging_drift,
    reconciliation.ledger_audit,
    payouts.held_back_orders,
    payouts.double_paid_deliveries,
    payouts.courier_peak_load,
    estimates.approx_pay_percentiles,
    estimates.approx_feed_distincts,
    estimates.approx_hot_keys,
    estimates.audit_sample,
    tips.tip_model,
    ratings.low_rating_model,
    forecast.month_end_reward_forecast,
    segments.courier_segments,
    anomalies.suspicious_settlements,
)

# Tables that a warehouse may manage and that grow over time.
TABLES = {
    table.name: table
    for table in (
        schema.STAGED_COURIERS,
        schema.STAGED_DELIVERIES,
        schema.COURIERS,
        schema.DELIVERIES,
        schema.ADDED_TIMESTAMPS,
        schema.LEDGER,
        schema.QUARANTINE,
        schema.UNRESOLVED,
        schema.HELD_BACK,
        *map(streaming_settlement.open_pages_table, FEEDS),
        *map(staging.finished_runs_table, FEEDS),
        core.LATEST_COURIER_PAYLOADS,
        core.LATEST_DELIVERY_PAYLOADS,
        core.ARRIVED_ORDERS,
        core.MATCHED_DELIVERIES,
        aggregates.ORDER_TOTALS,
        aggregates.INTAKE_WINDOWS,
        streaming_ledger.LIVE_LEDGER,
        streaming_ledger.TIER_CHANGES,
    )
}
