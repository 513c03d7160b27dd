"""Warehouse table definitions. Every read uses these explicit schemas; nothing is inferred."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(14,2)"
TOTAL = "decimal(20,2)"
EXACT_PAY = "decimal(22,4)"
TIMESTAMP = "timestamp_ntz"

PERIOD = ("settlement_year", "settlement_month")
COURIER_MONTH = ("courier_id", *PERIOD)
AMOUNTS = (
    "orders_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
# Delivery attributes recorded for each order.
DELIVERY_ATTRIBUTES = ("delivery_id", "courier_id", "rate", "tip_sum")
# Sort order for picking the latest payload per key. The payload text breaks ties, so
# deduplication is deterministic regardless of row order.
RECENCY_ORDER = ("update_ts", "object_value")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        key: The columns that identify a row in an upsert.
        serial: Whether the warehouse assigns a surrogate `id` to new rows.
        upstream: Whether another job produces the table, in which case it must exist.
        folders: Mapping of partition name to source column, for a partitioned table.
        clock: A non-null timestamp column used for incremental reads.
        overlay: The table that stores rows the warehouse appends to an upstream table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    serial: bool = False
    upstream: bool = False
    folders: Mapping[str, str] = field(default_factory=dict)
    clock: str | None = None
    overlay: Table | None = None

    @property
    def clustering(self) -> tuple[str, ...]:
        """The columns used to range-partition data files, so that a change touches few files."""
        return (self.clock, *self.key) if self.clock else self.key

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, without: Collection[str] = ()) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        names = [name for name in self.columns if name not in without]
        return df.selectExpr(*(f"CAST({n} AS {self.columns[n]}) AS {n}" for n in names))

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {nulls} WHERE false")


# Landing: one row per page fetched from a paginated feed.

_PAGE_COLUMNS = {
    "page_id": "bigint",
    "run_id": "bigint",
    "run_ts": TIMESTAMP,
    "page_offset": "bigint",
    "body": "string",
}
COURIER_PAGES = Table("courier_pages", _PAGE_COLUMNS, upstream=True)
DELIVERY_PAGES = Table("delivery_pages", _PAGE_COLUMNS, upstream=True)

# Staging: one row per distinct payload text.

_PAYLOAD_COLUMNS = {"id": "bigint", "object_value": "string", "update_ts": TIMESTAMP}
STAGED_COURIERS = Table(
    "api_couriers",
    _PAYLOAD_COLUMNS,
    key=("object_value",),
    serial=True,
    clock="update_ts",
)
STAGED_DELIVERIES = replace(STAGED_COURIERS, name="api_deliveries")

WORKFLOW_STATE = Table(
    "srv_wf_settings", {"workflow_key": "string", "workflow_settings": "string"}
)

# Core.

COURIERS = Table(
    "dm_couriers",
    {"id": "bigint", "courier_id": "string", "courier_name": "string"},
    key=("courier_id",),
    serial=True,
)
DELIVERIES = Table(
    "dm_deliveries",
    {
        "id": "bigint",
        "order_id": "bigint",
        "delivery_id": "string",
        "courier_id": "bigint",
        "rate": "int",
        "tip_sum": MONEY,
    },
    key=("order_id",),
    serial=True,
)
ORDERS = Table(
    "dm_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "order_status": "string",
        "timestamp_id": "bigint",
    },
    upstream=True,
)
ADDED_TIMESTAMPS = Table(
    "added_timestamps",
    {"id": "bigint", "ts": TIMESTAMP, "ts_year": "int", "ts_month": "int"},
    serial=True,
)
TIMESTAMPS = Table(
    "dm_timestamps", ADDED_TIMESTAMPS.columns, upstream=True, overlay=ADDED_TIMESTAMPS
)
SALES = Table(
    "fct_product_sales",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "price": MONEY,
        "total_sum": MONEY,
    },
    upstream=True,
)
# The same sales lines, each with the timestamp at which it was stored.
SALES_JOURNAL = Table(
    "sales_journal",
    {"id": "bigint", **SALES.columns, "stored_ts": TIMESTAMP},
    upstream=True,
    clock="stored_ts",
)

# Mart: one row per courier and month.

MEASURES = {
    "orders_count": "bigint",
    "orders_total_sum": MONEY,
    "rate_avg": "decimal(2,1)",
    "order_processing_fee": MONEY,
    "courier_order_sum": MONEY,
    "courier_tips_sum": MONEY,
    "courier_reward_sum": MONEY,
}
SETTLEMENT_COLUMNS = {
    "courier_id": "string",
    "courier_name": "string",
    "settlement_year": "int",
    "settlement_month": "int",
    **MEASURES,
}
LEDGER = Table(
    "dm_courier_ledger",
    {"id": "bigint", **SETTLEMENT_COLUMNS},
    key=COURIER_MONTH,
    serial=True,
    folders={"year": "settlement_year", "month": "settlement_month"},
)

# Quarantine: rows excluded from a load, each with the reason.

QUARANTINE = Table(
    "payload_quarantine",
    {
        "feed": "string",
        "id": "bigint",
        "reason": "string",
        "object_value": "string",
        "update_ts": TIMESTAMP,
    },
    key=("feed", "id"),
)
UNRESOLVED = Table(
    "unresolved_deliveries",
    {
        **_PAYLOAD_COLUMNS,
        "order_key": "string",
        "courier_key": "string",
        "missing": "string",
        "superseded": "boolean",
    },
    key=("id",),
)
HELD_BACK = Table(
    "held_back_settlements",
    {**SETTLEMENT_COLUMNS, "reason": "string"},
    key=COURIER_MONTH,
)
