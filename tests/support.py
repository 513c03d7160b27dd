"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wagewheel import schema
from wagewheel.crosscheck import load_statement

SOURCE_TABLES = {
    table.name: table
    for table in (
        schema.COURIER_PAGES,
        schema.DELIVERY_PAGES,
        schema.STAGED_COURIERS,
        schema.STAGED_DELIVERIES,
        schema.WORKFLOW_STATE,
        schema.COURIERS,
        schema.DELIVERIES,
        schema.ORDERS,
        schema.TIMESTAMPS,
        schema.SALES,
        schema.SALES_JOURNAL,
        schema.LEDGER,
    )
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(2,1)": pa.decimal128(2, 1),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def compact(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def make_delivery(order: str, courier: str, rate=5, tip=0, **overrides) -> dict:
    """Build a delivery record in the source feed's format."""
    keys = {"order_id": order, "delivery_id": f"d-{order}", "courier_id": courier}
    return {**keys, "rate": rate, "tip_sum": tip, **overrides}


def make_feed_run(run_id: int, started_at: str, *pages: list) -> list[tuple]:
    """Build the landing-table rows for a completed feed run with the given pages of records."""
    rows, offset = [], 0
    for page_index, records in enumerate([*pages, []]):
        rows.append(
            (
                1000 * run_id + page_index,
                run_id,
                parse_timestamp(started_at),
                offset,
                compact(records),
            )
        )
        offset += len(records)
    return rows


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Timestamps and decimals may be given as strings."""

    def cast_value(value, data_type: str):
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        return (
            parse_timestamp(value)
            if data_type == "timestamp_ntz" and isinstance(value, str)
            else value
        )

    rows = list(rows)
    return pa.table(
        {
            name: pa.array(
                [cast_value(row[index], data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for index, (name, data_type) in enumerate(columns.items())
        }
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows))


def append_source_files(folder: str | Path, **tables: Iterable[tuple]) -> None:
    """Append one Parquet file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(
            create_arrow_table(SOURCE_TABLES[name].columns, rows),
            table_dir / "_landing",
        )
        (table_dir / "_landing").rename(part_file)


def write_tables(folder: str | Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `folder` and return its path. Unspecified tables are empty."""
    append_source_files(folder, **(dict.fromkeys(SOURCE_TABLES, ()) | tables))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_crosscheck_query(name: str, folder: str | Path) -> list[dict]:
    """Run the named cross-check query in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(load_statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert rows match on `actual`'s columns in any order, with floats to 8 significant digits."""

    def to_multiset(rows: Iterable) -> Counter:
        projected_rows = ([row[column] for column in actual.columns] for row in rows)
        return Counter(
            tuple(f"{v:.8g}" if isinstance(v, float) else v for v in row)
            for row in projected_rows
        )

    actual_counts = to_multiset(actual.collect())
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"extra {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path):
    """Record a Spark event log and yield a function that sums the shuffle records written.

    Call the function after the block exits. Pass another task metric's name to sum that instead.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    event_log_dir = folder / "events"
    event_log_dir.mkdir()
    log_conf = jvm.SparkConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )

    def sum_metric(metric: str = "Shuffle Records Written") -> int:
        counts = re.findall(rf'"{metric}":(\d+)', (event_log_dir / "log").read_text())
        return sum(map(int, counts))

    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield sum_metric
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
