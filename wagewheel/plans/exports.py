"""File exports for external consumers. Each job reads back and returns the rows it wrote.

`location` is a warehouse or a directory of tables. Without a `destination`, files are written
to a temporary directory under the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.pages import extract_all_records, deduplicate_pages
from wagewheel.functions.json_text import compact_object
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.operators.numbering import with_row_numbers
from wagewheel.pay.ledger import (
    IS_PAYABLE,
    compute_current_settlements,
    with_courier_keys,
)
from wagewheel.pay.months import period_condition
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIERS,
    DELIVERY_PAGES,
    MONEY,
    PERIOD,
    STAGED_DELIVERIES,
    Table,
)
from wagewheel.sources.partitioned import StagedOutput, PartitionedFiles
from wagewheel.sources.scratch import (
    materialize,
    scratch_scope,
    create_temp_output_folder,
)
from wagewheel.sources.state import INITIAL_WATERMARK
from wagewheel.sources.warehouse import open_tables

RECORD_ARCHIVE = PartitionedFiles(
    Table(
        "delivery_records",
        {
            "page_id": "bigint",
            "record_offset": "bigint",
            "run_id": "bigint",
            "run_date": "date",
            "payload": "string",
        },
    ),
    partition_by=["run_date"],
    format="json",
)
PAYOUT_FILES = PartitionedFiles(
    Table(
        "payouts",
        {
            "courier_key": "string",
            "courier_name": "string",
            "settlement_year": "int",
            "settlement_month": "int",
            "orders_count": "bigint",
            "courier_reward_sum": MONEY,
        },
    ),
    partition_by=PERIOD,
    format="csv",
    # Use RFC 4180 quoting and preserve whitespace and embedded line breaks.
    options={
        "header": "true",
        "encoding": "UTF-8",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
_PAGES_PER_CHUNK = 1024
# A valid payload with no single quotes is already JSON.
_VALID_PAYLOAD_AS_JSON = (
    f"IF(contains(object_value, '\\''), {compact_object('object_value')}, object_value)"
)


def archive_delivery_records(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Archive all records from valid delivery pages as JSON Lines, partitioned by run date.

    The archive preserves what the feed served, so it includes pages from failed runs.
    Rewriting a date overwrites its partition.
    """
    destination = destination or create_temp_output_folder(spark, "archive")
    pages = deduplicate_pages(open_tables(spark, location).read(DELIVERY_PAGES))
    # Rebalance by chunk to write few files per date while still parallelizing very large runs.
    chunked_pages = pages.selectExpr(
        "*", "date(run_ts) AS run_date", f"page_id DIV {_PAGES_PER_CHUNK} AS chunk"
    ).hint("rebalance", "run_date", "chunk")
    records = extract_all_records(chunked_pages).selectExpr(
        "*", "page_offset + position AS record_offset"
    )
    RECORD_ARCHIVE.write(records, destination)
    return RECORD_ARCHIVE.read(spark, destination)


def export_payout_files(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write the payable rewards as CSV files for payroll, partitioned by year and month.

    Re-exporting a month overwrites its partition, or clears it if all of its rewards are now
    held back. Only the months in this export are returned.
    """
    destination = destination or create_temp_output_folder(spark, "payouts")
    tables = open_tables(spark, location)
    with scratch_scope(spark):
        settlements = materialize(
            compute_current_settlements(tables, rules),
            periods=f"collect_set(array({', '.join(PERIOD)}))",
        )
        periods = settlements.metrics["periods"]
        payable_df = with_courier_keys(
            settlements.rows.where(IS_PAYABLE), tables.read(COURIERS)
        )
        PAYOUT_FILES.write(
            payable_df.hint("rebalance", *PERIOD), destination, also_clear=periods
        )
    # The CSV reader parses empty strings as null. Exported strings are never null, so restore them.
    return (
        PAYOUT_FILES.read(spark, destination)
        .where(period_condition(periods))
        .fillna("")
    )


def export_delivery_pages(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    page_size: int = 50,
    run_id: int | None = None,
) -> DataFrame:
    """Export the valid staged deliveries since the cut-off as one completed feed run.

    All versions are sorted by order timestamp and paginated, ending with an empty page.
    They are written to the `delivery_pages` table in `destination`, which another
    warehouse can then use as its source. Returns each page's metadata, without its body.

    Re-exporting a `run_id` overwrites that run's files. The id defaults to a content hash, so
    the consumer treats a changed export as a new run and an identical one as already seen.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    path = f"{destination or create_temp_output_folder(spark, 'replay')}/{DELIVERY_PAGES.name}.parquet"
    payloads = DELIVERY_FEED.valid_payloads(open_tables(spark, location))
    with scratch_scope(spark):
        deliveries = materialize(
            payloads.where(rules.since_cutoff("order_ts")).selectExpr(
                *STAGED_DELIVERIES.columns, "order_ts"
            ),
            newest="max(update_ts)",
            content=f"nvl(bit_xor(xxhash64({page_size:d}, id, object_value, update_ts)), 0) >>> 1",
        )
        run_id = deliveries.metrics["content"] if run_id is None else run_id
        numbered_df = with_row_numbers(deliveries, ["order_ts", "id"], "position")
        data_pages = summarise(
            numbered_df.selectExpr("*", f"{_VALID_PAYLOAD_AS_JSON} AS json"),
            [f"position - position % {page_size:d} AS page_offset"],
            records="count(*)",
            first_id="min_by(id, position)",
            last_id="max_by(id, position)",
            first_order_ts="min(order_ts)",
            last_order_ts="max(order_ts)",
            body="'[' || array_join(sort_array(collect_list((position, json))).json, ',') || ']'",
        )
        empty_page = spark.sql(
            f"SELECT {deliveries.count}L AS page_offset, 0L records, '[]' body"
        )
        pages = data_pages.unionByName(empty_page, allowMissingColumns=True).selectExpr(
            "*",
            f"(xxhash64({run_id:d}L) >>> 2) + page_offset AS page_id",
            f"{run_id:d}L AS run_id",
            f"{sql_literal(deliveries.metrics['newest'] or INITIAL_WATERMARK)} AS run_ts",
        )
        with StagedOutput(spark, path) as staged_output:
            pages.write.parquet(staged_output.draft)
            staged_output.withdraw(f"run-{run_id:d}-part-*")
            for file in staged_output.drafted("part-*"):
                staged_output.publish(file, f"run-{run_id:d}-{file}")

    return (
        spark.read.schema(pages.schema)
        .parquet(path)
        .where(f"run_id = {run_id:d}L")
        .selectExpr(
            "page_offset",
            "records",
            "page_offset + records AS next_offset",
            "first_id",
            "last_id",
            "first_order_ts",
            "last_order_ts",
        )
    )
