"""Command-line interface for scheduled and manual runs. See `python -m wagewheel --help`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame

from wagewheel import catalog
from wagewheel.plans.housekeeping import compact_table, find_obsolete_files
from wagewheel.plans.settlement import initialise
from wagewheel.rules import Rules
from wagewheel.session import build_session
from wagewheel.sources.warehouse import Warehouse
from wagewheel.streaming.runner import EVERY_QUARTER_HOUR, Schedule

_OUTPUT_HELP = "new folder to write the rows to, as Parquet"
_RULE_OPTIONS = ("cutoff", "closed_status", "fee_share", "payout_share")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wagewheel").setLevel(logging.INFO)
    if args.command == "init":
        initialise(Warehouse(build_session(), args.source, args.warehouse))
    elif args.command == "table":
        snapshot = Warehouse.open(build_session(), args.warehouse).snapshot(
            args.version
        )
        _write_or_show(snapshot.read(catalog.TABLES[args.table]), args.output)
    elif args.command == "repack":
        warehouse = Warehouse.open(build_session(), args.warehouse)
        for name in args.tables:
            compact_table(warehouse, catalog.TABLES[name])
    elif args.command == "retired-files":
        warehouse = Warehouse.open(build_session(), args.warehouse)
        for file in find_obsolete_files(
            warehouse, args.keep_versions, args.since_version
        ):
            print(file)
    else:
        _run_query(parser, args)


def _run_query(parser: ArgumentParser, args: Namespace) -> None:
    query = args.queries[args.name]
    kwargs = _build_query_kwargs(args)
    unsupported = sorted(kwargs.keys() - inspect.signature(query).parameters.keys())
    if unsupported:
        parser.error(f"{args.name} takes no {', '.join(unsupported)}")
    result_df = query(build_session(f"wagewheel {args.name}"), **kwargs)
    if args.output or args.command == "report":
        _write_or_show(result_df, args.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write Parquet to the new directory `output` if given; otherwise show the first rows."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _build_query_kwargs(args: Namespace) -> dict[str, Any]:
    """Build the query's keyword arguments from the supplied CLI options."""
    options = {name: value for name, value in vars(args).items() if value is not None}
    passthrough_names = (
        "source",
        "warehouse",
        "location",
        "destination",
        "strict",
        "periods",
    )
    kwargs = {name: options[name] for name in passthrough_names if name in options}
    if rule_overrides := {
        name: options[name] for name in _RULE_OPTIONS if name in options
    }:
        kwargs["rules"] = Rules(**rule_overrides)
    if args.command == "stream":
        interval = None if args.until_drained else args.every
        kwargs["schedule"] = Schedule(interval, args.max_files_per_batch)
    return kwargs


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wagewheel", description="Courier pay settlement on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    init_parser = subparsers.add_parser(
        "init", help="create a warehouse empty, or empty an existing one"
    )
    _add_folder_arguments(init_parser)

    job_parser = _add_query_command(subparsers, "run", "run a batch job", catalog.JOBS)
    _add_folder_arguments(job_parser)
    job_parser.add_argument(
        "--periods",
        nargs="+",
        type=_parse_period,
        metavar="YYYY-MM",
        help="to backfill",
    )

    stream_parser = _add_query_command(
        subparsers, "stream", "run a streaming job", catalog.STREAMS
    )
    _add_folder_arguments(stream_parser)
    stream_parser.add_argument(
        "--every", default=EVERY_QUARTER_HOUR.interval, help="time between batches"
    )
    stream_parser.add_argument(
        "--until-drained", action="store_true", help="stop when no file is left"
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    for subparser in (job_parser, stream_parser):
        subparser.add_argument(
            "--strict", action="store_const", const=True, help="fail on a bad row"
        )

    report_parser = _add_query_command(
        subparsers, "report", "run a read-only query", catalog.REPORTS
    )
    report_parser.add_argument("location", help="a warehouse, or a folder of tables")

    export_parser = _add_query_command(
        subparsers, "export", "write files for another system", catalog.EXPORTS
    )
    export_parser.add_argument("location", help="a warehouse, or a folder of tables")
    export_parser.add_argument("destination", help="folder to write the files to")

    table_parser = subparsers.add_parser(
        "table", help="read one of a warehouse's tables"
    )
    table_parser.add_argument("warehouse")
    table_parser.add_argument("table", choices=catalog.TABLES)
    table_parser.add_argument("--version", type=int, help="read an earlier version")
    table_parser.add_argument("--output", help=_OUTPUT_HELP)

    repack_parser = subparsers.add_parser(
        "repack", help="merge the small files of tables"
    )
    repack_parser.add_argument("warehouse")
    repack_parser.add_argument(
        "tables", nargs="+", choices=catalog.TABLES, metavar="table"
    )

    retired_parser = subparsers.add_parser(
        "retired-files", help="list files that only old versions use"
    )
    retired_parser.add_argument("warehouse")
    retired_parser.add_argument("--keep-versions", type=int, required=True)
    retired_parser.add_argument(
        "--since-version", type=int, default=1, help="skip versions before this"
    )
    return parser


def _add_query_command(
    subparsers, name: str, summary: str, queries: Mapping[str, catalog.Query]
) -> ArgumentParser:
    help_entries = [
        f"  {key}\n    {query.__doc__.splitlines()[0]}"
        for key, query in queries.items()
    ]
    subparser = subparsers.add_parser(
        name,
        help=summary,
        epilog="\n".join(["names:", *help_entries]),
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(queries=queries)
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="earliest order time"
    )
    subparser.add_argument(
        "--closed-status", help="status of an order that is ready to be paid"
    )
    subparser.add_argument(
        "--fee-share", type=Decimal, help="company's share of order totals"
    )
    subparser.add_argument(
        "--payout-share", type=Decimal, help="courier's share of pay and tips"
    )
    subparser.add_argument("--output", help=_OUTPUT_HELP)
    return subparser


def _add_folder_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")


def _parse_period(text: str) -> tuple[int, int]:
    period_start = datetime.strptime(text, "%Y-%m")
    return period_start.year, period_start.month
