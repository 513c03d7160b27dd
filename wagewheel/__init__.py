"""Courier pay settlement on Spark: raw feed pages to staging, core and a monthly ledger."""

from wagewheel.errors import CommitConflictError, InvalidRowsError
from wagewheel.plans.settlement import initialise, settlement_run
from wagewheel.reports.settlements import courier_ledger
from wagewheel.rules import STANDARD_RULES, STANDARD_TARIFF, Rules, Tariff, Tier
from wagewheel.session import build_session
from wagewheel.sources.warehouse import Warehouse
from wagewheel.streaming.runner import Schedule
from wagewheel.streaming.settlement import start_settlement_stream

__all__ = [
    "STANDARD_RULES",
    "STANDARD_TARIFF",
    "CommitConflictError",
    "InvalidRowsError",
    "Rules",
    "Schedule",
    "Tariff",
    "Tier",
    "Warehouse",
    "build_session",
    "courier_ledger",
    "initialise",
    "settlement_run",
    "start_settlement_stream",
]
