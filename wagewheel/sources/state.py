"""Read and write offsets and watermarks in the workflow state table."""

from __future__ import annotations

import json
import re
from datetime import datetime

from wagewheel.functions.literals import sql_literal
from wagewheel.functions.values import TIME_PATTERN
from wagewheel.schema import WORKFLOW_STATE
from wagewheel.sources.folder import TableReader
from wagewheel.sources.warehouse import Transaction

# Starting point for a load that has no stored watermark yet.
INITIAL_WATERMARK = datetime(2025, 1, 1)


def read_settings(reader: TableReader, workflow: str) -> dict:
    """Return the workflow's settings, or an empty dict if missing or not a JSON object."""
    state = (
        reader.read(WORKFLOW_STATE)
        .where(f"workflow_key = {sql_literal(workflow)}")
        .first()
    )
    try:
        settings = json.loads(state.workflow_settings) if state else None
    except (TypeError, ValueError):
        return {}
    return settings if isinstance(settings, dict) else {}


def find_watermark(reader: TableReader, workflow: str) -> datetime | None:
    """Return the workflow's stored watermark, or None if it is missing or malformed."""
    text = read_settings(reader, workflow).get("last_update_ts")
    try:
        return (
            datetime.fromisoformat(text) if re.fullmatch(TIME_PATTERN, text) else None
        )
    except (TypeError, ValueError):
        return None


def read_watermark(reader: TableReader, workflow: str) -> datetime:
    """Return the timestamp up to which the workflow has read staging, or `INITIAL_WATERMARK`."""
    return find_watermark(reader, workflow) or INITIAL_WATERMARK


def behind_watermark_condition(reader: TableReader, workflow: str) -> str:
    """Return a SQL predicate matching staging rows at or before the workflow's watermark."""
    return f"(update_ts <= {sql_literal(read_watermark(reader, workflow))})"


def format_watermark(watermark: datetime) -> str:
    """Format a watermark with microseconds; lower precision would reprocess or skip rows."""
    return watermark.isoformat(sep=" ", timespec="microseconds")


def set_watermark(transaction: Transaction, workflow: str, watermark: datetime) -> None:
    transaction.set_state(workflow, last_update_ts=format_watermark(watermark))


def set_offset(transaction: Transaction, workflow: str, offset: int) -> None:
    if read_settings(transaction, workflow).get("last_offset") != offset:
        transaction.set_state(workflow, last_offset=offset)
