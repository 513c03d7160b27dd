"""Convert Python values to Spark SQL literals."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


def sql_literal(value: str | int | float | Decimal | date | None) -> str:
    """Format a value as a SQL literal. Numbers become exact decimals; datetimes must be naive."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Prevent Spark's variable substitution from expanding "${name}" inside the literal.
        return "'" + escaped.replace("${", "$\\u007B") + "'"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"warehouse times have no zone, but got {value!r}")
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return format(Decimal(str(value)), "f")
