"""Parse feed fields into typed values. Malformed text returns null instead of raising."""

from __future__ import annotations

from wagewheel.functions.literals import sql_literal
from wagewheel.schema import MONEY, TIMESTAMP

TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?"
_AMOUNT_PATTERN = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"


def _if_matches(text: str, pattern: str, value: str) -> str:
    """Return `value` only on a full match, since Spark's casts accept padding and other formats."""
    anchored_pattern = sql_literal(rf"^{pattern}\z")
    return f"IF({text} RLIKE {anchored_pattern}, {value}, NULL)"


def parse_rating(text: str) -> str:
    """Parse an integer rating from 1 to 5."""
    return f"IF({text} IN ('1', '2', '3', '4', '5'), try_cast({text} AS int), NULL)"


def parse_money(text: str) -> str:
    """Parse a signed amount, rounding half away from zero to cents."""
    as_decimal = f"try_cast({text} AS {MONEY})"
    magnitude = f"abs(try_cast({text} AS double))"
    # Check the magnitude first: the decimal cast would expand an extreme exponent in full.
    amount = f"""CASE WHEN NOT (contains({text}, 'e') OR contains({text}, 'E')) THEN {as_decimal}
                      WHEN {magnitude} < 0.001 THEN CAST(0 AS {MONEY})
                      WHEN {magnitude} < 1e13 THEN {as_decimal} END"""
    return _if_matches(text, _AMOUNT_PATTERN, amount)


def parse_time(text: str) -> str:
    """Parse a YYYY-MM-DD HH:MM:SS timestamp with optional fractional seconds."""
    return _if_matches(text, TIME_PATTERN, f"try_cast({text} AS {TIMESTAMP})")


def month_index(year: str, month: str) -> str:
    """Return a sequential month index counted from year 0, or null if `month` is not 1 to 12."""
    return f"IF({month} BETWEEN 1 AND 12, {year} * 12L + {month} - 1, NULL)"
