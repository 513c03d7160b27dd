"""Parse and validate staged payloads.

A payload is readable if it is a single JSON object. Single-quoted strings from legacy loads
are accepted, but a bare None, True or False makes it unreadable. Only top-level fields are
read, by exact name, and duplicate keys use the last value. No value is trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wagewheel.functions import json_text
from wagewheel.functions.literals import sql_literal
from wagewheel.functions.values import parse_money, parse_rating, parse_time
from wagewheel.operators.columns import with_column_evaluated_once

REQUIRED_COURIER_FIELDS = ("_id", "name")
REQUIRED_DELIVERY_FIELDS = ("order_id", "delivery_id", "courier_id", "rate", "tip_sum")
OPTIONAL_DELIVERY_FIELDS = ("order_ts", "delivery_ts", "sum")
# Defaults for missing fields. An explicit null stays null.
FIELD_DEFAULTS = {"tip_sum": "0"}

_NON_DECIMAL_FIELDS = ("rate", "order_ts", "delivery_ts")
_MONEY_FIELDS = ("tip_sum", "sum")

IS_READABLE = "fields IS NOT NULL"
IS_VALID = "reason IS NULL"


def with_parsed_fields(
    staged: DataFrame,
    field_names: Sequence[str],
    defaults: Mapping[str, str] = FIELD_DEFAULTS,
) -> DataFrame:
    """Add the struct `fields`, which is null for an unreadable payload.

    Each field is a string: the content of a JSON string, or the raw text of any other value.
    A single parse handles nearly all payloads; only those with ambiguous results are reparsed.
    """
    data_type = f"struct<{', '.join(f'{name}: string' for name in field_names)}>"

    def build_exact_field(name: str) -> str:
        value_expr = json_text.restore_numbers(f"exact.{name}")
        if name not in _NON_DECIMAL_FIELDS + _MONEY_FIELDS:
            value_expr = json_text.raw_field_text("object_value", name, f"exact.{name}")
        if name not in defaults:
            return value_expr
        is_present = json_text.has_field("object_value", name)
        return f"IF({is_present}, {value_expr}, {sql_literal(defaults[name])})"

    exact_expr = json_text.let(
        "exact",
        json_text.parse_trusted_json(
            json_text.protect_numbers("object_value"), data_type
        ),
        f"named_struct({', '.join(f'{sql_literal(name)}, {build_exact_field(name)}' for name in field_names)})",
    )
    reparse_conditions = [
        _may_be_reformatted(name, f"plain.{name}") for name in field_names
    ]
    reparse_conditions += [
        f"plain.{name} IS NULL" for name in field_names if name in defaults
    ]
    fields_expr = json_text.let(
        "plain",
        json_text.parse_untrusted_json("object_value", data_type, field_names[:1]),
        f"IF(plain IS NOT NULL AND ({' OR '.join(reparse_conditions)}), {exact_expr}, plain)",
    )
    return with_column_evaluated_once(staged, "fields", fields_expr)


def check_couriers(staged: DataFrame) -> DataFrame:
    """Add `courier_key`, `courier_name` and a rejection `reason` (null for valid payloads)."""
    return (
        with_parsed_fields(staged, REQUIRED_COURIER_FIELDS)
        .selectExpr(
            "*",
            "fields._id AS courier_key",
            "fields.name AS courier_name",
            """CASE WHEN fields IS NULL THEN 'unreadable'
                    WHEN fields._id IS NULL THEN 'missing_key'
                    WHEN fields.name IS NULL THEN 'missing_name' END AS reason""",
        )
        .drop("fields")
    )


def check_deliveries(staged: DataFrame) -> DataFrame:
    """Add typed delivery fields and a rejection `reason` (null for valid payloads).

    A valid delivery has all three keys, a rating from 1 to 5 and a non-negative tip; a missing
    tip defaults to 0. Both timestamps and `feed_sum` are null if missing or malformed.
    """
    parsed_df = with_parsed_fields(
        staged, REQUIRED_DELIVERY_FIELDS + OPTIONAL_DELIVERY_FIELDS
    )
    rating_expr = parse_rating("fields.rate")
    return (
        with_column_evaluated_once(parsed_df, "tip_sum", parse_money("fields.tip_sum"))
        .selectExpr(
            "*",
            "fields.order_id AS order_key",
            "fields.delivery_id",
            "fields.courier_id AS courier_key",
            f"{rating_expr} AS rate",
            f"{parse_time('fields.order_ts')} AS order_ts",
            f"{parse_time('fields.delivery_ts')} AS delivery_ts",
            f"{parse_money('fields.sum')} AS feed_sum",
            f"""CASE WHEN fields IS NULL THEN 'unreadable'
                     WHEN fields.order_id IS NULL OR fields.delivery_id IS NULL
                         OR fields.courier_id IS NULL THEN 'missing_key'
                     WHEN {rating_expr} IS NULL THEN 'bad_rate'
                     WHEN tip_sum IS NULL OR tip_sum < 0 THEN 'bad_tip' END AS reason""",
        )
        .drop("fields")
    )


def _may_be_reformatted(name: str, value_expr: str) -> str:
    """Build a SQL predicate for whether parser reformatting may have affected a field's value."""
    if name in _NON_DECIMAL_FIELDS:
        # Fractional numbers are invalid for these fields, regardless of formatting.
        return "false"
    if name in _MONEY_FIELDS:
        # Precision loss can only affect the cents if there are more than two decimal places.
        return f"instr({value_expr}, '.') BETWEEN 1 AND length({value_expr}) - 3"
    # The parser only reformats objects, arrays, doubles and negative zero (dropping the sign).
    has_marker = " OR ".join(
        f"contains({value_expr}, '{marker}')" for marker in ("{", "[", ".", "Infinity")
    )
    return f"{has_marker} OR {value_expr} = '0'"
