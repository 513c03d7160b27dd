"""SQL expression builders for parsing and rewriting JSON text losslessly.

Parsing uses `from_json`. Staging compares payloads as text, so this module works around three
of its behaviours: it ignores content after the first value, it serializes decimals as
doubles (12.50 becomes 12.5), and it escapes characters outside the Basic Multilingual Plane,
such as emoji. Cheap checks guard the workarounds to avoid overhead on typical input.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from wagewheel.functions.literals import sql_literal

_DOUBLE_QUOTED_REST = r'(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED_REST = r"(?:[^'\\]++|\\.)*+'"
_STRING = f"\"{_DOUBLE_QUOTED_REST}|'{_SINGLE_QUOTED_REST}"
_VALUE_END = r"(?=\s*+[,\]}])"
_NUMBER = rf"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?{_VALUE_END}"
# Integers and short decimals without a trailing zero round-trip unchanged.
_STABLE_NUMBER = rf"(?:0|-?[1-9]\d*+|-?\d{{1,7}}\.(?:\d|\d\d?[1-9])){_VALUE_END}"
_UNSTABLE_NUMBER = rf"[:,\[]\s*+(?={_NUMBER})(?!{_STABLE_NUMBER})"
# Starts with a Unicode noncharacter, which is reserved for internal use.
_NUMBER_TAG = f"{chr(0xFDD0)}number:"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in the `body` expression."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_trusted_json(text: str, data_type: str, *, single_quotes: bool = True) -> str:
    """Parse text that is already known to be well-formed."""
    allow_quotes = str(single_quotes).lower()
    options = (
        f"map('allowSingleQuotes', '{allow_quotes}', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({text}, {sql_literal(data_type)}, {options})"


def parse_untrusted_json(
    text: str,
    data_type: str,
    string_path: Sequence[str | int] = (),
    *,
    single_quotes: bool = True,
) -> str:
    """Parse untrusted text, returning null unless it is exactly one value of the given type.

    The text is wrapped in an array between two sentinels holding its digest, which it cannot
    contain itself. The sentinels end up first and third only if the text is one complete value.
    They also have type `data_type`; `string_path` is the path of field names and array indices
    to a string in that type.
    """
    sentinel: object = "DIGEST"
    for key in reversed(string_path):
        sentinel = {key: sentinel} if isinstance(key, str) else [sentinel]
    prefix, suffix = map(sql_literal, json.dumps(sentinel).split("DIGEST"))
    sentinel_args = f"{prefix}, digest, {suffix}"
    envelope = parse_trusted_json(
        f"""concat('{{"items":[', {sentinel_args}, ',', {text}, ',', {sentinel_args}, ']}}')""",
        f"items array<{data_type}>, _corrupt_record string",
        single_quotes=single_quotes,
    )

    def is_sentinel(index: int) -> str:
        value = "e.items"
        for key in (index, *string_path):
            value = (
                f"{value}.`{key}`" if isinstance(key, str) else f"get({value}, {key})"
            )
        return f"{value} = digest"

    is_valid = f"e._corrupt_record IS NULL AND {is_sentinel(0)} AND {is_sentinel(2)}"
    value = let("e", envelope, f"IF({is_valid}, get(e.items, 1), NULL)")
    return let("digest", f"sha1({text})", value)


def raw_field_text(text: str, name: str, parsed: str) -> str:
    """Recover the raw text of a well-formed object's field, `parsed` after `protect_numbers`.

    Returns the content of a string, or the compact JSON text of any other value.
    """
    tagged = f"{parse_trusted_json(tag_strings(text), f'`s{name}` string')}.`s{name}`"
    is_nested = f"left({tagged}, 1) IN ('[', '{{')"
    is_escaped = rf"contains({parsed}, '\\u') AND {is_nested}"
    return (
        f"IF({is_escaped}, {_normalize_spark_json(parsed)}, {restore_numbers(parsed)})"
    )


def has_field(text: str, name: str) -> str:
    """Check whether a well-formed object has the top-level field, even if its value is null."""
    return f"map_contains_key({parse_trusted_json(text, 'map<string,string>')}, {sql_literal(name)})"


def compact_elements(text: str) -> str:
    """Return each element of a well-formed array as compact JSON, preserving number formatting."""
    normalized = f"transform({parse_trusted_json(protect_numbers(text), 'array<string>')}, p -> {_normalize_spark_json('p')})"
    is_lossless = rf"concat('[', array_join(printed, ','), ']') = {text} AND NOT contains({text}, '\\u')"
    return let(
        "printed",
        parse_trusted_json(text, "array<string>"),
        f"IF({is_lossless}, printed, {normalized})",
    )


def compact_object(text: str) -> str:
    """Convert a JSON object or Python dict literal to compact JSON, and anything else to null.

    Preserves field order, number formatting and string content.
    """
    parsed = let(
        "j",
        _python_literals_to_json(text),
        parse_untrusted_json(protect_numbers("j"), "string"),
    )
    starts_with_brace = f"startswith(btrim({text}, ' \\t\\r\\n'), '{{')"
    return (
        f"IF({starts_with_brace}, {let('p', parsed, _normalize_spark_json('p'))}, NULL)"
    )


def protect_numbers(text: str) -> str:
    """Convert numbers to tagged strings if the parser would reformat any of them."""
    next_number_pattern = rf"""\G((?:[^"'\d-]++|{_STRING})*+)({_NUMBER})"""
    tagged = _replace(text, next_number_pattern, f'$1"{_NUMBER_TAG}$2"')
    return f"IF({text} RLIKE {sql_literal(_UNSTABLE_NUMBER)}, {tagged}, {text})"


def restore_numbers(text: str) -> str:
    """Undo `protect_numbers` in a parsed field or in JSON text."""
    untagged = _replace(text, f'"?{_NUMBER_TAG}([^"]*+)"?', "$1")
    return f"IF(contains({text}, {sql_literal(_NUMBER_TAG)}), {untagged}, {text})"


def tag_strings(text: str) -> str:
    """Prefix every key and string value with "s" to distinguish "5" from 5 after parsing."""
    return _replace(
        text, f"(\")({_DOUBLE_QUOTED_REST})|(')({_SINGLE_QUOTED_REST})", "$1$3s$2$4"
    )


def untag(tagged: str) -> str:
    return f"substring({tagged}, 2)"


def value_type(tagged: str) -> str:
    """Return the JSON type of a field that was parsed as text after `tag_strings`."""
    return f"""CASE coalesce(left({tagged}, 1), 'n')
        WHEN 's' THEN 'string' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        ELSE 'number' END"""


def _normalize_spark_json(serialized: str) -> str:
    """Restore numbers and remove unnecessary escapes in JSON serialized by Spark."""
    replacement_expr = r"""CASE
        WHEN NOT startswith(token, '\\u') THEN token
        WHEN length(token) = 12 THEN decode(unhex(replace(token, '\\u')), 'UTF-16BE')
        ELSE lower(token) END"""
    text = restore_numbers(serialized)
    unescaped = _rewrite_tokens(
        text, r"\\uD[89AB]..\\uD[C-F]..|\\u....|\\.|[^\\]++", replacement_expr
    )
    return rf"IF(contains({serialized}, '\\u'), {unescaped}, {text})"


def _python_literals_to_json(text: str) -> str:
    r"""Convert unquoted None, True and False, and \xNN and \UNNNNNNNN escapes, to JSON syntax."""
    keywords_converted = _rewrite_tokens(
        text,
        rf"{_STRING}|\w++",
        "CASE token WHEN 'None' THEN 'null' WHEN 'True' THEN 'true' WHEN 'False' THEN 'false' "
        "ELSE token END",
    )
    escapes_converted = _rewrite_tokens(
        keywords_converted,
        r"\\x\p{XDigit}{2}|\\U00(?:0\p{XDigit}|10)\p{XDigit}{4}|\\.|[^\\]++",
        r"""CASE
        WHEN length(token) < 4 THEN token
        WHEN startswith(token, '\\x') THEN concat('\\u00', right(token, 2))
        WHEN startswith(token, '\\U0000') THEN concat('\\u', right(token, 4))
        WHEN startswith(token, '\\U') THEN decode(unhex(right(token, 8)), 'UTF-32')
        ELSE token END""",
    )
    markers = ("None", "True", "False", r"\x", r"\U")
    has_marker = " OR ".join(
        f"contains({text}, {sql_literal(marker)})" for marker in markers
    )
    return f"IF({has_marker}, {escapes_converted}, {text})"


def _replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {sql_literal(pattern)}, {sql_literal(replacement)})"


def _rewrite_tokens(text: str, token_pattern: str, replacement_expr: str) -> str:
    """Tokenize the text and replace each token with `replacement_expr`, which may use `token`."""
    tokens = f"regexp_extract_all({text}, {sql_literal(f'(?s){token_pattern}|.')}, 0)"
    return f"array_join(transform({tokens}, token -> {replacement_expr}), '')"
