"""Fuzz tests comparing payload and page parsing with Python's strict JSON parser.

All test data is synthetic.
"""

from __future__ import annotations

import json
import re
from random import Random

from tests.support import create_df
from wagewheel.feeds.pages import with_record_count
from wagewheel.feeds.payloads import check_couriers

NUM_CASES = 20_000
PAYLOADS = [
    r"""{"_id":"a\"b","name":"it's \\ é","x":{"y":[1.50,null,true]}}""",
    r"""{'_id': 1.50, 'name': "O'Hara", 'x': ['\'', -2e3]}""",
    '{"name":-0,"_id":"1.5, x","name":10.0}',
]
PAGES = ['[{"a":"},{","b":[1,{}]},{}]', '[{"a":1.5},{"a":"\\""}]', "[]"]
STRING_OR_LONE_QUOTE = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|['"]""")


def corrupt_texts(originals: list[str]) -> list[tuple[str]]:
    """Generate distinct strings using one to three random deletions, insertions or replacements."""
    random, texts = Random(0), set()
    for _ in range(NUM_CASES):
        text = random.choice(originals)
        for _ in range(random.randint(1, 3)):
            position = random.randint(0, len(text))
            replacement = random.choice(["", "", "null", *"{}[],:\"'\\ .-0e\t"])
            text = (
                text[:position] + replacement + text[position + random.randint(0, 1) :]
            )
        texts.add(text)
    return [(text,) for text in sorted(texts)]


def strict_parse(text: str):
    """Parse JSON, keeping numbers as their original strings. Return None for invalid JSON."""
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


def to_double_quoted(text: str) -> str:
    def requote(match: re.Match) -> str:
        if len(match[0]) == 1:
            return "<unterminated>"
        replacements = {"\\'": "'", '"': '\\"'}
        content = re.sub(
            r'\\.|"', lambda token: replacements.get(token[0], token[0]), match[0][1:-1]
        )
        return f'"{content}"'

    return STRING_OR_LONE_QUOTE.sub(requote, text)


def test_payload_is_readable_iff_it_is_an_object(spark):
    checked_rows = check_couriers(
        create_df(spark, corrupt_texts(PAYLOADS), object_value="string")
    ).collect()
    for row in checked_rows:
        record = strict_parse(to_double_quoted(row.object_value))
        assert (row.reason != "unreadable") == isinstance(
            record, dict
        ), row.object_value
        if isinstance(record, dict):
            for actual, field in ((row.courier_key, "_id"), (row.courier_name, "name")):
                if isinstance(record.get(field), str | None):
                    assert actual == record.get(field), row.object_value
    assert (
        0.05
        < sum(row.reason is None for row in checked_rows) / len(checked_rows)
        < 0.95
    )


def test_page_is_valid_iff_it_is_an_array_of_objects(spark):
    for row in with_record_count(
        create_df(spark, corrupt_texts(PAGES), body="string")
    ).collect():
        page = strict_parse(row.body)
        is_valid = isinstance(page, list) and all(
            isinstance(item, dict) for item in page
        )
        assert row.records == (len(page) if is_valid else None), row.body
