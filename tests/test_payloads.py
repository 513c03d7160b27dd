"""Tests for payload and page parsing. All malformed input is synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import (
    parse_timestamp,
    compact,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from wagewheel.feeds.pages import split_records, with_record_count
from wagewheel.feeds.payloads import check_couriers, check_deliveries
from wagewheel.functions.json_text import compact_object
from wagewheel.functions.literals import sql_literal
from wagewheel.reports.payloads import payload_field_profile

EDGE_CASE_STRINGS = st.sampled_from(
    [
        "'",
        '"',
        "\\",
        "None",
        ": 1.50,",
        "}]",
        "\\uD83D\\uDEB2",
        "🚲",
        "\x1f",
        "\xa0",
        "${x}",
    ]
)
TEXT = st.lists(EDGE_CASE_STRINGS | st.text(max_size=3), max_size=4).map("".join)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXT
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v) | st.dictionaries(TEXT, v), max_leaves=4
)
RECORDS = st.lists(st.dictionaries(TEXT, VALUES, max_size=4), min_size=20, max_size=20)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def collect_step_results(
    spark, transform, texts, *columns: str, given_as: str = "object_value"
) -> dict:
    """Apply `transform` and map each input string to its values in the selected columns."""
    input_df = create_df(
        spark, [(text, text) for text in texts], text="string", **{given_as: "string"}
    )
    rows = transform(input_df).select("text", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def collect_delivery_results(spark, field_name: str, values, column: str) -> dict:
    """Map each field value in an otherwise valid delivery to its rejection reason or `column`."""
    valid_fields = '"order_id":"o","delivery_id":"d","courier_id":"c","rate":5'
    value_by_payload = {
        f'{{{valid_fields},"{field_name}":{value}}}': value for value in values
    }
    results = collect_step_results(
        spark, check_deliveries, value_by_payload, "reason", column
    )
    return {
        value_by_payload[payload]: reason or value
        for payload, (reason, value) in results.items()
    }


def as_json(rows):
    return rows.selectExpr("*", f"{compact_object('object_value')} AS json")


def test_payload_must_be_a_single_complete_object(spark):
    valid_payload = '{"_id":"a","name":"b"}'
    malformed_payloads = [
        "",
        " ",
        "null",
        "5",
        '""',
        json.dumps(valid_payload),
        f"[{valid_payload}]",
        f"{valid_payload} trailing",
        f"{valid_payload}{valid_payload}",
        f"{valid_payload},{valid_payload}",
        f"{valid_payload}]}}",
        f"{valid_payload},null",
        f"{valid_payload},null]}} junk",
        f'{valid_payload},null],"other":[1',
        f'null],"items":[null,{valid_payload}',
        valid_payload[:-1],
        '{"_id":"a","name":"b",}',
        '{_id:"a",name:"b"}',
        '{"_id":"a","name":"b","x":NaN}',
        '{"_id":"a","name":"b","x":01.50}',
        '{"_id":"a","name":"bad \\q escape"}',
        '{"_id":"a","name":"\\q,"x":1}',
        '{"_id":"a","name":"raw\ttab"}',
        "{'_id': 'a', 'name': 'b', 'x': True}",
        "{'_id': 'a', 'name': {'x': None}}",
        '{"_id":"a","name":' + "[" * 50_000,
    ]
    reasons = collect_step_results(
        spark, check_couriers, [*malformed_payloads, f" \n{valid_payload}\t"], "reason"
    )
    assert reasons == dict.fromkeys(malformed_payloads, "unreadable") | {
        f" \n{valid_payload}\t": None
    }


def test_courier_fields_are_extracted_exactly(spark):
    expected = {
        """{'_id': 'a', 'name': "O'Brien"}""": ("a", "O'Brien", None),
        r"""{'_id': 'a', 'name': 'say "None" d\'ici'}""": (
            "a",
            'say "None" d\'ici',
            None,
        ),
        r'{"_id":" A ","name":"\u00e9\ud83d\udeb2"}': (" A ", "é🚲", None),
        '{"_id":"","name":""}': ("", "", None),
        '{"_id":1.50,"name":{"x":[1e2]}}': ("1.50", '{"x":[1e2]}', None),
        '{"_id":[-0],"name":1e400}': ("[-0]", "1e400", None),
        r'{"_id":"[\\u00E9]","name":["🚲"]}': (r"[\u00E9]", '["🚲"]', None),
        '{"_id":"a","name":"first","name":"last"}': ("a", "last", None),
        '{"_id":"a","name":"first","name":null}': ("a", None, "missing_name"),
        '{"_id":"a","x":{"name":"nested"}}': ("a", None, "missing_name"),
        '{"_ID":"a","name":"b"}': (None, "b", "missing_key"),
        "{}": (None, None, "missing_key"),
    }
    columns = ("courier_key", "courier_name", "reason")
    assert collect_step_results(spark, check_couriers, expected, *columns) == expected


def test_rate_must_be_an_integer_in_range(spark):
    invalid_rates = [
        "0",
        "6",
        "-1",
        "4.0",
        "4e0",
        '"4.0"',
        '" 5"',
        '"good"',
        '""',
        "null",
        "true",
        "[5]",
    ]
    expected = {"1": 1, "5": 5, '"5"': 5} | dict.fromkeys(invalid_rates, "bad_rate")
    assert collect_delivery_results(spark, "rate", expected, "rate") == expected


def test_tip_is_rounded_exactly_before_validation(spark):
    valid_tips = {
        "12.345": "12.35",
        '"12.344"': "12.34",
        "1.005": "1.01",
        "-0.004": "0",
        "1e2": "100",
        "25E-1": "2.5",
        "1.2345e0001": "12.35",
        '"1e0001"': "10",
        '"1e-999999999"': "0",
        '"0e99999999999"': "0",
        "0.00499999999999999999999": "0",
        "999999999999.99499999": "999999999999.99",
    }
    invalid_tips = [
        "-0.005",
        "999999999999.995",
        "1e12",
        "1e999",
        '"1,5"',
        '"5\\n"',
        '"NaN"',
        '""',
        "null",
    ]
    expected = {text: Decimal(tip) for text, tip in valid_tips.items()} | dict.fromkeys(
        invalid_tips, "bad_tip"
    )
    assert collect_delivery_results(spark, "tip_sum", expected, "tip_sum") == expected


def test_missing_tip_defaults_to_zero(spark):
    nested = '{"tip_sum":null}'
    assert collect_delivery_results(spark, "other", [nested], "tip_sum") == {nested: 0}


def test_malformed_timestamp_becomes_null_without_rejecting_payload(spark):
    invalid_timestamps = [
        '"0000-00-00 00:00:00"',
        '"0000-01-01 00:00:00"',
        '"2025-02-30 10:00:00"',
        '"2025-06-20"',
        '"2025-06-20T10:00:00"',
        '"2025-06-20 10:00:00+03:00"',
        '"2025-06-20 24:00:00"',
        "1750413600",
    ]
    expected = dict.fromkeys(invalid_timestamps) | {
        '"2025-06-20 10:00:00.5"': parse_timestamp("2025-06-20 10:00:00.500"),
        # This timestamp falls in a daylight saving gap in the test session's time zone.
        '"2026-03-08 02:30:00"': parse_timestamp("2026-03-08 02:30"),
    }
    assert collect_delivery_results(spark, "order_ts", expected, "order_ts") == expected


def test_page_must_be_a_json_array_of_objects(spark):
    invalid_pages = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        '["{}"]',
        "[[]]",
        "[{},2]",
    ]
    invalid_pages += ["[{}", "[{}] x", "[][]", "[{'a':1}]", "[{}],null]}<html>"]
    expected = dict.fromkeys(invalid_pages) | {
        "[]": 0,
        " [ ] ": 0,
        '[{},{"a":"},{"}]': 2,
    }
    assert (
        collect_step_results(
            spark, with_record_count, expected, "records", given_as="body"
        )
        == expected
    )


def test_split_records_minifies_json_and_preserves_numeric_literals(spark):
    numbers = (
        "[1.50,1e3,1E+3,-0,-0.0,0.0001,12345678.5,1.0,0.10,123456789012345678901234.5]"
    )
    expected = {
        f'[{{"n":{numbers},"s":"x:1.50,"}}]': f'{{"n":{numbers},"s":"x:1.50,"}}',
        '[ { "b" : 2.50 ,\n "a" : null, "b": 1 } ]': '{"b":2.50,"a":null,"b":1}',
        r'[{"s":"\u00e9\/\ud83d\udeb2\u000a\u001F"}]': r'{"s":"é/🚲\n\u001f"}',
    }
    expected |= {f'[{{"n":{n}}}]': f'{{"n":{n}}}' for n in numbers[1:-1].split(",")}
    assert (
        collect_step_results(spark, split_records, expected, "payload", given_as="body")
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(records=RECORDS)
def test_any_page_splits_into_compact_records(spark, records):
    page_df = create_df(spark, [(json.dumps(records, indent=1),)], body="string")
    assert collect_sorted_rows(split_records(page_df)) == list(
        enumerate(map(compact, records))
    )


@HYPOTHESIS_SETTINGS
@given(records=RECORDS)
def test_python_repr_and_json_normalize_to_same_json(spark, records):
    expected = {
        serialize(record): compact(record)
        for record in records
        for serialize in (repr, compact)
    }
    assert collect_step_results(spark, as_json, expected, "json") == expected


def test_non_object_text_normalizes_to_null(spark):
    payloads = [
        "None",
        "[{'a': None}]",
        '"{}"',
        "{'a': Nothing}",
        "{'a': 1} {'b': 2}",
        "{'a': 'cut",
    ]
    payloads.append('{"a":1},null]} junk')
    assert collect_step_results(spark, as_json, payloads, "json") == dict.fromkeys(
        payloads
    )


def test_large_payloads_are_parsed_without_truncation(spark):
    record = {"_id": "a", "name": 'it\'s "x"\n🚲' * 20_000, "list": [1e-7, "y"] * 5_000}
    assert collect_step_results(
        spark, check_couriers, [repr(record)], "courier_name"
    ) == {repr(record): record["name"]}
    record["flag"] = None
    assert collect_step_results(spark, as_json, [repr(record)], "json") == {
        repr(record): compact(record)
    }


def test_field_profile_infers_types_and_uses_last_duplicate_key(spark, tmp_path):
    payloads = [
        '{"a":"5","b":5,"c":"true","d":true,"e":"{}","f":{"x":1},"g":[],"h":null,"i":""}',
        """{'a': 1, "it's": 'null', 'a': 'last', '': -1.5}""",
        "{'a': None}",
    ]
    staged_rows = [
        (n, payload, f"2026-01-0{n + 1}") for n, payload in enumerate(payloads)
    ]
    profile_df = payload_field_profile(
        spark, write_tables(tmp_path, api_couriers=staged_rows)
    )
    assert collect_sorted_rows(profile_df, "field_name", "value_type", "payloads") == [
        ("", "number", 1),
        ("a", "string", 2),
        ("b", "number", 1),
        ("c", "string", 1),
        ("d", "boolean", 1),
        ("e", "string", 1),
        ("f", "object", 1),
        ("g", "array", 1),
        ("h", "null", 1),
        ("i", "string", 1),
        ("it's", "string", 1),
    ]


def test_sql_literals_round_trip(spark):
    strings = ["it's", "\\' OR true --", "${spark.master}", "\\${x}"]
    values = [*strings, Decimal("0.05"), parse_timestamp("2025-06-20")]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values
