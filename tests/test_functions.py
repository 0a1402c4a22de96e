"""Tests for JSON, text and datetime column expressions. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import parse_ts, create_df, settings
from tillworks.feed.records import parse_record
from tillworks.functions import dates, json_text, text


def evaluate(spark, column_fn, values, data_type="STRING"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


def test_invalid_field_parses_as_null_without_affecting_other_fields(spark):
    all_nulls = (None,) * 4
    expected = {
        '{"city":"x","country":"y","locations":1,"count":2,"z":3}': ("x", "y", 1, 2),
        '{"count":"1","city":"x"}': ("x", None, None, None),
        '{"count":1.5,"locations":3000000000,"city":"x"}': ("x", None, None, None),
        '{"count":{"count":1},"locations":[1],"city":"x"}': ("x", None, None, None),
        '{"city":7,"COUNTRY":"y","count":-2147483648}': ("7", None, None, -(2**31)),
        '{"city":"x"}{"city":"y"}': all_nulls,
        '{"city":"x"},{"city":"y"}': all_nulls,
        '{"city":"x","count":': all_nulls,
        '{"city":"x","count":NaN}': all_nulls,
        '{"city":"x","count":01}': all_nulls,
        '{"city":"x",}': all_nulls,
        '{"city":"x"}],"z":[1': all_nulls,
        '{"city":"x"},"y"]': all_nulls,
        '{"city":"x\\q,"country":"y"}': all_nulls,
        '{"city":[1 2],"country":"y"}': all_nulls,
        '{"city":"x",1.5:2}': all_nulls,
        '{"city":1.,"country":"y"}': all_nulls,
        '"{\\"city\\":1}"': all_nulls,
        '{"city":1e400,"country":[0.10,"0.1"],"count":-0}': (
            "1e400",
            '[0.10,"0.1"]',
            None,
            0,
        ),
        '[{"city":"x"}]': all_nulls,
        "null": all_nulls,
        " \t\r\n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parse_record, expected) == expected


def test_array_elements_preserves_json_types(spark):
    elements = [
        None,
        7,
        "7",
        "null",
        "[x]",
        " ",
        'a"b\\',
        True,
        1.5,
        [],
        {"a": {"b": [None, ""]}},
    ]
    body = json.dumps({"meta": {"results": [0]}, "results": elements})
    invalid_bodies = [
        '{"results": "[1]"}',
        '{"results": {}}',
        '{"Results": [1]}',
        body[:-1],
        None,
    ]
    invalid_bodies += [f'{body}],"z":[1', f"{body} x"]

    bodies = [body, *invalid_bodies]
    actual = evaluate(
        spark, lambda col: json_text.array_elements(col, "results"), bodies
    )
    assert [json.loads(element) for element in actual.pop(body)] == elements
    assert actual == dict.fromkeys(invalid_bodies)


def test_array_elements_preserves_numeric_precision(spark):
    numbers = ["12345678901234567.89", "1e400", "-1E-400", "0.10", "9" * 2000]
    elements = [*numbers, f'{{"a\\" 1.50":[{",".join(numbers)}]}}', '"x\\" 1.50"']
    body = f'{{"note": "{"1.5 " * 50_000}", "results": [{", ".join(elements)}]}}'
    assert evaluate(
        spark, lambda col: json_text.array_elements(col, "results"), [body]
    ) == {body: elements}


def test_field_types_uses_last_value_for_duplicate_keys(spark):
    document = '{"a":1,"b":"1","c":1.0,"d":1e2,"e":2147483648,"f":null,"a":[],"":"{","g":false}'
    actual = evaluate(spark, json_text.field_types, [document, "[]"])
    assert actual["[]"] is None
    assert sorted(actual[document]) == [
        *[("", "string"), ("a", "array"), ("b", "string")],
        *[(name, "number") for name in "cde"],
        *[("f", "null"), ("g", "boolean")],
    ]


def test_whole_number_accepts_only_ascii_digits_within_int_range(spark):
    expected = {" 012 ": 12, "0" * 30 + "7": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "+1", "-1", "1.0", "1\n", "\t1", "\u0663", "", None]
    )
    assert evaluate(spark, text.whole_number, expected) == expected


def test_normalization_affects_only_spaces_and_ascii_letters(spark):
    expected = {" A \xc9 ": "a \xc9", "\tA\xa0": "\ta\xa0", "  ": None}
    assert (
        evaluate(spark, lambda col: text.ascii_lower(text.trim_to_null(col)), expected)
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_datetime_arithmetic_ignores_session_time_zone(spark, zone):
    timestamp = parse_ts("2024-03-10 02:30:00.000001")

    def derive_time_fields(col):
        round_trip = dates.to_utc_ntz(F.timestamp_seconds(dates.epoch_seconds(col)))
        return F.struct(round_trip, dates.week_start(col), dates.month_start(col))

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(spark, derive_time_fields, [timestamp], "TIMESTAMP_NTZ")
    assert actual == {timestamp: (timestamp, date(2024, 3, 4), date(2024, 3, 1))}
