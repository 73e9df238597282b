"""Tests for column expressions, using the standard library as a reference."""

from __future__ import annotations

import json
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from funnel_analytics.functions import documents, paths, text, times
from funnel_analytics.functions.signatures import hmac_sha256
from funnel_analytics.functions.zones import is_zone_name
from tests.builders import digest, make_df
from tests.comparison import rows_of


def evaluate(spark, expression, inputs) -> dict:
    """Evaluate the expression with the inputs as column `x` and map each input to its result."""
    return dict(
        rows_of(
            make_df(spark, "x", [(value,) for value in inputs]).select("x", expression)
        )
    )


def test_json_type_requires_a_single_strictly_valid_value(spark):
    valid = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        '"{}"': "string",
        "-1.5e3": "number",
        "false": "boolean",
        "null": "null",
    }
    # Deliberately malformed inputs that Spark's built-in JSON functions do not reject.
    invalid = [
        "",
        "{} x",
        "{}]",
        "{},0]",
        "1,2",
        '1,"x":2',
        '1],"x":[2',
        '"x',
        "{'a':1}",
        '{"a":NaN}',
        "[1,]",
        '"\t"',
        "01",
        None,
    ]
    bodies = make_df(spark, "body", [(body,) for body in [*valid, *invalid]])
    assert dict(rows_of(documents.with_json_type(bodies))) == valid | dict.fromkeys(
        invalid
    )


def test_json_validation_matches_stdlib_on_fuzzed_input(spark):
    random = Random(1)

    def make_corrupted_json() -> str:
        chars = list('{"a":[1,2.5e3,{"b":"x\\n\\u00e9"}],"c":null,"d":true}')
        for _ in range(random.choice([1, 1, 2, 3])):
            start = random.randrange(len(chars) + 1)
            chars[start : start + random.randrange(2)] = random.choice(
                "{}[],:\"\\ \n0-.e'x"
            )
        return "".join(chars)

    def is_json(body: str) -> bool:
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    bodies = make_df(spark, "body", [(make_corrupted_json(),) for _ in range(5000)])
    for body, json_type in rows_of(documents.with_json_type(bodies)):
        assert (json_type is not None) == is_json(body), body


def test_parse_object_members_distinguishes_strings_from_other_types(spark):
    body = json.dumps([{"n": 1, "s": "1", "o": {}, "q": "{}", "é": "ü🌱", "z": None}])
    ((members,),) = evaluate(
        spark, documents.parse_object_members(F.col("x")), [body]
    ).values()
    assert [tuple(member.values()) for member in members] == [
        ("n", "number", "1"),
        ("s", "string", "1"),
        ("o", "object", "{}"),
        ("q", "string", "{}"),
        ("é", "string", "ü🌱"),
        ("z", "null", None),
    ]


def test_parse_object_members_round_trips_quotes_escapes_and_nesting(spark):
    random = Random(1)

    def random_str() -> str:
        return "".join(random.choices('"\\$1:,{[ \né🌱', k=random.randrange(5)))

    def random_value(depth: int) -> object:
        if depth == 0 or random.random() < 0.5:
            return random.choice([random_str(), random_str(), None, True, -7, 0.25])
        items = [random_value(depth - 1) for _ in range(random.randrange(3))]
        return random.choice([items, {random_str(): item for item in items}])

    def decode_member(member: dict) -> object:
        text = member["text"]
        return text if member["type"] in ("string", "null") else json.loads(text)

    records = [{random_str(): random_value(3) for _ in range(4)} for _ in range(300)]
    records.append({"long": 'a"' * 200_000})
    bodies = [
        json.dumps(records, ensure_ascii=escaped, indent=1) for escaped in (True, False)
    ]
    for parsed in evaluate(
        spark, documents.parse_object_members(F.col("x")), bodies
    ).values():
        assert [
            {m["key"]: decode_member(m) for m in members} for members in parsed
        ] == records


@pytest.mark.parametrize("length", [1, 64, 65, 200])
def test_hmac_matches_stdlib(spark, length):
    key = bytes(range(length))
    messages = ["", "plain", "naïve 🌱", "x" * 100_000]
    digests = evaluate(spark, hmac_sha256(spark, key, F.col("x")), messages)
    assert digests == {message: digest(key, message) for message in messages}


def test_iso_timestamps_are_parsed_strictly_as_utc(spark):
    expected = {
        "2026-08-03T09:10:00": datetime(2026, 8, 3, 9, 10),
        "2026-08-03T09:10:00.1234567Z": datetime(2026, 8, 3, 9, 10, 0, 123456),
        "2026-08-03T23:30:00-05:00": datetime(2026, 8, 4, 4, 30),
        "2026-08-03 09:10:00": None,
        "2026-08-03T09:10:00\n": None,
        "2026-02-30T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2026-08-03": None,
    }
    assert evaluate(spark, times.parse_iso_timestamp(F.col("x")), expected) == expected


def test_date_parts_use_utc_before_and_after_the_epoch(spark):
    timestamps = [
        datetime(2026, 8, 9, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    day = times.utc_date("x")
    parts = make_df(spark, "x", zip(timestamps)).select(
        day, times.utc_hour("x"), times.iso_weekday(day)
    )
    assert set(rows_of(parts)) == {
        (ts.date(), ts.hour, ts.isoweekday()) for ts in timestamps
    }


def test_url_id_ignores_query_fragment_and_trailing_slashes(spark):
    expected = {
        "https://h.example/a/b": "b",
        "https://h.example/a/b//?next=/c/d#e/f": "b",
        "https://h.example/a/with space": "with space",
        "https://h.example": "",
        "bare": "bare",
        "": None,
    }
    assert evaluate(spark, text.extract_url_id(F.col("x")), expected) == expected


def test_extracts_partition_values_from_paths(spark):
    media_ids = {
        "r/media_id=007/a": "007",
        "r/media_id=/media_id=b/a": None,
        "r/media_id=c": None,
    }
    dates = {
        "r/dt=2026-01-02/a": date(2026, 1, 2),
        "r/dt=2026-02-30/a": None,
        "xdt=2026-01-02/": None,
    }
    assert evaluate(spark, paths.extract_media_id("x"), media_ids) == media_ids
    assert evaluate(spark, paths.extract_partition_date("x"), dates) == dates


def test_is_zone_name_accepts_only_exact_iana_names(spark):
    valid = dict.fromkeys(["UTC", "Asia/Kathmandu", "EST"], True)
    expected = valid | dict.fromkeys(
        ["utc", " UTC", "+02:00", "PST", "localtime", "", None], False
    )
    assert evaluate(spark, is_zone_name(spark, "x"), expected) == expected
