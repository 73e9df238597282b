"""Tests for synthetic documents nested beyond the depth limit of Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnel_analytics.functions.documents import keys_of, with_json_type
from funnel_analytics.leads.messages import with_lead_fields
from funnel_analytics.video import transform
from funnel_analytics.video.pages import explode_page_events
from tests.builders import make_df
from tests.comparison import assert_rows, rows_of

DEPTH = 1100
DEEP_LIST = "[" * DEPTH + '"é]}\\"",1' + "]" * DEPTH
DEEP_OBJECT = '{"d":' * DEPTH + "7" + "}" * DEPTH
DEEP_EVENT = (
    f'{{"event_key":"é[","tags":{DEEP_LIST},"data":{{"a":"1"}},"visitor_key":"v"}}'
)


def files(spark, name: str, body: str):
    return make_df(spark, "body", [(body,)]).withColumn("source_file", F.lit(name))


def test_json_type_detection_is_independent_of_nesting_depth(spark):
    expected = {
        DEEP_LIST: "array",
        DEEP_OBJECT: "object",
        "[" * 200_000 + "]" * 200_000: "array",
        DEEP_LIST[:-1]: None,
        DEEP_OBJECT + "}": None,
    }
    bodies = make_df(spark, "body", [(body,) for body in expected])
    assert dict(rows_of(with_json_type(bodies))) == expected


def test_engagement_flattens_all_levels_and_preserves_sibling_fields(spark):
    body = (
        f'{{"before":"{{","d":{DEEP_OBJECT},"stats":{{"list":{DEEP_LIST},"after":2}}}} '
    )
    parsed = transform.parse_engagement(files(spark, "engagement.json", body))
    unpivoted = transform.unpivot_engagement(transform.explode_records(parsed))
    assert_rows(
        unpivoted.select(
            "field", "number_value", "text_value", F.col("json_value") == DEEP_LIST
        ),
        [
            ("before", None, "{", None),
            (".".join("d" * (DEPTH + 1)), 7.0, None, None),
            ("stats.list", None, None, True),
            ("stats.after", 2.0, None, None),
        ],
    )


def test_events_table_preserves_deeply_nested_value(spark, root):
    raw = files(
        spark,
        "events_1.json",
        f'[{DEEP_EVENT},{{"event_key":"next"}}]' + " " * 1_000_000,
    )
    transform.store_events(root, transform.parse_events(raw))
    events = spark.read.parquet(root.path("processed/video_events"))
    assert_rows(
        events.select("event_key", F.col("tags") == DEEP_LIST, "data", "visitor_key"),
        [("é[", True, '{"a":"1"}', "v"), ("next", None, None, None)],
    )


def test_detects_non_object_lead_data_despite_deep_nesting(spark):
    suffixes = [
        "",
        ',"data":{}',
        ',"data":null',
        ',"data":"text"',
        f',"data":{DEEP_LIST}',
    ]
    bodies = [
        f'{{"event":{{"object_type":"lead","d":{DEEP_OBJECT}{suffix}}}}}'
        for suffix in suffixes
    ]
    parsed = with_lead_fields(
        spark.createDataFrame(enumerate(bodies), "number int, body string")
    )
    failures = [None, None, *["data_not_an_object"] * 3]
    assert_rows(parsed.select("number", "failure"), list(enumerate(failures)))


def test_explode_page_events_preserves_deeply_nested_event(spark):
    bodies = [
        f"[{DEEP_EVENT}]",
        f'{{"events":[{DEEP_EVENT}]}}',
        f'{{"events":{DEEP_OBJECT}}}',
    ]
    pages = spark.createDataFrame(
        enumerate(bodies, 1), "page int, body string"
    ).selectExpr(
        "*",
        "'m' AS media_id",
        "timestamp_seconds(0) AS pulled_at",
        "200 AS http_status",
    )
    keys = F.array_join(keys_of(F.col("body")), " ").alias("keys")
    expected_ok = ("ok", True, "event_key tags data visitor_key")
    assert_rows(
        explode_page_events(pages).select(
            "page", "verdict", F.col("body") == DEEP_EVENT, keys
        ),
        [(1, *expected_ok), (2, *expected_ok), (3, "wrong_shape", None, None)],
    )
