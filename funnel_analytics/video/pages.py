"""Parse paginated view event responses from the video provider's API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import (
    is_object,
    parse_json_strict,
    parse_json_top_levels,
    with_json_type,
)
from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.functions.times import parse_iso_timestamp
from funnel_analytics.schemas import HTTP_OK

PAGE_KEY = ["media_id", "pulled_at", "page"]
PAGE_SIZE = 100


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its `verdict` and, if 'ok', its `events` in page order.

    A valid page is an array of objects, either at the top level or under `events`; an object
    without that field is an empty page. Other pages are marked 'failed' (the request failed),
    'not_json' or 'wrong_shape'. Each event has a JSON `body` with all of its original fields, and
    `received_at` if it can be parsed.
    """
    normalized_body = F.when(is_object(), F.col("body")).when(
        F.col("json_type") == "array", F.format_string('{"events":%s}', "body")
    )
    event_bodies = parse_json_top_levels(
        normalized_body, "struct<events array<string>>", levels=2
    )["events"]
    event_structs = parse_json_strict(
        normalized_body, "events array<struct<received_at string>>"
    )["events"]
    raw_events = parse_json_top_levels(
        normalized_body, "struct<events string>", levels=1
    )["events"]
    is_empty_page = is_object() & raw_events.isNull()
    parsed_events = F.zip_with(
        event_bodies,
        event_structs,
        lambda body, event: F.when(
            event.isNotNull() & body.startswith("{"),
            F.struct(
                body.alias("body"),
                parse_iso_timestamp(event["received_at"]).alias("received_at"),
            ),
        ),
    )
    validation_status = (
        F.when(F.col("http_status") != HTTP_OK, "failed")
        .when(F.isnull("json_type"), "not_json")
        .when(F.forall("events", lambda event: event.isNotNull()), "ok")
        .otherwise("wrong_shape")
    )
    return (
        with_json_type(pages.dropDuplicates(PAGE_KEY))
        .withColumn(
            "events",
            prevent_inlining(
                F.coalesce(parsed_events, F.when(is_empty_page, F.array()))
            ),
        )
        .withColumn("verdict", validation_status)
        .withColumn("events", F.when(F.col("verdict") == "ok", F.col("events")))
        .select(*PAGE_KEY, "verdict", "events")
    )


def explode_page_events(pages: DataFrame) -> DataFrame:
    """Return one row per event with its page key and `pos`.

    An empty or invalid page yields a single row with null event columns.
    """
    events = parse_pages(pages).select(
        "*", F.posexplode_outer("events").alias("pos", "event")
    )
    return events.select(*PAGE_KEY, "verdict", "pos", "event.received_at", "event.body")
