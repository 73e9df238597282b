"""Tests for booking flattening, channel attribution and table maintenance."""

from __future__ import annotations

from funnel_analytics import schemas
from funnel_analytics.bookings import maintenance, transform
from tests.builders import FACEBOOK, TIKTOK, YOUTUBE, booking_event, files, table
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before


def test_event_type_takes_precedence_over_campaign_source_and_answers(spark):
    answers = [
        {"question": "Anything else?", "answer": FACEBOOK},
        {"question": "Which CHANNEL?", "answer": "a friend"},
        {"question": "Source", "answer": f"\t{TIKTOK}\N{NO-BREAK SPACE}"},
    ]
    tracking = {"utm_campaign": YOUTUBE, "utm_source": TIKTOK}
    raw = {
        "1.json": booking_event("page", "paid", tracking=tracking),
        "2.json": booking_event("campaign", tracking=tracking),
        "3.json": booking_event(
            "source", tracking=tracking | {"utm_campaign": "192.0.2.1"}
        ),
        "4.json": booking_event("answer", questions_and_answers=answers),
        "5.json": booking_event("organic", tracking={"utm_source": FACEBOOK.upper()}),
    }
    channel_map = table(spark, "channel_map", [("paid", FACEBOOK)])
    attributed = transform.attribute_channels(
        transform.parse_events(files(spark, raw)), channel_map
    )
    assert_rows(
        attributed.select("booking_id", "channel", "rule"),
        [
            ("page", FACEBOOK, "event_type"),
            ("campaign", YOUTUBE, "utm_campaign"),
            ("source", TIKTOK, "utm_source"),
            ("answer", TIKTOK, "answer"),
            ("organic", None, "none"),
        ],
    )
    tiktok_tracked = transform.flatten_bookings(
        files(spark, raw), channel_map, tracked=[TIKTOK]
    )
    assert ("campaign", TIKTOK) in rows_of(tiktok_tracked, "booking_id", "channel")


def test_field_type_mismatch_preserves_other_booking_fields(spark):
    def event_with_leading_fields(**invalid_fields: object) -> dict:
        return {"payload": invalid_fields | booking_event("b", name="Ada")["payload"]}

    raw = {
        "1.json": event_with_leading_fields(rescheduled="yes"),
        "2.json": event_with_leading_fields(questions_and_answers="none"),
        "3.json": event_with_leading_fields(
            questions_and_answers=["text", {"question": "Why?"}]
        ),
        "4.json": event_with_leading_fields(questions_and_answers={"question": "Why?"}),
    }
    bookings = transform.flatten_bookings(
        files(spark, raw), table(spark, "channel_map")
    )
    assert_rows(
        bookings.select("booking_id", "invitee_name", "event_type_id"),
        [("b", "Ada", "page")] * 4,
    )


def test_invalid_array_element_preserves_other_elements(spark):
    event = booking_event(
        "b",
        questions_and_answers=["text", [], {"question": "Channel?", "answer": TIKTOK}],
        scheduled_event={"event_memberships": [{"user_name": "Host"}, 7]},
    )
    raw = files(spark, {"1.json": event})
    channel_map = table(spark, "channel_map")
    bookings = transform.flatten_bookings(raw, channel_map)
    assert_rows(bookings.select("channel", "employee_name"), [(TIKTOK, "Host")])


def test_rebuild_records_malformed_files_and_keeps_table_on_empty_result(spark, root):
    # Intentionally malformed files.
    malformed = {
        "cut.json": '{"payload":',
        "list.json": [],
        "text.json": {"payload": {"tracking": "{}"}},
    }
    raw = malformed | {
        "good.json": booking_event("b"),
        "partial.json.tmp": booking_event("c"),
    }
    channel_map = table(spark, "channel_map")

    first_run = transform.rebuild_bookings(root, files(spark, raw), channel_map)
    assert_rows(first_run.report(), [("bookings", 4, 3, 1, "replaced")])
    assert_rows(
        first_run.skipped(),
        [
            ("cut.json", "not_json"),
            ("list.json", "wrong_shape"),
            ("text.json", "wrong_shape"),
        ],
    )

    second_run = transform.rebuild_bookings(root, files(spark, malformed), channel_map)
    assert_rows(second_run.report(), [("bookings", 3, 3, 0, "kept")])
    stored = spark.read.parquet(root.processed("bookings").location())
    assert stored.schema == schemas.BOOKINGS_SCHEMA
    assert_rows(stored.select("booking_id", "channel"), [("b", None)])


def test_upsert_is_order_independent_and_recovers_from_interruption(spark, root):
    def make_bookings(*versions: tuple):
        records = [
            dict(zip(["booking_id", "source_file", "status"], row)) for row in versions
        ]
        return table(spark, "bookings", records)

    history = make_bookings(
        ("a", "1/a", "old"),
        ("b", "5/b", "old"),
        ("c", "3/c", "old"),
        (None, "1/x", "old"),
    )
    later_batch = make_bookings(
        ("a", "4/a", None), ("d", "4/d", "new"), (None, "4/y", "new")
    )
    earlier_batch = make_bookings(
        ("a", "2/a", "new"), ("b", "2/b", "new"), ("c", "3/c", "new")
    )

    maintenance.upsert_bookings(root, later_batch, history)
    with stopping_before("processed/bookings"):
        maintenance.upsert_bookings(root, earlier_batch)
    assert root.processed("bookings").read().count() == 4
    for batch in (earlier_batch, later_batch):
        maintenance.upsert_bookings(root, batch)

    assert_rows(
        root.processed("bookings").read().select("source_file", "status"),
        [("4/a", None), ("5/b", "old"), ("3/c", "new"), ("4/d", "new")],
    )
    quarantined = root.snapshot("processed/bookings_without_id").read()
    assert_rows(quarantined.select("source_file"), [("1/x",), ("4/y",)])


def test_remap_updates_only_channels_and_is_idempotent(spark, root):
    history = [
        {"source_file": "1", "event_type_id": "paid", "invitee_name": "Ada"},
        {"source_file": "2", "event_type_id": "retired", "channel": TIKTOK},
    ]
    channel_map = table(spark, "channel_map", [("paid", FACEBOOK)])
    changes = maintenance.remap_channels(
        root, channel_map, table(spark, "bookings", history)
    )
    assert_rows(changes, [("1", None, None, None, FACEBOOK)])

    history[0]["channel"] = FACEBOOK
    assert_rows(
        root.processed("bookings").read(), rows_of(table(spark, "bookings", history))
    )
    assert maintenance.remap_channels(root, channel_map).isEmpty()
