"""Tests for video event and snapshot ingestion, and for flattening JSON with a dynamic schema."""

from __future__ import annotations

import json
from decimal import Decimal
from functools import reduce

from funnel_analytics.video import audits, pull, recovery, snapshots, transform
from tests.builders import at, files, table, view
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before

FOLDER = "raw/wistia_stats/media_id=007/dt=2026-01-01"

TRACKED_MEDIA = [("m", at(hours=1)), ("other", None), ("idle", None)]
FEED = [
    view("at the cursor", at(hours=1), pulled_at=at(hours=6)),
    view("over the limit", at(hours=2), pulled_at=at(hours=6)),
    view("second", at(hours=3), pulled_at=at(hours=6)),
    view("newest", at(hours=4), pulled_at=at(hours=6), tags=["muted"]),
    view("in a failed pull", at(hours=11), pulled_at=at(hours=12)),
    view(None, None, pulled_at=at(hours=12), http_status=503),
    view("unaffected", at(), pulled_at=at(hours=12), media_id="other"),
    view("untracked", at(), pulled_at=at(hours=12), media_id="stranger"),
    view("late", at(hours=3), pulled_at=at(hours=30)),
    view("undated", None, pulled_at=at(hours=30)),
    view("next", at(hours=5), pulled_at=at(hours=30)),
]
EXPECTED_LANDED = [("second",), ("newest",), ("unaffected",), ("undated",), ("next",)]


def test_pulls_resume_from_cursors_without_duplicates(spark, root):
    def run_pull(rows):
        feed = table(spark, "video_feed", rows)
        tracked = table(spark, "tracked_media", TRACKED_MEDIA)
        return pull.pull_events(root, feed, tracked, limit=2)

    with stopping_before("state/video_cursors"):
        run_pull(FEED[:4])
    for _ in range(2):
        assert_rows(
            run_pull(FEED),
            [
                ("m", 3, 1, 4, at(hours=5)),
                ("other", 1, 0, 1, at()),
                ("idle", 0, 0, 0, None),
            ],
        )
    events = pull.landed_events_table(root)
    assert_rows(events.read().select("event_key"), EXPECTED_LANDED)
    assert ("newest", ["muted"], at().date()) in rows_of(
        events.read(), "event_key", "tags", "dt"
    )
    assert len(events.labels()) == 2


def test_missed_events_are_classified_by_reason(spark):
    feed = table(spark, "video_feed", FEED)
    tracked = table(spark, "tracked_media", TRACKED_MEDIA)
    always_missed = [
        ("at the cursor", "before_start"),
        ("in a failed pull", "failed_pull"),
        ("late", "late"),
    ]
    assert_rows(
        audits.find_missed_events(feed, tracked, limit=2).select("event_key", "reason"),
        [*always_missed, ("over the limit", "over_limit")],
    )
    assert_rows(
        audits.find_missed_events(feed, tracked, limit=None).select(
            "event_key", "reason"
        ),
        always_missed,
    )


def test_recovery_is_idempotent_and_does_not_advance_cursors(spark, root):
    feed = table(spark, "video_feed", FEED + FEED[:2])
    store = pull.EventStore(root, table(spark, "tracked_media", TRACKED_MEDIA), limit=2)
    store.land(feed)
    cursors_before = rows_of(store.cursors())
    for _ in range(2):
        recovery.recover_lost_events(store, feed)
        store.land(feed)
    assert rows_of(store.cursors()) == cursors_before
    assert_rows(
        recovery.read_event_origins(store).select("event_key", "origin", "copies"),
        [
            *((key, "pulled", 1) for (key,) in EXPECTED_LANDED),
            ("at the cursor", "before_start", 1),
            ("over the limit", "over_limit", 1),
            ("in a failed pull", "failed_pull", 1),
            ("late", "late", 1),
        ],
    )


def test_burst_is_truncated_at_limit_and_overflow_is_recovered_from_first_listing(
    spark, root
):
    count = 12_000
    burst = [view(str(n), at(seconds=n), percent_viewed=0.5) for n in range(count)]
    relisted = view("0", at(), pulled_at=at(days=8), percent_viewed=1.0)
    feed = table(spark, "video_feed", [*burst, burst[0], burst[-1], relisted])
    store = pull.EventStore(root, table(spark, "tracked_media", [("m", None)]), limit=3)
    store.land(feed)
    recovery.recover_lost_events(store, feed)
    origins = {count - 1: ("pulled", 2), count - 2: ("pulled", 1)}
    assert_rows(
        recovery.read_event_origins(store).drop(
            "pulled_at", "received_at", "visitor_key"
        ),
        [
            (
                "m",
                str(n),
                *origins.get(n, ("over_limit", 1)),
                0.5,
                at(seconds=count - 1),
            )
            for n in range(count)
        ],
    )


def test_invalid_response_fails_only_its_own_snapshot_pull(spark, root):
    responses = [
        ("m", at(hours=6), "metadata", 200, "1"),
        ("m", at(hours=6), "engagement", 200, "[]"),
        ("m", at(hours=12), "metadata", 200, "2"),
        ("m", at(hours=12), "engagement", 200, "<html>"),
        ("other", at(hours=6), "engagement", 200, "{}"),
        ("stranger", at(hours=6), "metadata", 200, "{}"),
    ]
    for _ in range(2):
        snapshots.land_snapshots(
            root,
            table(spark, "snapshot_answers", responses),
            table(spark, "tracked_media", TRACKED_MEDIA),
        )
    assert_rows(
        snapshots.read_snapshots(root).select("media_id", "kind", "writes", "body"),
        [("m", "metadata", 2, "2"), ("m", "engagement", 1, "[]")],
    )
    assert_rows(
        snapshots.failed_snapshot_pulls_table(root).read().drop("dt"),
        [("m", at(hours=12), "engagement"), ("other", at(hours=6), "metadata")],
    )


def test_engagement_fields_flatten_to_dot_separated_columns(spark, root):
    raw_files = {
        f"{FOLDER}/engagement.json": {
            "stats": {"plays": 4, "none": {}},
            "media_id": "x",
            "m": 1,
        },
        f"{FOLDER}/engagement2.json": [
            {"curve": [], "m": "one", "done": True, "share": 0.5},
            {},
        ],
    }
    df = transform.store_engagement(
        root, transform.parse_engagement(files(spark, raw_files))
    ).rows
    assert df.drop("source_file").dtypes == [
        ("curve", "string"),
        ("done", "boolean"),
        ("m", "string"),
        ("share", "double"),
        ("stats.plays", "bigint"),
        ("media_id", "string"),
    ]
    assert_rows(
        df.drop("source_file"),
        [
            (None, None, "1", None, 4, "007"),
            ("[]", True, "one", 0.5, None, "007"),
            (None, None, None, None, None, "007"),
        ],
    )


def test_engagement_flattening_handles_deep_nesting_and_name_collisions(spark):
    deeply_nested = reduce(lambda acc, _: {"d": acc}, range(60), 7)
    raw_files = {
        "engagement1.json": deeply_nested,
        "engagement2.json": '{"a": {"b": 1}, "a.b": 2, "c": 3, "c": 4}',
    }
    records = transform.explode_records(
        transform.parse_engagement(files(spark, raw_files))
    )
    assert_rows(
        transform.unpivot_engagement(records).select("field", "number_value"),
        [(".".join("d" * 60), 7.0), ("a.b", 2.0), ("c", 4.0)],
    )


def test_events_store_nested_values_as_json_strings(spark, root):
    events = [
        {
            "received_at": "2026-08-03T02:00:00+02:00",
            "data": {},
            "Key": "A",
            "key": "a",
            "": 1,
        },
        {
            "received_at": "just now",
            "data": {"clicked": [True]},
            "media_id": "x",
            "odd `name`": 2,
        },
    ]
    parsed = transform.parse_events(files(spark, {f"{FOLDER}/events_1.json": events}))
    df = transform.store_events(root, parsed).rows.drop("source_file")
    assert df.columns == [
        "_",
        "Key",
        "data",
        "key_",
        "odd `name`",
        "received_at",
        "media_id",
    ]
    assert_rows(
        df,
        [
            (1, "A", "{}", "a", None, at(), "007"),
            (
                None,
                None,
                json.dumps(events[1]["data"], separators=",:"),
                None,
                2,
                None,
                "007",
            ),
        ],
    )


def test_output_tables_have_typed_columns_for_1500_fields(spark, root):
    wide_record = {f"field{n}": n for n in range(1500)}
    raw_files = {
        f"{FOLDER}/events_1.json": [
            wide_record,
            wide_record,
            {"received_at": "2026-08-03T00:00:00Z"},
        ],
        f"{FOLDER}/engagement.json": {"stats": wide_record},
    }
    transform.rebuild_video_tables(root, files(spark, raw_files))
    events = spark.read.parquet(root.path("processed/video_events"))
    expected_dtypes = dict.fromkeys(wide_record, "bigint") | {
        "received_at": "timestamp"
    }
    assert dict(events.dtypes).items() >= expected_dtypes.items()
    values = events.select("field1499", "received_at")
    assert_rows(values, [(1499, None), (1499, None), (None, at())])
    engagement = spark.read.parquet(root.path("processed/media_engagement"))
    assert set(engagement.dtypes) >= {
        (f"stats.{name}", "bigint") for name in wide_record
    }


def test_large_integers_keep_full_precision(spark, root):
    large_int = 1234567890123456789
    events = [
        {
            "id": large_int,
            "longer": 10**37 + 1,
            "longest": 10**40 + 1,
            "mixed": large_int,
            "share": 1,
        },
        {"id": large_int - 1, "longer": 1, "longest": 1, "mixed": 0.5, "share": 0.5},
    ]
    parsed = transform.parse_events(files(spark, {"events_1.json": events}))
    assert_rows(
        transform.store_events(root, parsed).rows.drop("media_id", "source_file"),
        [
            (large_int, Decimal(10**37 + 1), str(10**40 + 1), str(large_int), 1.0),
            (large_int - 1, Decimal(1), "1", "0.5", 0.5),
        ],
    )
