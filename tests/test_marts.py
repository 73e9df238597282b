"""Tests for the marts and their rebuild job, using small inputs that can be verified by hand."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from funnel_analytics.marts import cost, volume
from funnel_analytics.marts.incremental import TrendMart
from funnel_analytics.marts.rebuild import STANDARD_MARTS, Mart, rebuild_marts
from tests.builders import FACEBOOK, ORGANIC, TIKTOK, YOUTUBE, at, make_df, table
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before

MONDAY, SUNDAY, NEXT_MONDAY = (at(days=days).date() for days in (0, 6, 7))
LAST_YEAR = date(2025, 8, 5)

BOOKINGS = [
    dict(
        zip(
            ["booking_id", "channel", "campaign_raw", "booked_at", "employee_email"],
            row,
        )
    )
    | {"source_file": str(index)}
    for index, row in enumerate(
        [
            ("b1", FACEBOOK, None, at(hours=9, minutes=10), "a"),
            ("b2", FACEBOOK, None, at(hours=9, minutes=40), "a"),
            ("b3", FACEBOOK, "c1", at(days=1, seconds=-1), "b"),
            ("b3", FACEBOOK, "c1", at(days=1, seconds=-1), "b"),
            ("b4", FACEBOOK, None, at(days=6, hours=12), "a"),
            ("b5", None, None, at(hours=9), None),
            ("b6", YOUTUBE, None, datetime(2025, 8, 5, 10), "a"),
            (None, None, None, at(days=7, hours=8), "b"),
        ]
    )
]
SPEND = [
    (MONDAY, FACEBOOK, 100.0),
    (at(days=1).date(), FACEBOOK, 50.0),
    (MONDAY, TIKTOK, 30.0),
    (LAST_YEAR, YOUTUBE, 20.0),
]
LEAD_DATES = [
    "2026-08-03T01:00:00",
    "2026-08-03T23:30:00-05:00",
    "2026-08-04T10:00:00",
    None,
]

EXPECTED = {
    "daily_calls_booked_by_source": [
        (LAST_YEAR, YOUTUBE, 1),
        (MONDAY, FACEBOOK, 4),
        (MONDAY, ORGANIC, 1),
        (SUNDAY, FACEBOOK, 1),
        (NEXT_MONDAY, ORGANIC, 0),
    ],
    "cost_per_booking_by_channel": [
        (FACEBOOK, 450.0, 3, 150.0),
        (TIKTOK, 30.0, 0, None),
        (YOUTUBE, 20.0, 1, 20.0),
    ],
    "bookings_trend_over_time": [
        (LAST_YEAR, YOUTUBE, 1, 1),
        (MONDAY, FACEBOOK, 4, 4),
        (MONDAY, ORGANIC, 1, 1),
        (SUNDAY, FACEBOOK, 1, 5),
        (NEXT_MONDAY, ORGANIC, 0, 1),
    ],
    "channel_attribution": [
        (FACEBOOK, None, 3, 200.0, 200 / 3),
        (FACEBOOK, "c1", 2, 200.0, 100.0),
        (ORGANIC, None, 1, 0.0, 0.0),
        (YOUTUBE, None, 1, 20.0, 20.0),
    ],
    "booking_volume_by_timeslot": [
        (8, 1, 0),
        (9, 1, 3),
        (10, 2, 1),
        (12, 7, 1),
        (23, 1, 2),
    ],
    "meeting_load_per_employee": [("a", None, 4, 1, 4.0), ("b", None, 2, 2, 1.0)],
    "channel_performance_summary": [
        (YOUTUBE, LAST_YEAR, 1, 0),
        (FACEBOOK, MONDAY, 4, 2),
        (ORGANIC, MONDAY, 1, 2),
        (FACEBOOK, SUNDAY, 1, 0),
        (ORGANIC, NEXT_MONDAY, 0, 0),
    ],
}


@pytest.fixture
def tables(spark):
    leads = [
        {"lead_id": str(n), "date_created": created}
        for n, created in enumerate(LEAD_DATES)
    ]
    return {
        "bookings": table(spark, "bookings", BOOKINGS),
        "spend": make_df(spark, "date channel spend", SPEND),
        "leads": table(spark, "leads", leads),
    }


def test_rebuild_overwrites_every_mart(spark, root, tables):
    rebuild_marts(
        root,
        tables | {"bookings": tables["bookings"].withColumn("channel", F.lit("stale"))},
    )
    statuses = rebuild_marts(root, tables)
    assert_rows(
        statuses.select("mart", "status", "row_count"),
        [(name, "success", len(rows)) for name, rows in EXPECTED.items()],
    )
    for name, rows in EXPECTED.items():
        assert_rows(spark.sql(f"SELECT * FROM {root.database}.{name}"), rows)


def test_failed_mart_keeps_existing_rows_and_does_not_block_others(spark, root, tables):
    daily_mart = STANDARD_MARTS["daily_calls_booked_by_source"]
    rebuild_marts(root, tables, {"first": daily_mart})
    bad_mart = Mart(lambda bookings: bookings.select("no_such_column"))
    first, second = rows_of(
        rebuild_marts(root, tables, {"first": bad_mart, "second": daily_mart})
    )

    assert first[:2] == ("first", "error") and "no_such_column" in first[2]
    assert first[3:] == (None, None)
    assert second == ("second", "success", None, 5, 7)
    assert spark.table(f"{root.database}.first").count() == 5


def test_spend_once_avoids_double_counting(tables):
    assert_rows(
        cost.cost_by_channel(tables["bookings"], tables["spend"], spend_once=True),
        [
            (FACEBOOK, 150.0, 3, 50.0, 50.0),
            (TIKTOK, 30.0, 0, None, 30.0),
            (YOUTUBE, 20.0, 1, 20.0, 0.0),
        ],
    )
    assert_rows(
        cost.cost_by_campaign(tables["bookings"], tables["spend"], spend_once=True),
        [
            (FACEBOOK, None, 3, 50.0, 50 / 3),
            (FACEBOOK, "c1", 2, 50.0, 25.0),
            (ORGANIC, None, 1, 0.0, 0.0),
            (YOUTUBE, None, 1, 20.0, 20.0),
        ],
    )


def test_volume_marts_support_year_aware_weeks_and_meeting_time_slots(tables):
    load = volume.meeting_load(tables["bookings"], year_aware=True)
    assert_rows(load, [("a", None, 4, 2, 2.0), ("b", None, 2, 2, 1.0)])
    unscheduled = volume.booking_heat_map(tables["bookings"], time="meeting_start_time")
    assert_rows(unscheduled, [(None, None, 7)])


def test_expiring_superseded_versions_does_not_double_count(spark, root):
    history = table(spark, "bookings", BOOKINGS[:2])
    for rows in (BOOKINGS[2:4], BOOKINGS[4:6], BOOKINGS[6:]):
        mart = TrendMart(root, history)
        mart.add(table(spark, "bookings", rows))
        for version in mart.table.superseded():
            shutil.rmtree(version.removeprefix("file:"))
    assert_rows(
        mart.table.read().drop("added_bookings"), EXPECTED["bookings_trend_over_time"]
    )


def test_incremental_trend_matches_full_rebuild(spark, root):
    history = table(spark, "bookings", BOOKINGS[4:6])
    initial_mart = TrendMart(root, history)
    with stopping_before("marts/live_bookings_trend"):
        initial_mart.add(table(spark, "bookings", BOOKINGS[:2]), "first")

    restarted_mart = TrendMart(root, history)
    for label, rows in [
        ("second", BOOKINGS[1:7]),
        ("second", BOOKINGS[1:7]),
        ("third", BOOKINGS),
    ]:
        restarted_mart.add(table(spark, "bookings", rows), label)
    trend_df = restarted_mart.table.read()
    assert_rows(trend_df.drop("added_bookings"), EXPECTED["bookings_trend_over_time"])
    assert_rows(trend_df.agg(F.sum("added_bookings")), [(5,)])
