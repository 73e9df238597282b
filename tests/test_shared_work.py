"""Tests that intermediate results shared by the writers in a refresh are computed only once."""

from __future__ import annotations

from unittest.mock import Mock, patch

import pytest

from funnel_analytics.marts import volume
from funnel_analytics.plans.refresh import rebuild_stored_marts
from funnel_analytics.session import run_concurrently
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests.builders import FACEBOOK, at, crm_request, lead_event, table
from tests.comparison import assert_rows, rows_of
from tests.counting import counted

BOOKING = {"booking_id": "b1", "booked_at": at(), "channel": FACEBOOK}
EDGE_CASE_BOOKINGS = [BOOKING, BOOKING, *(BOOKING | {name: None} for name in BOOKING)]


@pytest.mark.parametrize("rows", [EDGE_CASE_BOOKINGS, []])
def test_daily_marts_share_one_bookings_scan(spark, root, rows):
    bookings = table(spark, "bookings", rows)
    expected = {
        "daily_calls_booked_by_source": volume.daily_bookings(bookings),
        "bookings_trend_over_time": volume.bookings_trend(bookings),
        "channel_performance_summary": volume.bookings_beside_leads(
            bookings, root.leads().read()
        ),
    }
    counted_df, rows_read = counted(bookings)
    tables = {
        "bookings": Mock(read=lambda: counted_df),
        "spend": root.processed("spend"),
    }
    with patch.object(root, "processed", tables.get):
        rebuild_stored_marts(root, expected)
    for name, mart in expected.items():
        assert_rows(root.mart(name).read(), rows_of(mart))
    assert rows_read.value == len(rows)


def test_requests_are_classified_once_before_writers_start(spark, root):
    # The requests are synthetic, and the last one has no body or headers.
    valid = crm_request(1, at(), lead_event("a"))
    deliveries, rows_read = counted(
        table(spark, "crm_deliveries", [valid, valid, (2, at())])
    )
    rows_read_at_start = []

    def spy_run_concurrently(*args):
        rows_read_at_start.append(rows_read.value)
        return run_concurrently(*args)

    with patch.object(landing, "run_concurrently", spy_run_concurrently):
        log = landing.ingest_crm(root, deliveries, SAMPLE_KEYS.crm)
    assert_rows(
        log.select("delivery_id", "outcome"),
        [(1, "accepted"), (1, "accepted"), (2, "invalid_signature")],
    )
    assert rows_read_at_start == [rows_read.value] == [3]
