"""Tests that a rebuild parses raw files before a second writer starts, using synthetic files."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from funnel_analytics.bookings.transform import rebuild_bookings
from funnel_analytics.sources.tables import SnapshotTable
from funnel_analytics.spend.transform import rebuild_spend
from tests.builders import FACEBOOK, to_text, booking_event, table
from tests.comparison import assert_rows
from tests.counting import counted

SPEND = [{"date": "2026-08-03", "channel": FACEBOOK, "spend": 5}]


def bookings_of(root, files):
    return rebuild_bookings(root, files, table(root.spark, "channel_map"))


@pytest.mark.parametrize(
    ("rebuild", "body", "written"),
    [(bookings_of, booking_event("b1"), 2), (rebuild_spend, SPEND, 1)],
)
def test_raw_files_are_parsed_once_before_second_writer_starts(
    spark, root, rebuild, body, written
):
    valid, empty = (
        f"dt=2026-08-0{day}/spend_data_2026-08-0{day}.json" for day in (3, 4)
    )
    raw_rows = [(valid, to_text(body)), (valid, to_text(body)), (empty, None)]
    files, rows_read = counted(table(spark, "booking_files", raw_rows))
    original_replace = SnapshotTable.replace
    rows_read_at_start = []

    def spy_replace(*args, **kwargs):
        rows_read_at_start.append(rows_read.value)
        return original_replace(*args, **kwargs)

    with patch.object(SnapshotTable, "replace", spy_replace):
        result = rebuild(root, files)
    assert result.rows.count() == written
    assert_rows(result.verdicts, [(valid, "ok"), (valid, "ok"), (empty, "not_json")])
    assert {*rows_read_at_start[1:], rows_read.value} == {len(raw_rows)}
