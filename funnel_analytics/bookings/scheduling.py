"""Detect double-booked hosts and trace reschedule chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.operators.graph import find_roots
from funnel_analytics.operators.timeline import with_running_aggregates
from funnel_analytics.sources.scratch import materialize

_MEETING_COLUMNS = [
    "booking_id",
    "employee_email",
    "meeting_start_time",
    "meeting_end_time",
]


def get_active_meetings(bookings: DataFrame) -> DataFrame:
    """Return bookings whose latest version has a host and a start time and is not canceled."""
    return (
        current_bookings(bookings, *_MEETING_COLUMNS[1:], "status")
        .filter(~F.col("status").eqNullSafe("canceled"))
        .dropna(subset=["employee_email", "meeting_start_time"])
        .select(_MEETING_COLUMNS)
    )


def find_double_bookings(bookings: DataFrame) -> DataFrame:
    """Return meetings that overlap others with the same host, along with the overlap count.

    The count is the number of meetings that start before this one ends, minus those that end at or
    before its start, minus one for itself. A sweep line computes both terms as running counts per
    host, which avoids a self-join.
    """
    endpoints = (
        get_active_meetings(bookings)
        .filter(F.col("meeting_end_time") > F.col("meeting_start_time"))
        .select("*", F.posexplode(F.array("meeting_end_time", "meeting_start_time")))
        .withColumnsRenamed({"pos": "is_start", "col": "at"})
        .withColumns({"started": F.col("is_start"), "ended": 1 - F.col("is_start")})
    )
    # Sort ends before starts on equal timestamps so back-to-back meetings don't count as overlaps.
    running_counts = with_running_aggregates(
        endpoints,
        ["employee_email"],
        ["at", "is_start"],
        {"started": F.sum, "ended": F.sum},
    )
    signed_count = F.when(F.col("is_start") == 1, -F.col("ended")).otherwise(
        F.col("started")
    )
    return (
        running_counts.groupBy(_MEETING_COLUMNS)
        .agg((F.sum(signed_count) - 1).alias("overlapping_meetings"))
        .filter(F.col("overlapping_meetings") > 0)
    )


def trace_reschedules(attributed_events: DataFrame) -> DataFrame:
    """Return each booking's original booking ID, reschedule count and original channel.

    All three are null if the reschedule chain contains a cycle.
    """
    bookings = materialize(
        current_bookings(attributed_events, "previous_booking_id", "channel"),
        "reschedules",
    )
    edges = bookings.select("booking_id", "previous_booking_id").toDF("node", "parent")
    root_channels = bookings.select("booking_id", "channel").toDF(
        "root", "original_channel"
    )
    lineage = (
        find_roots(edges)
        .join(root_channels, "root")
        .withColumnRenamed("node", "booking_id")
    )
    return bookings.join(lineage, "booking_id", "left").select(
        "booking_id",
        F.col("root").alias("original_booking_id"),
        F.col("depth").alias("reschedules"),
        "original_channel",
    )
