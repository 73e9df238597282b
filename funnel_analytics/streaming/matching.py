"""Match a stream of video views to the calls that the same person books within a day.

Either side can arrive first, with unbounded delay, so no state can be evicted. A stream-stream join
would keep it all in the state store and could not spread a skewed placeholder email across tasks.
Instead, both sides are persisted to a table and each micro-batch reads only the affected days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.functions.text import normalize_email
from funnel_analytics.functions.times import (
    DAY_MICROS,
    DAY_SECONDS,
    time_bucket_index,
    seconds_between,
)
from funnel_analytics.operators.joins import salted_join
from funnel_analytics.schemas import LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import BatchTable
from funnel_analytics.streaming.runner import Trigger, start_query

_VIEW_COLUMNS = ["email", "media_id", "event_key", "viewed_at"]
_BOOKING_COLUMNS = ["email", "booking_id", "booked_at"]
_ARRIVALS_SCHEMA = struct(
    email=STRING,
    media_id=STRING,
    event_key=STRING,
    viewed_at=TIMESTAMP,
    booking_id=STRING,
    booked_at=TIMESTAMP,
    period=LONG,
)
_MATCHES_SCHEMA = struct(
    booking_id=STRING,
    booked_at=TIMESTAMP,
    media_id=STRING,
    event_key=STRING,
    viewed_at=TIMESTAMP,
    seconds_to_book=LONG,
)
# Multi-day partitions keep the file count low, and an outlier timestamp adds only one to a batch.
_DAYS_PER_PARTITION = 64


def view_matches_table(root: DataRoot) -> BatchTable:
    """Return the table of distinct view-booking pairs where the viewer booked within a day."""
    return root.batches("marts/live_view_matches", _MATCHES_SCHEMA)


def start_view_matching(
    feed: DataFrame, bookings: DataFrame, root: DataRoot, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that appends the new matches from each micro-batch of either stream."""
    arrivals = root.batches(
        "state/views_and_calls", _ARRIVALS_SCHEMA, partition_by=["period"]
    )
    matches = view_matches_table(root)

    def read_nearby_arrivals(df: DataFrame, margin_days: int) -> DataFrame:
        """Read the stored arrivals within `margin_days` days of any event day in `df`."""
        event_days = [day for (day,) in df.select(_event_day()).distinct().collect()]
        days = {
            day + offset
            for day in event_days
            for offset in range(-margin_days, margin_days + 1)
        }
        partition_filter = F.col("period").isin(
            {day // _DAYS_PER_PARTITION for day in days}
        )
        return arrivals.read().filter(partition_filter & _event_day().isin(days))

    def find_new_matches(new_arrivals: DataFrame) -> DataFrame:
        nearby = read_nearby_arrivals(new_arrivals, 1)
        return (
            _join_views_to_bookings(new_arrivals, nearby)
            .union(_join_views_to_bookings(nearby, new_arrivals))
            .distinct()
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Arrivals are deduplicated before they are stored, so every match for a stored batch is new.
        matches.follow(arrivals, find_new_matches)
        with cached(batch_df):
            new_arrivals = batch_df.subtract(
                read_nearby_arrivals(batch_df, 0).select(batch_df.columns)
            )
            with_period = new_arrivals.withColumn(
                "period", F.floor(_event_day() / _DAYS_PER_PARTITION)
            )
            arrivals.append(with_period.hint("rebalance", "period"), batch_label)
        matches.follow(arrivals, find_new_matches)

    view_stream = feed.select(
        normalize_email("email"), "media_id", "event_key", "received_at"
    ).toDF(*_VIEW_COLUMNS)
    booking_stream = bookings.select(
        normalize_email("invitee_email"), "booking_id", "booked_at"
    ).toDF(*_BOOKING_COLUMNS)
    combined_stream = view_stream.dropna().unionByName(
        booking_stream.dropna(), allowMissingColumns=True
    )
    return start_query(combined_stream, root, "view_matching", process_batch, trigger)


def _event_day() -> Column:
    return time_bucket_index(F.coalesce("viewed_at", "booked_at"), DAY_SECONDS)


def _join_views_to_bookings(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join on email and view day, so each booking is compared with only two days of views."""
    views = (
        views.select(_VIEW_COLUMNS)
        .dropna()
        .withColumn("day", time_bucket_index("viewed_at", DAY_SECONDS))
    )
    booking_day = time_bucket_index("booked_at", DAY_SECONDS)
    bookings = (
        bookings.select(_BOOKING_COLUMNS)
        .dropna()
        .withColumn("day", F.explode(F.array(booking_day - 1, booking_day)))
    )
    delay_micros = F.unix_micros("booked_at") - F.unix_micros("viewed_at")
    return (
        salted_join(views, bookings, ["email", "day"], "inner", spread_by="event_key")
        .filter(delay_micros.between(0, DAY_MICROS))
        .withColumn("seconds_to_book", seconds_between("viewed_at", "booked_at"))
        .select(_MATCHES_SCHEMA.names)
    )
