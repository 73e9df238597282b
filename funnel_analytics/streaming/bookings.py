"""Streaming queries for booking requests and raw booking files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.bookings.transform import flatten_bookings
from funnel_analytics.functions.times import utc_date
from funnel_analytics.marts.incremental import TrendMart
from funnel_analytics.schemas import DATE, DOUBLE, LONG, STRING, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import SnapshotTable
from funnel_analytics.streaming.runner import Trigger, start_query
from funnel_analytics.webhooks.landing import land_requests, triage_bookings
from funnel_analytics.webhooks.providers import BOOKING
from funnel_analytics.webhooks.triage import accepted, triage

_COUNTED_BOOKINGS_SCHEMA = struct(booking_date=DATE, source=STRING, booking_id=STRING)
_DAILY_COST_SCHEMA = struct(
    booking_date=DATE,
    source=STRING,
    bookings=LONG,
    spend=DOUBLE,
    cost_per_booking=DOUBLE,
)


def start_booking_landing(
    deliveries: DataFrame,
    root: DataRoot,
    signing_key: str,
    require_signature: bool = True,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Verify, classify and write booking requests to the same tables as the batch job."""

    def write_batch(batch: DataFrame, _label: str) -> None:
        with cached(batch):
            land_requests(root, BOOKING, batch)

    requests = triage_bookings(deliveries, signing_key, require_signature)
    return start_query(requests, root, "booking_landing", write_batch, trigger)


def daily_cost_mart(root: DataRoot) -> SnapshotTable:
    """Return the mart of distinct bookings, spend and cost per booking by day and source."""
    return root.mart("live_daily_cost_per_booking", _DAILY_COST_SCHEMA)


def start_daily_cost(
    deliveries: DataFrame,
    root: DataRoot,
    signing_key: str,
    channel_map: DataFrame,
    read_spend: Callable[[], DataFrame],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update the daily cost mart from booking requests, reloading spend for each batch.

    To deduplicate bookings however late they are redelivered, counted IDs are stored in a state
    table. Each batch reads that table only from its earliest booking date onward.
    """
    state_table = root.batches("state/counted_bookings", _COUNTED_BOOKINGS_SCHEMA)
    mart = daily_cost_mart(root)
    key_columns = ["booking_date", "source"]

    def merge_with_mart(new_bookings: DataFrame) -> DataFrame:
        spend = (
            read_spend().select("date", "channel", "spend").toDF(*key_columns, "spend")
        )
        return (
            mart.read()
            .select(*key_columns, "bookings")
            .union(new_bookings.select(*key_columns, F.lit(1)))
            .groupBy(key_columns)
            .agg(F.sum("bookings").alias("bookings"))
            .join(spend, key_columns, "left")
            .withColumn("cost_per_booking", F.col("spend") / F.col("bookings"))
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch.distinct()) as incoming:
            (min_date,) = incoming.agg(F.min("booking_date")).first()
            existing = state_table.read().filter(
                F.col("booking_date") >= F.lit(min_date)
            )
            state_table.append(
                incoming.join(existing, _COUNTED_BOOKINGS_SCHEMA.names, "left_anti"),
                label,
            )
        mart.follow(state_table, merge_with_mart)

    files = accepted(triage(deliveries, BOOKING, signing_key)).select(
        "source_file", "body"
    )
    bookings = flatten_bookings(files, channel_map).select(
        utc_date("booked_at").alias("booking_date"),
        get_marketing_source(),
        "booking_id",
    )
    return start_query(bookings.dropna(), root, "daily_cost", process_batch, trigger)


def start_trend_refresh(
    files: DataFrame, mart: TrendMart, channel_map: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the trend mart as raw booking files arrive."""
    bookings = flatten_bookings(files, channel_map)
    return start_query(bookings, mart.root, "trend_refresh", mart.add, trigger)
