"""CLI commands that start the Structured Streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.commands.base import CommandGroup, Run
from funnel_analytics.marts.incremental import TrendMart
from funnel_analytics.streaming import bookings, crm, matching, spend, video
from funnel_analytics.video.pull import EventStore

COMMANDS = CommandGroup("root", "database", "input", "every")


@COMMANDS.add("booking-key-file", "no-signature-check")
def stream_bookings(run: Run) -> StreamingQuery:
    """Ingest booking webhook requests into the raw layer as they arrive."""
    deliveries = run.stream("booking_deliveries")
    options = run.options
    return bookings.start_booking_landing(
        deliveries, run.root, options.booking_key, options.check, run.trigger
    )


@COMMANDS.add("booking-key-file")
def stream_daily_cost(run: Run) -> StreamingQuery:
    """Update daily booking counts and costs from booking webhook requests."""
    deliveries = run.stream("booking_deliveries")
    channel_map = run.table("channel_map")
    read_spend = run.root.processed("spend").read
    return bookings.start_daily_cost(
        deliveries,
        run.root,
        run.options.booking_key,
        channel_map,
        read_spend,
        run.trigger,
    )


@COMMANDS.add()
def stream_trend(run: Run) -> StreamingQuery:
    """Incrementally refresh the bookings trend mart from raw booking files."""
    files = run.stream("booking_files")
    mart = TrendMart(run.root, run.table("bookings"))
    return bookings.start_trend_refresh(
        files, mart, run.table("channel_map"), run.trigger
    )


@COMMANDS.add()
def stream_spend(run: Run) -> StreamingQuery:
    """Upsert spend reports as they arrive, applying revisions."""
    return spend.start_spend_revisions(run.stream("spend_files"), run.root, run.trigger)


@COMMANDS.add("crm-key-file", "no-signature-check", "delay")
def stream_lead_release(run: Run) -> StreamingQuery:
    """Ingest CRM webhook requests and release their messages once the delay has elapsed."""
    options = run.options
    release = crm.DelayedRelease(
        run.root, options.crm_key, options.check, options.delay
    )
    return release.start(
        run.stream("crm_deliveries"), run.trigger, heartbeat=bool(options.every)
    )


@COMMANDS.add(
    "crm-key-file", "no-signature-check", "delay", "no-alerts", "owner-folder"
)
def stream_leads(run: Run) -> StreamingQuery:
    """Process CRM webhook requests into leads, alerts and alarms as they arrive."""
    options, store = run.options, run.lead_store()
    pipeline = crm.LeadEnrichment(
        store, options.crm_key, run.owners, options.check, options.delay
    )
    return pipeline.start(
        run.stream("crm_deliveries"), run.trigger, heartbeat=bool(options.every)
    )


@COMMANDS.add("limit")
def stream_video_events(run: Run) -> StreamingQuery:
    """Ingest new video view events as API pulls arrive."""
    store = EventStore(run.root, run.table("tracked_media"), run.options.limit or None)
    return video.start_video_pull(run.stream("video_feed"), store, run.trigger)


@COMMANDS.add()
def stream_video_activity(run: Run) -> StreamingQuery:
    """Aggregate hourly views and clicks per media from the video feed."""
    feed = run.stream("video_feed")
    return video.start_hourly_activity(feed, run.root, trigger=run.trigger)


@COMMANDS.add()
def stream_video_sessions(run: Run) -> StreamingQuery:
    """Sessionize video view events as they arrive."""
    return video.start_sessionization(
        run.stream("video_feed"), run.root, trigger=run.trigger
    )


@COMMANDS.add()
def stream_view_matches(run: Run) -> StreamingQuery:
    """Match streaming video views to calls booked within one day."""
    feed = run.stream("video_feed")
    bookings_df = run.stream("bookings")
    return matching.start_view_matching(feed, bookings_df, run.root, run.trigger)
