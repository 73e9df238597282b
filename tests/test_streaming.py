"""Streaming tests for late and duplicate rows, idle input, and restarts after mid-batch failure."""

from __future__ import annotations

import time
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.plain_sql import build_statement
from funnel_analytics.sources.inputs import load_table
from funnel_analytics.spend.queries import load_spend
from funnel_analytics.streaming import bookings, crm, matching, queries, spend, video
from funnel_analytics.streaming.backfill import Backfill, run_to_completion
from funnel_analytics.video.pull import EventStore
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import BOOKING
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests import test_leads, test_video
from tests.builders import at, crm_request, lead_event, table, view, write_tables
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import stopping_before
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=2).all()
    )


def make_shuffled_backfill(spark, data_dir: str, name: str) -> Backfill:
    """Batch a table by row hash so that rows arrive out of timestamp and path order."""
    df = load_table(spark, data_dir, name)
    return Backfill(df, F.hash(*df.columns))


def run_with_restart(
    start: Callable[[], StreamingQuery], fail_at: str, *inputs: Backfill
) -> None:
    """Run one batch, inject a failure during the second, then restart and run to completion."""

    def run_batch() -> None:
        assert all([source.deliver_next() for source in inputs])
        query.processAllAvailable()
        query.processAllAvailable()

    query = start()
    try:
        run_batch()
        with stopping_before(fail_at):
            run_batch()
    finally:
        query.stop()
    run_to_completion(start(), *inputs)


def test_booking_landing(spark, root, odd):
    requests = make_shuffled_backfill(spark, odd, "booking_deliveries")
    run_with_restart(
        lambda: bookings.start_booking_landing(
            requests.stream, root, SAMPLE_KEYS.booking
        ),
        "audit/booking_requests",
        requests,
    )
    landed = landing.read_raw_layer(root, BOOKING).select(
        "source_file", "writes", "body"
    )
    sql = f"SELECT source_file, writes, body FROM ({build_statement('stream_booking_landing')})"
    assert_matches_sql(landed, sql, odd)
    logged = (
        landing.request_log_table(root, BOOKING).read().select("delivery_id", "outcome")
    )
    sql = f"SELECT delivery_id, outcome FROM ({build_statement('booking_webhook_ingest')})"
    assert_matches_sql(logged, sql, odd)


def test_daily_cost(spark, root, odd):
    requests = make_shuffled_backfill(spark, odd, "booking_deliveries")
    channel_map = load_table(spark, odd, "channel_map")
    run_with_restart(
        lambda: bookings.start_daily_cost(
            requests.stream,
            root,
            SAMPLE_KEYS.booking,
            channel_map,
            lambda: load_spend(spark, odd),
        ),
        "marts/live_daily_cost_per_booking",
        requests,
    )
    mart = bookings.daily_cost_mart(root).read()
    assert_matches_sql(mart, build_statement("stream_daily_cost_per_booking"), odd)


def test_spend_revisions(spark, root, odd):
    files = make_shuffled_backfill(spark, odd, "spend_files")
    run_with_restart(
        lambda: spend.start_spend_revisions(files.stream, root),
        "audit/skipped_spend_reports",
        files,
    )
    assert_matches_sql(
        spend.read_revised_spend(root), build_statement("stream_spend_revisions"), odd
    )
    assert_matches_sql(
        root.batches("audit/skipped_spend_reports").read(),
        f"SELECT source_file, verdict FROM ({build_statement('raw_folder_scan')}) "
        "WHERE kind = 'spend' AND verdict <> 'ok'",
        odd,
    )


def test_hourly_activity(spark, root, odd):
    feed = make_shuffled_backfill(spark, odd, "video_feed")
    run_with_restart(
        lambda: video.start_hourly_activity(feed.stream, root),
        "marts/live_hourly_activity",
        feed,
    )
    activity = video.read_hourly_activity(root)
    assert_matches_sql(activity, build_statement("stream_video_hourly_activity"), odd)


def test_sessions(spark, root, odd):
    feed = make_shuffled_backfill(spark, odd, "video_feed")
    run_with_restart(
        lambda: video.start_sessionization(feed.stream, root),
        "marts/live_sessions",
        feed,
    )
    assert_matches_sql(
        video.read_sessions(root), build_statement("stream_video_sessions"), odd
    )


def test_view_matching(spark, root, odd):
    feed = make_shuffled_backfill(spark, odd, "video_feed")
    booking_feed = make_shuffled_backfill(spark, odd, "bookings")
    run_with_restart(
        lambda: matching.start_view_matching(feed.stream, booking_feed.stream, root),
        "marts/live_view_matches",
        feed,
        booking_feed,
    )
    matches = matching.view_matches_table(root).read()
    assert_matches_sql(matches, build_statement("stream_view_to_booking_match"), odd)


def test_late_view_within_allowed_lateness_merges_two_sessions(spark, root):
    rows = [
        view("first", at(), pulled_at=at(days=1)),
        view("last", at(minutes=58), pulled_at=at(days=1)),
        view("apart", at(minutes=88), pulled_at=at(days=2)),
        view("first", at(), pulled_at=at(days=2)),
        view("bridge", at(minutes=29), pulled_at=at(days=3)),
    ]
    feed = Backfill(table(spark, "video_feed", rows), F.unix_micros("pulled_at"))
    run_to_completion(
        video.start_sessionization(feed.stream, root, lateness="1 day"), feed
    )
    assert_rows(
        video.read_sessions(root),
        [("v", at(), at(minutes=58), 3), ("v", at(minutes=88), at(minutes=88), 1)],
    )


def test_video_pull(spark, root):
    feed = Backfill(
        table(spark, "video_feed", test_video.FEED), F.unix_micros("pulled_at")
    )
    store = EventStore(
        root, table(spark, "tracked_media", test_video.TRACKED_MEDIA), limit=2
    )
    run_with_restart(
        lambda: video.start_video_pull(feed.stream, store), "state/video_cursors", feed
    )
    assert_rows(store.events.read().select("event_key"), test_video.EXPECTED_LANDED)


def make_crm_backfill(spark, *batches: list[dict]) -> Backfill:
    """Build a backfill that delivers CRM requests in exactly the given batches."""
    rows = [request for batch in batches for request in batch]
    batch_index = F.coalesce(
        *(
            F.when(
                F.col("delivery_id").isin(
                    [request["delivery_id"] for request in batch]
                ),
                n,
            )
            for n, batch in enumerate(batches)
        )
    )
    return Backfill(
        table(spark, "crm_deliveries", rows), batch_index, batches=len(rows)
    )


def test_lead_enrichment_waits_for_payloads_with_same_timestamp(spark, root):
    early = [
        request for request in test_leads.REQUESTS if request["received_at"] <= at()
    ]
    late = [request for request in test_leads.REQUESTS if request not in early]
    clock_advance_request = crm_request(99, at(seconds=600), "refused") | {
        "headers": []
    }
    requests = make_crm_backfill(spark, early, [clock_advance_request], late)
    LeadStore(root).import_history(table(spark, "leads", test_leads.EXISTING_LEADS))

    def make_job() -> crm.LeadEnrichment:
        owners = table(spark, "lead_owners", test_leads.OWNERS)
        return crm.LeadEnrichment(LeadStore(root), SAMPLE_KEYS.crm, lambda: owners)

    run_with_restart(
        lambda: make_job().start(requests.stream), "processed/leads", requests
    )
    job = make_job()
    assert job.alarms.read().isEmpty()
    job.drain()
    test_leads.assert_processed_exactly_once(job.store)
    assert_rows(job.alarms.read().drop("dt"), [(at(seconds=600), 1, 1, 5)])


def test_messages_are_released_once_and_never_early(spark, root):
    def make_batch(delivery_id: int, seconds: int) -> list[dict]:
        return [crm_request(delivery_id, at(seconds=seconds), lead_event("a"))]

    requests = make_crm_backfill(
        spark,
        make_batch(1, 0) + make_batch(2, 1),
        make_batch(3, 600),
        make_batch(4, -900),
    )
    run_with_restart(
        lambda: crm.DelayedRelease(root, SAMPLE_KEYS.crm).start(requests.stream),
        "queue/released_leads",
        requests,
    )
    release = crm.DelayedRelease(root, SAMPLE_KEYS.crm)
    due = [(1, at(seconds=600)), (4, at(seconds=600))]
    assert_rows(release.released.read().select("delivery_id", "released_at"), due)
    for _ in range(2):
        release.drain()
    assert_rows(
        release.released.read().select("delivery_id", "released_at"),
        [*due, (2, at(seconds=601)), (3, at(seconds=1200))],
    )


def test_heartbeat_releases_messages_on_idle_stream(spark, root):
    requests = make_crm_backfill(
        spark, [crm_request(1, at(days=-3650), lead_event("a"))]
    )
    requests.deliver_next()
    release = crm.DelayedRelease(root, SAMPLE_KEYS.crm)
    query = release.start(
        requests.stream, {"processingTime": "1 second"}, heartbeat=True
    )
    try:
        deadline = time.monotonic() + 120
        while (
            release.released.read().isEmpty()
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert_rows(release.released.read().select("delivery_id"), [(1,)])


def test_all_accepted_requests_are_eventually_released(spark, odd):
    released = queries.stream_crm_delayed_release(spark, odd)
    assert released.filter("released_at >= due_at").count() == released.count()
    assert_matches_sql(
        released.drop("released_at"),
        "SELECT delivery_id, lead_id, source_file, due_at "
        f"FROM ({build_statement('crm_webhook_ingest')}) "
        "WHERE outcome = 'accepted'",
        odd,
    )
