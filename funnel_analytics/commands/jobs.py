"""Subcommands for the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnel_analytics import schemas
from funnel_analytics.bookings import maintenance
from funnel_analytics.bookings.transform import flatten_bookings
from funnel_analytics.commands.base import RAW_FOLDERS, CommandGroup, Run
from funnel_analytics.leads import current, redrive
from funnel_analytics.models import cancellation, lead_scoring
from funnel_analytics.plans import refresh as steps
from funnel_analytics.plans import scheduled
from funnel_analytics.plans.erasure import deleted_lead_traces
from funnel_analytics.plans.inventory import scan_raw_files
from funnel_analytics.plans.restore import restore_names
from funnel_analytics.sources import drift
from funnel_analytics.sources.raw_files import build_rebuild_report
from funnel_analytics.spend.pull import pull_reports
from funnel_analytics.video.combined_pull import run_combined_pull
from funnel_analytics.video.pull import EventStore, pull_events
from funnel_analytics.video.recovery import recover_lost_events, recover_page_events
from funnel_analytics.video.snapshots import land_snapshots
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import BOOKING, CRM, SigningKeys
from funnel_analytics.webhooks.replay import replay_rejected_requests

COMMANDS = CommandGroup("root", "database")


@COMMANDS.add("input", "booking-key-file", "no-signature-check")
def ingest_bookings(run: Run) -> DataFrame:
    """Verify, classify and ingest booking webhook requests."""
    deliveries = run.table("booking_deliveries")
    options = run.options
    log = landing.ingest_bookings(
        run.root, deliveries, options.booking_key, options.check
    )
    return log.groupBy("outcome").count()


@COMMANDS.add("input", "crm-key-file", "no-signature-check", "delay")
def ingest_crm(run: Run) -> DataFrame:
    """Verify, classify and ingest CRM webhook requests, and enqueue their lead messages."""
    deliveries = run.table("crm_deliveries")
    options = run.options
    log = landing.ingest_crm(
        run.root, deliveries, options.crm_key, options.check, options.delay
    )
    return log.groupBy("outcome").count()


@COMMANDS.add("input", "booking-key-file")
def replay_bookings(run: Run) -> DataFrame:
    """Replay rejected booking requests that were signed with the given alternate key."""
    deliveries = run.table("booking_deliveries")
    key = run.options.booking_key
    return (
        replay_rejected_requests(run.root, BOOKING, deliveries, key)
        .groupBy("outcome", "effect")
        .count()
    )


@COMMANDS.add("input", "crm-key-file", "delay")
def replay_crm(run: Run) -> DataFrame:
    """Replay and enqueue rejected CRM requests that were signed with the given alternate key."""
    deliveries = run.table("crm_deliveries")
    options = run.options
    replayed = replay_rejected_requests(
        run.root, CRM, deliveries, options.crm_key, options.delay
    )
    return replayed.groupBy("outcome", "effect").count()


@COMMANDS.add("input", "as-of", "no-alerts", "owner-folder")
def enrich_leads(run: Run) -> DataFrame:
    """Process the queued lead messages that are due, producing leads, alerts and dead letters."""
    store = run.lead_store()
    steps.enrich_queued_leads(store, run.owners(), run.clock)
    return store.finished().groupBy("outcome").count()


@COMMANDS.add("input", "as-of", "no-alerts", "owner-folder", "delay")
def redrive_dead_letters(run: Run) -> DataFrame:
    """Retry dead-lettered messages using corrected payloads ingested since they failed."""
    store = run.lead_store()
    refetches = run.table("crm_refetches")
    redrive.redrive_dead_letters(
        store, refetches, run.owners(), run.clock, run.options.delay
    )
    return store.redriven().groupBy("outcome").count()


@COMMANDS.add("input", "crm-key-file", "as-of", "no-alerts", "owner-folder")
def refresh_leads(run: Run) -> DataFrame:
    """Refresh current leads from CRM requests: new leads, updates and late-arriving owners."""
    store = run.lead_store()
    deliveries = run.table("crm_deliveries")
    key = run.options.crm_key
    leads = steps.refresh_current_leads(store, deliveries, run.owners(), key, run.clock)
    return leads.groupBy("status_label").count()


@COMMANDS.add("input", "raw-tree")
def pull_spend(run: Run) -> DataFrame:
    """Ingest the spend reports listed in the poll results."""
    polls = pull_reports(run.root, run.table("spend_polls"), run.table("spend_files"))
    return polls.groupBy("status").count()


@COMMANDS.add("input", "pages")
def pull_video(run: Run) -> DataFrame:
    """Ingest metadata, engagement and new events for tracked media from provider responses."""
    tables = map(run.table, ["snapshot_answers", "video_pages", "tracked_media"])
    return (
        run_combined_pull(run.root, *tables, run.options.pages)
        .groupBy("failed_at")
        .count()
    )


@COMMANDS.add("input", "pages")
def pull_and_rebuild(run: Run) -> DataFrame:
    """Run the spend and video pulls, then rebuild their tables from the ingested files."""
    tables = map(run.table, scheduled.INPUTS)
    files = scheduled.pull_and_rebuild(run.root, *tables, run.options.pages)
    return files.groupBy("table_name", "skipped").count()


@COMMANDS.add("input", "limit", "output")
def pull_video_events(run: Run) -> DataFrame:
    """Ingest new view events from the feed for each tracked media item and advance its cursor."""
    feed = run.table("video_feed")
    tracked_media = run.table("tracked_media")
    return pull_events(run.root, feed, tracked_media, run.options.limit or None)


@COMMANDS.add("input", "limit")
def recover_video_events(run: Run) -> DataFrame:
    """Land the feed's events that pull-video-events has lost, without moving a cursor."""
    store = EventStore(run.root, run.table("tracked_media"), run.options.limit or None)
    recover_lost_events(store, run.table("video_feed"))
    return store.events.read().groupBy("recovered_for").count()


@COMMANDS.add("input", "pages")
def recover_video_pages(run: Run) -> DataFrame:
    """Backfill paginated provider events missed by pull-video, without advancing any cursor."""
    tables = map(run.table, ["video_pages", "tracked_media"])
    return (
        recover_page_events(run.root, *tables, run.options.pages)
        .groupBy("reason")
        .count()
    )


@COMMANDS.add("input")
def land_video_snapshots(run: Run) -> None:
    """Ingest metadata and engagement snapshots for each tracked media item."""
    land_snapshots(run.root, run.table("snapshot_answers"), run.table("tracked_media"))


@COMMANDS.add("input", "raw-tree")
def rebuild_bookings_and_spend(run: Run) -> DataFrame:
    """Rebuild the bookings and spend tables from all raw files."""
    tables = map(run.table, ["booking_files", "spend_files", "channel_map"])
    return build_rebuild_report(steps.rebuild_bookings_and_spend(run.root, *tables))


@COMMANDS.add("input", "raw-tree")
def rebuild_video_tables(run: Run) -> DataFrame:
    """Rebuild the metadata, engagement and events tables from all raw files."""
    return build_rebuild_report(
        steps.rebuild_video(run.root, run.table("video_files")), media="media_id"
    )


@COMMANDS.add("output")
def refresh_catalog(run: Run) -> DataFrame:
    """Register the six processed tables in the catalog and profile their columns."""
    steps.register_processed_tables(run.filled_root)
    return steps.profile_processed_tables(run.root)


@COMMANDS.add()
def restore_catalog(run: Run) -> DataFrame:
    """Register all stored tables and marts in the catalog without rebuilding them."""
    return restore_names(run.filled_root)


@COMMANDS.add("marts")
def rebuild_marts(run: Run) -> DataFrame:
    """Rebuild and register the marts."""
    return _require_success(
        steps.rebuild_stored_marts(run.filled_root, run.options.marts)
    )


@COMMANDS.add(
    "input",
    "raw-tree",
    "booking-key-file",
    "crm-key-file",
    "no-signature-check",
    "as-of",
    "no-alerts",
)
def refresh(run: Run) -> DataFrame:
    """Run the full pipeline, from webhook requests and raw files to the marts."""
    options = run.options
    inputs = steps.RefreshInputs.load(run.table)
    keys = SigningKeys(options.booking_key, options.crm_key)
    mart_statuses = steps.refresh_all(
        run.root, inputs, keys, run.clock, options.check, options.alerts
    )
    return _require_success(mart_statuses)


@COMMANDS.add("input", "raw-tree")
def scan_raw(run: Run) -> DataFrame:
    """Build an inventory of the raw files and quarantine the invalid ones."""
    inventory = scan_raw_files(run.root, *map(run.table, RAW_FOLDERS))
    return inventory.groupBy("kind", "verdict").count()


@COMMANDS.add("input", "raw-tree")
def upsert_bookings(run: Run) -> DataFrame:
    """Upsert raw booking events into the bookings table, keeping the latest row per booking."""
    new_rows = flatten_bookings(run.table("booking_files"), run.table("channel_map"))
    merged = maintenance.upsert_bookings(run.root, new_rows, run.table("bookings"))
    return merged.groupBy("change").count()


@COMMANDS.add("input", "output")
def remap_channels(run: Run) -> DataFrame:
    """Apply a corrected channel map to the stored bookings."""
    return maintenance.remap_channels(
        run.root, run.table("channel_map"), run.table("bookings")
    )


@COMMANDS.add("input")
def backfill_owners(run: Run) -> DataFrame:
    """Backfill owner fields on the stored leads by rerunning the owner lookup."""
    stored_leads = run.filled_root.leads().read()
    backfilled = current.backfill_owners(
        run.root, stored_leads, run.table("lead_owners")
    )
    return backfilled.groupBy("filled_fields").count()


@COMMANDS.add()
def merge_lead_changes(run: Run) -> DataFrame:
    """Apply all ingested CRM events to the stored leads."""
    return steps.merge_landed_changes(run.filled_root).groupBy("change").count()


@COMMANDS.add()
def trace_deleted_leads(run: Run) -> DataFrame:
    """Find files that still contain deleted leads and list them in audit/deleted_lead_traces."""
    report = run.filled_root.snapshot("audit/deleted_lead_traces")
    report.replace(deleted_lead_traces(run.filled_root))
    return report.read().groupBy("table_path").sum("row_count")


@COMMANDS.add("folder")
def compact_leads(run: Run) -> None:
    """Compact a directory of small lead files with schema drift into processed/compacted_leads."""
    drift.compact(
        run.options.folder,
        run.root.snapshot("processed/compacted_leads"),
        schemas.LEADS_SCHEMA,
    )


@COMMANDS.add("input", "held-out-from")
def train_models(run: Run) -> None:
    """Train and save the cancellation and lead conversion models."""
    leads, owners, bookings = map(run.table, ["leads", "lead_owners", "bookings"])
    cancellation.train_cancellation_model(run.root, bookings, run.options.held_out_from)
    lead_scoring.train_lead_model(
        run.root, leads, owners, bookings, run.options.held_out_from
    )


@COMMANDS.add("input", "output")
def score_bookings(run: Run) -> DataFrame:
    """Score bookings with the saved cancellation model."""
    return cancellation.score_bookings(run.root, run.table("bookings"))


@COMMANDS.add("input", "output")
def score_leads(run: Run) -> DataFrame:
    """Score leads with the saved conversion model."""
    return lead_scoring.score_leads(
        run.root, run.table("leads"), run.table("lead_owners")
    )


def _require_success(mart_statuses: DataFrame) -> DataFrame:
    failed = [row.mart for row in mart_statuses.filter("status = 'error'").collect()]
    if failed:
        raise SystemExit(
            f"could not rebuild {', '.join(failed)}; the other marts are up to date"
        )
    return mart_statuses
