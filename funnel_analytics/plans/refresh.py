"""End-to-end refresh from webhook requests and raw files to six processed tables and seven marts.

Every step either inserts only missing rows or replaces a table atomically, so an interrupted
run can be completed by repeating the same call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.bookings.transform import rebuild_bookings
from funnel_analytics.functions.documents import with_document
from funnel_analytics.leads import current
from funnel_analytics.leads.enrichment import LeadStore, enrich_from_queue
from funnel_analytics.leads.events import extract_lead_events
from funnel_analytics.marts.rebuild import STANDARD_MARTS, rebuild_marts
from funnel_analytics.marts.volume import daily_bookings
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.catalog import Catalog
from funnel_analytics.sources.data_root import REBUILT_TABLES, DataRoot
from funnel_analytics.sources.raw_files import RebuildResult, overlay_landed_files
from funnel_analytics.spend.pull import landed_reports_table
from funnel_analytics.spend.transform import rebuild_spend
from funnel_analytics.video.combined_pull import read_pulled_event_files
from funnel_analytics.video.pull import read_landed_event_files
from funnel_analytics.video.snapshots import read_snapshots
from funnel_analytics.video.transform import rebuild_video_tables
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import BOOKING, CRM, SigningKeys


@dataclass(frozen=True)
class RefreshInputs:
    """Inputs from outside the data root. `leads` holds historical leads that predate the root."""

    booking_deliveries: DataFrame
    crm_deliveries: DataFrame
    booking_files: DataFrame
    spend_files: DataFrame
    video_files: DataFrame
    channel_map: DataFrame
    lead_owners: DataFrame
    leads: DataFrame

    @classmethod
    def load(cls, read_table: Callable[[str], DataFrame]) -> RefreshInputs:
        """Load each input by calling `read_table` with its field name."""
        return cls(*(read_table(field.name) for field in fields(cls)))


def refresh_all(
    root: DataRoot,
    inputs: RefreshInputs,
    signing_keys: SigningKeys,
    as_of: datetime | None = None,
    require_signature: bool = True,
    enable_alerts: bool = True,
) -> DataFrame:
    """Run all jobs, concurrently where they are independent, and return the mart status rows."""

    def refresh_bookings_and_spend() -> None:
        landing.ingest_bookings(
            root, inputs.booking_deliveries, signing_keys.booking, require_signature
        )
        rebuild_bookings_and_spend(
            root, inputs.booking_files, inputs.spend_files, inputs.channel_map
        )

    def refresh_leads() -> None:
        store = LeadStore(root, enable_alerts)
        store.import_history(inputs.leads)
        landing.ingest_crm(
            root, inputs.crm_deliveries, signing_keys.crm, require_signature
        )
        enrich_queued_leads(store, inputs.lead_owners, as_of)

    run_concurrently(
        root.spark,
        refresh_bookings_and_spend,
        refresh_leads,
        lambda: rebuild_video(root, inputs.video_files),
    )
    steps = (
        partial(step, root)
        for step in (rebuild_stored_marts, register_processed_tables)
    )
    return run_concurrently(root.spark, *steps)[0]


def rebuild_bookings_and_spend(
    root: DataRoot,
    booking_files: DataFrame,
    spend_files: DataFrame,
    channel_map: DataFrame,
) -> list[RebuildResult]:
    """Rebuild the bookings and spend tables from the given raw files and the landed files."""
    booking_files = overlay_landed_files(
        booking_files, landing.read_raw_layer(root, BOOKING)
    )
    spend_files = overlay_landed_files(spend_files, landed_reports_table(root).read())
    return run_concurrently(
        root.spark,
        lambda: rebuild_bookings(root, booking_files, channel_map),
        lambda: rebuild_spend(root, spend_files),
    )


def rebuild_video(root: DataRoot, video_files: DataFrame) -> list[RebuildResult]:
    """Rebuild the video tables from the given raw files and the files landed by the pulls."""
    event_files = read_landed_event_files(root).union(read_pulled_event_files(root))
    landed_files = (
        read_snapshots(root).select(schemas.FILES_SCHEMA.names).union(event_files)
    )
    return rebuild_video_tables(root, overlay_landed_files(video_files, landed_files))


def enrich_queued_leads(
    store: LeadStore, owners: DataFrame, as_of: datetime | None = None
) -> None:
    """Process the lead messages that the CRM job has queued under the store's data root."""
    messages = landing.lead_messages(store.root)
    bodies_table = landing.raw_bodies_table(store.root, CRM)
    enrich_from_queue(store, messages, bodies_table.read_days, owners, as_of)


def merge_landed_changes(root: DataRoot, publish: bool = True) -> DataFrame | None:
    """Merge all landed CRM events into the current leads using `merge_changes`."""
    parsed_df = with_document(landing.raw_bodies_table(root, CRM).read(), CRM.schema)
    return current.merge_changes(
        root, root.leads().read(), extract_lead_events(parsed_df), publish
    )


def refresh_current_leads(
    store: LeadStore,
    deliveries: DataFrame,
    owners: DataFrame,
    signing_key: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Ingest new leads, merge CRM changes, backfill late owners and return the current leads."""
    landing.ingest_crm(store.root, deliveries, signing_key)
    enrich_queued_leads(store, owners, as_of)
    merge_landed_changes(store.root, publish=False)
    current.backfill_owners(store.root, store.leads.read(), owners, report_changes=True)
    return current.current_leads(store.root).read()


def register_processed_tables(root: DataRoot) -> None:
    """Register each processed table in the catalog with its current schema."""
    catalog = Catalog(root)
    snapshot_steps = (
        partial(catalog.register_snapshot, name, root.processed(name))
        for name in REBUILT_TABLES
    )
    leads_step = partial(
        catalog.register_folder, "leads", root.leads().folder.path, schemas.LEADS_SCHEMA
    )
    run_concurrently(root.spark, leads_step, *snapshot_steps)


def profile_processed_tables(root: DataRoot) -> DataFrame:
    """Profile the registered tables, omitting all-null columns of tables with no fixed schema."""
    catalog = Catalog(root)
    names = [name for name in (*REBUILT_TABLES, "leads") if catalog.has(name)]
    dynamic_schema_tables = [
        name for name, schema in REBUILT_TABLES.items() if schema is None
    ]
    is_unused = F.col("table_name").isin(dynamic_schema_tables) & (
        F.col("null_count") == F.col("row_count")
    )
    return catalog.profile(names).filter(~is_unused)


def rebuild_stored_marts(
    root: DataRoot, names: Iterable[str] = STANDARD_MARTS
) -> DataFrame:
    """Rebuild the named standard marts from the root's processed tables."""
    tables = {name: root.processed(name).read() for name in ("bookings", "spend")}
    marts = {name: STANDARD_MARTS[name] for name in names}
    # Three marts share these counts (one row per day and source); each plan reuses the cache.
    with cached(daily_bookings(tables["bookings"])):
        return rebuild_marts(root, {**tables, "leads": root.leads().read()}, marts)
