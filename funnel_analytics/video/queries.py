"""Entry points for the video jobs and analyses, each run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.raw_files import filter_valid_files, build_rebuild_report
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.video import (
    audits,
    media,
    pages,
    pull,
    reach,
    recovery,
    transform,
    viewing,
)
from funnel_analytics.video.combined_pull import run_combined_pull


def video_incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest view events for tracked media and return one summary row per media."""
    feed, tracked_media = load_tables(spark, data_dir, "video_feed", "tracked_media")
    return pull.pull_events(DataRoot.scratch(spark, "video-pull"), feed, tracked_media)


def video_combined_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull each tracked media's metadata, engagement, then new events; return one row per pull."""
    tables = load_tables(
        spark, data_dir, "snapshot_answers", "video_pages", "tracked_media"
    )
    return run_combined_pull(DataRoot.scratch(spark, "combined-pull"), *tables)


def video_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw event in the API pages, plus one row per empty or invalid page."""
    return pages.explode_page_events(load_table(spark, data_dir, "video_pages"))


def video_loss_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event pull, backfill missed events and return each ingested event with its origin."""
    feed, tracked_media = load_tables(spark, data_dir, "video_feed", "tracked_media")
    store = pull.EventStore(DataRoot.scratch(spark, "recovery"), tracked_media)
    store.land(feed)
    recovery.recover_lost_events(store, feed)
    return recovery.read_event_origins(store)


def video_pull_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view events that cursor-based ingestion misses, with the reason for each."""
    return audits.find_missed_events(
        *load_tables(spark, data_dir, "video_feed", "tracked_media")
    )


def video_page_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined pull and return the events in the API pages that it never ingests."""
    responses, video_pages = load_tables(
        spark, data_dir, "snapshot_answers", "video_pages"
    )
    root = DataRoot.scratch(spark, "losses")
    tracked_media = load_table(spark, data_dir, "tracked_media")
    run_combined_pull(root, responses, video_pages, tracked_media)
    return audits.lost_page_events(root, video_pages, tracked_media)


def video_page_loss_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined pull, then backfill and return the events that no later pull can ingest."""
    responses, video_pages = load_tables(
        spark, data_dir, "snapshot_answers", "video_pages"
    )
    tracked_media = load_table(spark, data_dir, "tracked_media")
    root = DataRoot.scratch(spark, "page-recovery")
    run_combined_pull(root, responses, video_pages, tracked_media)
    return recovery.recover_page_events(root, video_pages, tracked_media)


def video_cursor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tracked media with no feed rows, failed or over-limit pulls, or a future-dated cursor."""
    return audits.cursor_health(
        *load_tables(spark, data_dir, "video_feed", "tracked_media")
    )


def video_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three video tables from the raw files and return one report row per table."""
    files = load_table(spark, data_dir, "video_files")
    results = transform.rebuild_video_tables(
        DataRoot.scratch(spark, "video-tables"), files
    )
    return build_rebuild_report(results, media="media_id")


def media_metadata_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the metadata table."""
    with cached(
        transform.parse_metadata(load_table(spark, data_dir, "video_files"))
    ) as parsed:
        return transform.store_metadata(
            DataRoot.scratch(spark, "media-metadata"), parsed
        ).rows


def media_engagement_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide engagement table and return its values in long format."""
    files = load_table(spark, data_dir, "video_files")
    parsed = materialize(transform.parse_engagement(files), "engagement")
    transform.store_engagement(DataRoot.scratch(spark, "media-engagement"), parsed)
    return transform.unpivot_engagement(transform.explode_records(parsed))


def video_events_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide events table and return each event's known fields."""
    files = load_table(spark, data_dir, "video_files")
    parsed = materialize(transform.parse_events(files), "events")
    transform.store_events(DataRoot.scratch(spark, "video-events"), parsed)
    return transform.extract_known_event_fields(transform.explode_records(parsed))


def media_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per version of each media's metadata."""
    return media.build_metadata_versions(
        _load_metadata(load_table(spark, data_dir, "video_files"))
    )


def media_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each media from its metadata, engagement and events files."""
    files = load_table(spark, data_dir, "video_files")
    return media.get_latest_media_state(
        _load_metadata(files), _load_engagement(files), _events(files)
    )


def media_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each media's play count between consecutive snapshots."""
    return media.compute_daily_plays(
        _load_engagement(load_table(spark, data_dir, "video_files"))
    )


def video_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed in the video files, and when each appeared."""
    return media.build_field_inventory(load_table(spark, data_dir, "video_files"))


def newest_events_per_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 view events for each media."""
    return viewing.get_latest_events_per_media(
        load_table(spark, data_dir, "video_feed")
    )


def video_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, viewers, watch depth and clicks per media and day."""
    return viewing.compute_daily_engagement(load_table(spark, data_dir, "video_feed"))


def video_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's views into sessions."""
    return viewing.sessionize_views(load_table(spark, data_dir, "video_feed"))


def video_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience retention curve for each media."""
    return viewing.compute_retention_curve(load_table(spark, data_dir, "video_feed"))


def video_click_path_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media's probability of leading to a click, directly or via subsequent videos."""
    return viewing.compute_click_probabilities(
        load_table(spark, data_dir, "video_feed")
    )


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique viewers per media and week, with rollups, from stored sketches."""
    feed = load_table(spark, data_dir, "video_feed")
    return reach.estimate_unique_viewers(
        reach.store_viewer_sketches(DataRoot.scratch(spark, "reach"), feed)
    )


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitors who each account for at least 0.1% of all video traffic."""
    return reach.find_heavy_hitters(load_table(spark, data_dir, "video_feed"))


def _load_metadata(files: DataFrame) -> DataFrame:
    return filter_valid_files(transform.parse_metadata(files))


def _load_engagement(files: DataFrame) -> DataFrame:
    return transform.explode_records(transform.parse_engagement(files))


def _events(files: DataFrame) -> DataFrame:
    return transform.extract_known_event_fields(
        transform.explode_records(transform.parse_events(files))
    )
