"""Scheduled jobs that pull spend and video data and rebuild the downstream tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.functions.text import quote_identifier
from funnel_analytics.plans.refresh import rebuild_video
from funnel_analytics.session import run_concurrently
from funnel_analytics.sources.catalog import Catalog
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.raw_files import RebuildResult
from funnel_analytics.sources.tables import empty_dataframe
from funnel_analytics.spend.pull import landed_reports_table, pull_reports
from funnel_analytics.spend.transform import rebuild_spend
from funnel_analytics.video.combined_pull import PAGES_PER_PULL, run_combined_pull

INPUTS = (
    "spend_polls",
    "spend_files",
    "snapshot_answers",
    "video_pages",
    "tracked_media",
)

# Columns summed per source file to produce a control total.
_SUM_COLUMNS = {
    "spend": ["spend"],
    "media_metadata": ["duration"],
    "media_engagement": ["play_count", "stats.play_count"],
    "video_events": [],
}


def pull_and_rebuild(
    root: DataRoot,
    polls: DataFrame,
    published_reports: DataFrame,
    snapshot_responses: DataFrame,
    pages: DataFrame,
    tracked_media: DataFrame,
    page_limit: int = PAGES_PER_PULL,
) -> DataFrame:
    """Pull spend and video data, then rebuild and register four tables from landed files only.

    Returns one summary row per landed file. The call is safe to repeat, and rerunning it completes
    an interrupted run.
    """

    def refresh_spend() -> list[RebuildResult]:
        pull_reports(root, polls, published_reports)
        return [
            rebuild_spend(
                root,
                landed_reports_table(root).read().select(schemas.FILES_SCHEMA.names),
            )
        ]

    def refresh_video() -> list[RebuildResult]:
        run_combined_pull(root, snapshot_responses, pages, tracked_media, page_limit)
        return rebuild_video(root, empty_dataframe(root.spark, schemas.FILES_SCHEMA))

    rebuilds = sum(run_concurrently(root.spark, refresh_spend, refresh_video), [])
    catalog = Catalog(root)
    for rebuild in rebuilds:
        catalog.register_snapshot(
            rebuild.table_name, root.processed(rebuild.table_name)
        )
    return reduce(DataFrame.union, map(_summarize_per_file, rebuilds))


def _summarize_per_file(rebuild: RebuildResult) -> DataFrame:
    def cast_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(quote_identifier(name))
            if name in rebuild.rows.columns
            else F.lit(None)
        ).try_cast(data_type)

    sums = (
        F.sum(cast_or_null(name, "double")) for name in _SUM_COLUMNS[rebuild.table_name]
    )
    total = reduce(
        lambda acc, x: F.coalesce(acc + x, acc, x), sums, F.lit(None).cast("double")
    )
    viewed_at = F.when(
        F.lit(rebuild.table_name == "video_events"),
        cast_or_null("received_at", "timestamp"),
    )
    row_stats_df = rebuild.rows.groupBy("source_file").agg(
        F.count("*").alias("rows_written"),
        total.alias("total"),
        F.max(viewed_at).alias("newest_view"),
    )
    file_status_df = rebuild.verdicts.groupBy("source_file").agg(
        F.lit(rebuild.table_name).alias("table_name"),
        F.max(F.col("verdict") != "ok").alias("skipped"),
    )
    return file_status_df.join(row_stats_df, "source_file", "left").fillna(
        0, "rows_written"
    )
