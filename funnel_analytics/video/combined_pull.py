"""Combined video pull: ingest a media's metadata, then its engagement, then its paginated events.

An invalid response aborts only that pull. Snapshots already landed are kept, no events are landed
and the cursor does not advance, so the next pull catches up.

Whether a pull reaches an invalid page depends on the cursor, and therefore on all earlier pulls. To
replay many pulls at once, each is first reduced to a small summary of its effect on any cursor.
Only these summaries are folded in order per media; the events are never collected across pulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import keys_of
from funnel_analytics.functions.paths import build_events_path
from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.functions.times import utc_date
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.schemas import DATE, INT, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize, tidy_scratch
from funnel_analytics.sources.tables import BatchTable, DailyTable, SnapshotTable
from funnel_analytics.video.pages import PAGE_KEY, PAGE_SIZE, parse_pages
from funnel_analytics.video.pull import PULL_KEY
from funnel_analytics.video.snapshots import (
    failed_snapshot_kind,
    validate_responses,
    land_validated_pulls,
)

PAGES_PER_PULL = 10

_EVENT_FILES_SCHEMA = struct(media_id=STRING, pulled_at=TIMESTAMP, body=STRING, dt=DATE)
_RECOVERED_EVENTS_SCHEMA = struct(
    media_id=STRING,
    event_key=STRING,
    pulled_at=TIMESTAMP,
    page=INT,
    pos=INT,
    received_at=TIMESTAMP,
    reason=STRING,
    body=STRING,
    dt=DATE,
)
_PULL_LOG_SCHEMA = struct(
    media_id=STRING,
    pulled_at=TIMESTAMP,
    failed_at=STRING,
    new_event_count=LONG,
    event_fields=STRING,
    cursor_after=TIMESTAMP,
)
_CURSORS_SCHEMA = struct(
    media_id=STRING, last_pull_at=TIMESTAMP, stored_cursor=TIMESTAMP
)


def pulled_events_table(root: DataRoot) -> DailyTable:
    """Return the table holding one raw JSON array of new events for each pull that found any."""
    return root.daily("raw/video_event_lists", _EVENT_FILES_SCHEMA, PULL_KEY)


def recovered_events_table(root: DataRoot) -> DailyTable:
    """Return the table of missed events landed by recovery, with their position and `reason`."""
    return root.daily(
        "raw/video_recovered_events",
        _RECOVERED_EVENTS_SCHEMA,
        ["media_id", "event_key"],
    )


def read_pulled_event_files(root: DataRoot) -> DataFrame:
    """Return raw files for the events transform: one per pull and per page with recovered events."""
    sorted_bodies = F.sort_array(F.collect_list(F.struct("pos", "body")))["body"]
    pages = recovered_events_table(root).read().groupBy(*PAGE_KEY, "dt")
    pages = pages.agg(
        F.format_string("[%s]", F.array_join(sorted_bodies, ",")).alias("body")
    )
    files = (
        pulled_events_table(root).read().unionByName(pages, allowMissingColumns=True)
    )
    files = files.withColumn("source_file", build_events_path(F.col("page")))
    return latest_per_key(files, ["source_file"], ["pulled_at"]).select(
        "source_file", "body"
    )


def pull_log_table(root: DataRoot) -> BatchTable:
    """Return the log of each pull's failed stage (`failed_at`), event stats and `cursor_after`."""
    return root.batches("audit/video_pulls", _PULL_LOG_SCHEMA)


def run_combined_pull(
    root: DataRoot,
    responses: DataFrame,
    pages: DataFrame,
    tracked_media: DataFrame,
    page_limit: int = PAGES_PER_PULL,
) -> DataFrame:
    """Process the pulls newer than each tracked media's last pull, and return the pull log."""
    if page_limit < 1:
        raise ValueError("a pull must be allowed at least one page")
    media = tracked_media.join(
        _refresh_cursors(root).read(), "media_id", "left"
    ).select(
        "media_id",
        "last_pull_at",
        F.greatest("cursor_at", "stored_cursor").alias("cursor_at"),
    )

    def filter_unprocessed(df: DataFrame) -> DataFrame:
        is_new = F.coalesce(F.col("pulled_at") > F.col("last_pull_at"), F.lit(True))
        return df.join(media, "media_id").filter(is_new).select(df.columns)

    with tidy_scratch(root.spark):
        listings = _collect_page_events(filter_unprocessed(pages), page_limit)
        pulls = validate_responses(filter_unprocessed(responses)).join(
            listings, PULL_KEY, "full"
        )
        pulls = materialize(pulls, "pulls")
        outcomes = materialize(
            _select_new_events(pulls, _replay(pulls, media)), "pull-outcomes"
        )
        pulls_with_events = outcomes.filter("new_event_count > 0").withColumn(
            "dt", utc_date("pulled_at")
        )
        run_concurrently(
            root.spark,
            lambda: land_validated_pulls(root, pulls),
            lambda: pulled_events_table(root).append_new(pulls_with_events),
        )
        # Cursors are derived from the log, so write it only after the events are persisted.
        pull_log_table(root).append(
            outcomes.select(_PULL_LOG_SCHEMA.names), skip_empty=True
        )
    _refresh_cursors(root)
    return pull_log_table(root).read()


def _refresh_cursors(root: DataRoot) -> SnapshotTable:
    """Update each media's last pull time and cursor from the log, and return the cursor table."""
    cursors = root.snapshot("state/video_pull_cursors", _CURSORS_SCHEMA)

    def merge_cursors(pulls: DataFrame) -> DataFrame:
        combined = cursors.read().union(
            pulls.select("media_id", "pulled_at", "cursor_after")
        )
        return latest_per_key(combined, ["media_id"], ["last_pull_at"])

    cursors.follow(pull_log_table(root), merge_cursors)
    return cursors


def _collect_page_events(pages: DataFrame, page_limit: int) -> DataFrame:
    """Collect each pull's `events`, ignoring the cursor; `ends_well` flags a valid final page."""
    within_limit = F.col("page").between(1, page_limit)
    events_by_page = F.map_from_entries(
        F.collect_list(F.when(within_limit, F.struct("page", "events")))
    )
    ordered_pages = F.transform(
        F.sequence(F.lit(1), F.lit(page_limit)), lambda n: F.col("by_number")[n]
    )
    is_last_page = F.transform(
        "pages", lambda page: page.isNull() | (F.size(page) < PAGE_SIZE)
    )
    last_page = F.coalesce(
        F.nullifzero(F.array_position(is_last_page, True)), F.lit(page_limit)
    ).cast("int")
    return (
        parse_pages(pages)
        .groupBy(PULL_KEY)
        .agg(events_by_page.alias("by_number"))
        .withColumn("pages", prevent_inlining(ordered_pages))
        .select(
            *PULL_KEY,
            F.flatten(F.array_compact(F.slice("pages", 1, last_page))).alias("events"),
            F.get("pages", last_page - 1).isNotNull().alias("ends_well"),
        )
    )


def _cursor_advances() -> Column:
    """Summarize a pull's events as their oldest timestamp and the steps that can advance a cursor.

    Each step records a new running maximum (`newer`) and the running minimum at that point
    (`oldest`). A pull reaches the step only if its cursor is before `oldest`. Events sorted newest
    first produce a single step.
    """

    def accumulate(acc: Column, event_time: Column) -> Column:
        oldest = F.least(acc["oldest"], event_time)
        newest = F.array_max(acc["steps"]["newer"])
        step = F.struct(event_time.alias("newer"), oldest.alias("oldest"))
        is_new_max = F.coalesce(event_time > newest, event_time.isNotNull())
        steps = F.when(is_new_max, F.array_append(acc["steps"], step)).otherwise(
            acc["steps"]
        )
        return F.struct(oldest.alias("oldest"), steps.alias("steps"))

    initial_value = F.struct(F.lit(None), F.array()).cast(
        "struct<oldest timestamp, steps array<struct<newer timestamp, oldest timestamp>>>"
    )
    return F.aggregate("events.received_at", initial_value, accumulate)


def _replay(pulls: DataFrame, media: DataFrame) -> DataFrame:
    """Replay pulls in order, returning whether each `succeeds` and the cursor before and after."""

    def is_successful(pull: Column, cursor: Column) -> Column:
        reaches_cursor = pull["advances"]["oldest"] <= cursor
        return pull["has_snapshots"] & (pull["ends_well"] | reaches_cursor).eqNullSafe(
            True
        )

    def append_next_cursor(cursors: Column, pull: Column) -> Column:
        cursor = F.element_at(cursors, -1)
        steps = pull["advances"]["steps"]
        reached_steps = F.filter(
            steps, lambda step: cursor.isNull() | (step["oldest"] > cursor)
        )
        next_cursor = F.when(
            is_successful(pull, cursor), F.array_max(reached_steps["newer"])
        )
        return F.array_append(cursors, F.coalesce(next_cursor, cursor))

    has_snapshots = failed_snapshot_kind().isNull().alias("has_snapshots")
    summary = F.struct(
        "pulled_at", has_snapshots, "ends_well", _cursor_advances().alias("advances")
    )
    return (
        pulls.groupBy("media_id")
        .agg(F.sort_array(F.collect_list(summary)).alias("pulls"))
        .join(media, "media_id")
        .withColumn(
            "cursors",
            prevent_inlining(
                F.aggregate("pulls", F.array("cursor_at"), append_next_cursor)
            ),
        )
        .select("media_id", "cursors", F.posexplode("pulls").alias("nth", "pull"))
        .withColumn("cursor_before", F.get("cursors", "nth"))
        .select(
            "media_id",
            "pull.pulled_at",
            is_successful(F.col("pull"), F.col("cursor_before")).alias("succeeds"),
            "cursor_before",
            F.get("cursors", F.col("nth") + 1).alias("cursor_after"),
        )
    )


def _select_new_events(pulls: DataFrame, replayed: DataFrame) -> DataFrame:
    is_old = F.transform(
        "events", lambda event: event["received_at"] <= F.col("cursor_before")
    )
    new_event_count = F.coalesce(
        F.nullifzero(F.array_position(is_old, True)) - 1, F.size("events")
    )
    new_events = F.when(
        F.col("succeeds"), F.slice("events.body", 1, new_event_count.cast("int"))
    )
    field_names = F.array_distinct(F.flatten(F.transform("new", keys_of)))
    return (
        pulls.join(replayed, PULL_KEY)
        .withColumn("new", prevent_inlining(F.coalesce(new_events, F.array())))
        .select(
            *PULL_KEY,
            F.coalesce(
                failed_snapshot_kind(), F.when(~F.col("succeeds"), "events")
            ).alias("failed_at"),
            F.size("new").cast("long").alias("new_event_count"),
            F.array_join(F.sort_array(field_names), ",").alias("event_fields"),
            "cursor_after",
            F.format_string("[%s]", F.array_join("new", ",")).alias("body"),
        )
    )
