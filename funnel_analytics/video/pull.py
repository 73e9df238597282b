"""Incremental ingestion of view events for the video pull, using one cursor per media.

A pull fetches events newest first, so its newest event is always ingested. The cursor is therefore
a running maximum over a media's pulls, and any number of pulls can be applied in one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnel_analytics import schemas
from funnel_analytics.functions.paths import build_events_path
from funnel_analytics.functions.times import JSON_TIME_FORMAT, utc_date
from funnel_analytics.operators.joins import hot_keys, range_partitioned_join
from funnel_analytics.operators.ranking import contenders, top_n_per_small_group
from funnel_analytics.schemas import DATE, HTTP_OK, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import tidy_scratch
from funnel_analytics.sources.tables import BatchTable

# Each pull requests at most ten pages of 100 events per media.
EVENTS_PER_PULL = 1000

PULL_KEY = ["media_id", "pulled_at"]
_LANDED_EVENTS_SCHEMA = StructType(
    [
        *schemas.VIDEO_FEED_SCHEMA,
        *struct(cursor_after=TIMESTAMP, recovered_for=STRING, dt=DATE),
    ]
)
_CURSORS_SCHEMA = struct(
    media_id=STRING, cursor_at=TIMESTAMP, last_landed_at=TIMESTAMP, events=LONG
)


def newest_first() -> list[Column]:
    """Return the sort order that the provider uses for events."""
    return [F.desc_nulls_last("received_at"), F.asc_nulls_last("event_key")]


def summarize_pulls(feed: DataFrame) -> DataFrame:
    """Return a `failed` flag, `newest` event time and `listed` row count per media and pull."""
    return feed.groupBy(PULL_KEY).agg(
        F.max(F.col("http_status") != HTTP_OK).alias("failed"),
        F.max("received_at").alias("newest"),
        F.count("*").alias("listed"),
    )


def advance_cursors(pulls: DataFrame) -> DataFrame:
    """Add `cursor_before` and `cursor_after` to each pull, given its media's initial `cursor_at`."""
    media_window = Window.partitionBy("media_id").orderBy("pulled_at")
    high_watermark = F.max(F.when(~F.col("failed"), F.col("newest")))
    preceding_window = media_window.rowsBetween(Window.unboundedPreceding, -1)
    return pulls.withColumns(
        {
            "cursor_before": F.greatest(
                "cursor_at", high_watermark.over(preceding_window)
            ),
            "cursor_after": F.greatest("cursor_at", high_watermark.over(media_window)),
        }
    )


def is_new() -> Column:
    """Check whether an event is later than its pull's cursor. True if either timestamp is null."""
    return F.coalesce(F.col("received_at") > F.col("cursor_before"), F.lit(True))


def select_events_to_land(
    feed: DataFrame, pulls: DataFrame, limit: int | None
) -> DataFrame:
    """Return the feed rows to ingest, with their pull's `cursor_after`.

    `limit` caps the events per pull; None disables the cap. Each Spark partition holds only a few
    pull dates (`dt`), so the result can be written without another shuffle.
    """
    output_columns = [*feed.columns, "cursor_after", "dt"]
    pulls = pulls.filter("NOT failed").select(
        *PULL_KEY, "cursor_before", "cursor_after"
    )
    if limit is None:
        return _rebalance_by_pull_date(
            feed.join(pulls, PULL_KEY).filter(is_new())
        ).select(output_columns)
    hot_pulls = hot_keys(feed, PULL_KEY)
    # Events with a null timestamp are always new, so rank them separately until the cursor is known.
    ranking_keys = [*PULL_KEY, F.isnull("received_at")]
    hot_events = feed.join(hot_pulls, PULL_KEY, "left_semi")
    hot_events = contenders(
        hot_events, ranking_keys, newest_first(), limit, spread_by="event_key"
    )
    feed = feed.join(hot_pulls, PULL_KEY, "left_anti").unionByName(hot_events)
    join_keys = ["dt", *PULL_KEY]
    new_events = range_partitioned_join(
        _with_pull_date(feed), _with_pull_date(pulls), join_keys
    ).filter(is_new())
    return top_n_per_small_group(
        new_events, join_keys, newest_first(), limit, rank="place"
    ).select(output_columns)


def _with_pull_date(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", utc_date("pulled_at"))


def _rebalance_by_pull_date(df: DataFrame) -> DataFrame:
    return _with_pull_date(df).hint("rebalance", "dt")


def landed_events_table(root: DataRoot) -> BatchTable:
    """Return the table of ingested events with all their fields, partitioned by pull date.

    Partitioning by media would create millions of small files, so each date's files are sorted by
    media instead.
    """
    return root.batches("raw/video_events", _LANDED_EVENTS_SCHEMA, partition_by=["dt"])


def read_landed_event_files(root: DataRoot) -> DataFrame:
    """Read the ingested events as `(source_file, body)` rows for the events transform.

    Each event becomes a single-element JSON array under its pull's path, which avoids collecting
    an entire pull into one row.
    """
    event = F.struct(*schemas.VIDEO_FEED_SCHEMA.names).dropFields(
        "pulled_at", "http_status"
    )
    # JSON has no NaN, and serializing it as a string would make the whole column a string column.
    event = event.withField("percent_viewed", F.nanvl("percent_viewed", F.lit(None)))
    body = F.to_json(F.array(event), JSON_TIME_FORMAT)
    return (
        landed_events_table(root)
        .read()
        .select(build_events_path(), body)
        .toDF(*schemas.FILES_SCHEMA.names)
    )


class EventStore:
    """Storage for ingested view events and their cursors, shared by the batch and streaming jobs.

    Cursors are derived from events that are already stored, so they can never get ahead of the
    data. If a job fails between the two writes, the cursors are reconciled before the next pull.
    """

    def __init__(
        self,
        root: DataRoot,
        tracked_media: DataFrame,
        limit: int | None = EVENTS_PER_PULL,
    ) -> None:
        if limit is not None and limit < 1:
            raise ValueError("a pull must be allowed at least one event")
        self.root = root
        self.events = landed_events_table(root)
        self.stored_cursors = root.snapshot("state/video_cursors", _CURSORS_SCHEMA)
        self.tracked_media = tracked_media
        self.limit = limit

    def cursors(self) -> DataFrame:
        """Return each tracked media's cursor, last pull that ingested events, and `events` count."""
        stored = self.stored_cursors.read().withColumnRenamed("cursor_at", "stored_at")
        return (
            self.tracked_media.join(stored, "media_id", "left")
            .withColumn("cursor_at", F.greatest("cursor_at", "stored_at"))
            .select(_CURSORS_SCHEMA.names)
        )

    def land(self, feed: DataFrame, label: str | None = None) -> None:
        """Ingest the pulls in `feed`, skipping those already applied by an earlier run."""
        self._catch_up()
        is_applied = F.coalesce(
            F.col("pulled_at") <= F.col("last_landed_at"), F.lit(False)
        )
        pulls = advance_cursors(
            summarize_pulls(feed).join(self.cursors(), "media_id").filter(~is_applied)
        )
        with tidy_scratch(self.root.spark):
            self._write(select_events_to_land(feed, pulls, self.limit), label)
        self._catch_up()

    def append(self, events: DataFrame, label: str | None = None) -> None:
        """Append feed rows as a single batch, skipping the batch if it is empty."""
        self._write(_rebalance_by_pull_date(events), label)

    def _write(self, partitioned_events: DataFrame, label: str | None) -> None:
        sorted_events = partitioned_events.to(
            _LANDED_EVENTS_SCHEMA
        ).sortWithinPartitions("dt", "media_id")
        self.events.append(sorted_events, label, skip_empty=True)

    def _catch_up(self) -> None:
        def merge_cursor_updates(events: DataFrame) -> DataFrame:
            pulled_events = events.filter(F.isnull("recovered_for"))
            updates = pulled_events.select(
                "media_id", "cursor_after", "pulled_at", F.lit(1)
            )
            return (
                self.stored_cursors.read()
                .union(updates)
                .groupBy("media_id")
                .agg(F.max("cursor_at"), F.max("last_landed_at"), F.sum("events"))
                .toDF(*_CURSORS_SCHEMA.names)
            )

        self.stored_cursors.follow(self.events, merge_cursor_updates)


def pull_events(
    root: DataRoot,
    feed: DataFrame,
    tracked_media: DataFrame,
    limit: int | None = EVENTS_PER_PULL,
) -> DataFrame:
    """Ingest new events and return each tracked media's pull counts, event count and cursor."""
    store = EventStore(root, tracked_media, limit)
    store.land(feed)
    pull_counts = summarize_pulls(feed).groupBy("media_id")
    pull_counts = pull_counts.agg(
        F.count("*").alias("pulls"), F.count_if("failed").alias("failed_pulls")
    )
    return (
        store.cursors()
        .withColumnRenamed("events", "new_event_count")
        .join(pull_counts, "media_id", "left")
        .select("media_id", "pulls", "failed_pulls", "new_event_count", "cursor_at")
        .fillna(0)
    )
