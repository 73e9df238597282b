"""Audits of the event pulls: missed events and cursor health per media."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import parse_json_strict
from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.operators.joins import salted_join
from funnel_analytics.operators.ranking import earliest_per_key
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.video.combined_pull import (
    PAGES_PER_PULL,
    pull_log_table,
    pulled_events_table,
    recovered_events_table,
)
from funnel_analytics.video.pages import PAGE_SIZE, explode_page_events
from funnel_analytics.video.pull import (
    EVENTS_PER_PULL,
    PULL_KEY,
    advance_cursors,
    is_new,
    select_events_to_land,
    summarize_pulls,
)


def find_missed_events(
    feed: DataFrame,
    tracked_media: DataFrame,
    limit: int | None = EVENTS_PER_PULL,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the feed events of tracked media that no pull lands, each with a `reason`.

    The reason comes from the first successful pull that lists the event: 'over_limit', older than
    the initial cursor ('before_start') or behind the current cursor ('late'). If no successful pull
    lists it, the reason is 'failed_pull'.

    Pass `among` to check only a subset of events. It must contain every feed row for those events,
    and all of its columns are kept in the result.
    """
    event_keys = ["media_id", "event_key"]
    listings = feed.select(*event_keys, "pulled_at", "received_at")
    among = listings if among is None else among
    listed_count = F.sum("listed").over(Window.partitionBy(PULL_KEY))
    exceeds_limit = F.lit(False) if limit is None else listed_count > limit
    pulls = advance_cursors(summarize_pulls(feed).join(tracked_media, "media_id"))
    pulls = materialize(
        pulls.withColumn("crowded", exceeds_limit).drop("newest", "listed"), "pulls"
    )
    # A pull within the limit lands all of its new events, so only oversized pulls need ranking.
    oversized_pulls = materialize(pulls.filter("crowded"), "crowded-pulls")
    listings_to_rank = listings.join(oversized_pulls, PULL_KEY, "left_semi")
    lands_without_ranking = ~F.col("failed") & ~F.col("crowded") & is_new()
    reason = (
        F.when(F.col("failed"), "failed_pull")
        .when(is_new(), "over_limit")
        .when(F.col("received_at") <= F.col("cursor_at"), "before_start")
        .otherwise("late")
    )
    occurrences = (
        among.filter(F.isnotnull("event_key"))
        .join(pulls, PULL_KEY)
        .select(
            *among.columns,
            "failed",
            reason.alias("reason"),
            lands_without_ranking.alias("lands"),
        )
    )
    return (
        earliest_per_key(
            occurrences,
            event_keys,
            ["failed", "pulled_at"],
            landings=F.count_if("lands"),
        )
        .filter(F.col("landings") == 0)
        .join(
            select_events_to_land(listings_to_rank, oversized_pulls, limit),
            event_keys,
            "left_anti",
        )
        .select(*among.columns, "reason")
    )


def lost_page_events(
    root: DataRoot,
    pages: DataFrame,
    tracked_media: DataFrame,
    page_limit: int = PAGES_PER_PULL,
) -> DataFrame:
    """Return the keyed events on readable pages of logged pulls that have not been landed.

    Each event is reported at its first occurrence, preferring successful pulls. The `reason` is as
    in `find_missed_events`, or 'not_reached' if the pull stopped before the event, at an
    out-of-order old event or a partial page.
    """
    event_keys = ["media_id", "event_key"]
    key_schema = "struct<event_key string>"
    previous_cursor = F.lag("cursor_after").over(
        Window.partitionBy("media_id").orderBy("pulled_at")
    )
    pulls = pull_log_table(root).read().join(tracked_media, "media_id")
    pulls = pulls.withColumns(
        {"cursor_before": previous_cursor, "failed": F.isnotnull("failed_at")}
    )
    exploded_keys = F.inline(parse_json_strict("body", f"array<{key_schema}>"))
    pulled_keys = pulled_events_table(root).read().select("media_id", exploded_keys)
    landed_keys = pulled_keys.union(
        recovered_events_table(root).read().select(event_keys)
    ).distinct()
    reason = (
        F.when(F.col("failed"), "failed_pull")
        .when(F.col("received_at") <= F.col("cursor_at"), "before_start")
        .when(F.col("received_at") <= F.col("cursor_before"), "late")
        .when(F.col("new_event_count") >= page_limit * PAGE_SIZE, "over_limit")
        .otherwise("not_reached")
    )
    position_cols = ["pulled_at", "page", "pos"]
    occurrences = (
        explode_page_events(pages)
        .withColumn(
            "event_key",
            prevent_inlining(parse_json_strict("body", key_schema)["event_key"]),
        )
        .filter(F.isnotnull("event_key"))
        .join(pulls, PULL_KEY)
        .select(
            *event_keys, *position_cols, "received_at", "failed", reason.alias("reason")
        )
    )
    first_occurrences = earliest_per_key(
        occurrences, event_keys, ["failed", *position_cols]
    )
    return first_occurrences.join(landed_keys, event_keys, "left_anti").drop("failed")


def cursor_health(
    feed: DataFrame, tracked_media: DataFrame, limit: int = EVENTS_PER_PULL
) -> DataFrame:
    """Assign each tracked media the first `state` that applies.

    'never_listed': it has no pulls, so its ID may be wrong. 'failing': its latest pull failed.
    'cursor_ahead': its cursor is still in the future, so no events land. 'overflowing': a pull found
    more than `limit` new events, so it should be pulled more often. Otherwise it is 'healthy'.
    """
    pulls = materialize(
        advance_cursors(summarize_pulls(feed).join(tracked_media, "media_id")), "pulls"
    )
    listed_counts = feed.groupBy(*PULL_KEY, "received_at").count()
    new_event_counts = (
        salted_join(
            listed_counts, pulls.filter("NOT failed"), PULL_KEY, "inner", "received_at"
        )
        .filter(is_new())
        .groupBy(PULL_KEY)
        .agg(F.sum("count").alias("new"))
    )
    state = (
        F.when(F.col("pulls") == 0, "never_listed")
        .when(~F.col("last_pull_at").eqNullSafe(F.col("last_success_at")), "failing")
        .when(F.col("blind_pulls") == F.col("pulls"), "cursor_ahead")
        .when(F.col("oversize_pulls") > 0, "overflowing")
        .otherwise("healthy")
    )
    pulls_with_counts = pulls.drop("cursor_at").join(new_event_counts, PULL_KEY, "left")
    return (
        tracked_media.join(pulls_with_counts, "media_id", "left")
        .groupBy("media_id")
        .agg(
            F.count("pulled_at").alias("pulls"),
            F.count_if(F.col("cursor_at") > F.col("pulled_at")).alias("blind_pulls"),
            F.count_if(F.col("new") > limit).alias("oversize_pulls"),
            F.max("pulled_at").alias("last_pull_at"),
            F.max(F.when(~F.col("failed"), F.col("pulled_at"))).alias(
                "last_success_at"
            ),
        )
        .withColumn("state", state)
    )
