"""Redrive dead letters, retrying once for each refetched body that lands on their raw path.

A hot lead can have many dead letters and many refetches. To avoid a many-to-many join, attempts
are derived from the cumulative refetch count at a few cutoff points per message.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import DAY_SECONDS, to_epoch_micros, add_seconds
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.leads.messages import EVENT_FIELDS, with_lead_fields
from funnel_analytics.leads.owners import OWNER_FIELDS, join_owners_as_of
from funnel_analytics.operators.joins import salted_join
from funnel_analytics.operators.timeline import join_as_of
from funnel_analytics.sources.scratch import materialize, tidy_scratch
from funnel_analytics.webhooks.landing import LEAD_DELAY_SECONDS

# Message retention period, measured from the arrival of the request.
RETENTION_SECONDS = 14 * DAY_SECONDS

_MAX_DELIVERY_ID = 2**63 - 1


def redrive_dead_letters(
    store: LeadStore,
    refetches: DataFrame,
    owners: DataFrame,
    as_of: datetime | None = None,
    delay_seconds: int = LEAD_DELAY_SECONDS,
) -> None:
    """Retry dead letters against `refetches` up to `as_of` (None: all) and store recovered leads.

    Attempts are ordered by `landed_at`, `refetch_id` and `delivery_id`. An attempt resolves its
    message as 'skipped' if the lead is already stored, or as 'written' if the body is valid. Each
    message's last attempt is persisted, so it is safe to pass all refetches on every run.
    """
    cutoff = add_seconds("due_at", RETENTION_SECONDS - delay_seconds)
    if as_of is not None:
        cutoff = F.least(cutoff, F.timestamp_micros(F.lit(to_epoch_micros(as_of))))
    with tidy_scratch(store.root.spark):
        dead_letters = (
            store.open_dead_letters()
            .withColumn("until", cutoff)
            .filter("finished_at < until")
        )
        messages = materialize(store.with_stored_flag(dead_letters), "dead-letters")
        paths = messages.select("source_file").distinct()
        matched_refetches = salted_join(
            refetches, paths, "source_file", "inner", "refetch_id"
        )
        parsed_refetches = materialize(
            with_lead_fields(matched_refetches).drop("body"), "repairs"
        )

        recovered = join_owners_as_of(
            _get_first_successful_attempts(messages, parsed_refetches),
            owners,
            "processed_at",
        )
        lead = F.struct("lead_id", *EVENT_FIELDS, *OWNER_FIELDS, "processed_at").alias(
            "lead"
        )
        recovered = recovered.select(
            "lead_id", lead, "winning_refetch", "winning_delivery"
        )
        candidates = salted_join(messages, recovered, "lead_id", "left", "delivery_id")
        candidates = materialize(candidates, "redriven")
        outcomes = _resolve_outcomes(
            candidates.join(
                _count_attempts(candidates, parsed_refetches), "delivery_id"
            )
        )
        store.redrives.append(
            outcomes.withColumn("alert", F.lit(store.alerts)), skip_empty=True
        )
    store.publish()


def _get_first_successful_attempts(
    messages: DataFrame, refetches: DataFrame
) -> DataFrame:
    """Return the first successful attempt and its event fields for each lead not yet stored."""
    # Negate the timestamps so the backward as-of join matches forward in time.
    valid_refetches = refetches.filter(F.isnull("failure")).select(
        "source_file",
        (-F.unix_micros("landed_at")).alias("at"),
        F.struct("landed_at", "refetch_id", *EVENT_FIELDS).alias("repair"),
    )
    probes = messages.filter("NOT stored").withColumn(
        "at", -F.unix_micros("finished_at") - 1
    )
    return (
        join_as_of(probes, valid_refetches, ["source_file"], "at", {"repair": F.min})
        .filter(F.col("repair.landed_at") <= F.col("until"))
        .groupBy("lead_id")
        .agg(F.min(F.struct("repair", "delivery_id")).alias("first"))
        .select("lead_id", "first.repair.*", "first.delivery_id")
        .toDF(
            "lead_id",
            "processed_at",
            "winning_refetch",
            *EVENT_FIELDS,
            "winning_delivery",
        )
    )


def _count_attempts(messages: DataFrame, refetches: DataFrame) -> DataFrame:
    """Count each message's `possible` attempts and those `ahead` of the lead's first success.

    Also returns the time of the last possible attempt as `last_try_at`.
    """

    def build_sort_key(
        time: Column | str, refetch_id: Column | str, tiebreaker: Column
    ) -> Column:
        key = F.struct(time, refetch_id, tiebreaker)
        return key.cast("struct<time timestamp, refetch_id long, side int>")

    def build_upper_bound(time_col: str) -> Column:
        return build_sort_key(time_col, F.lit(_MAX_DELIVERY_ID), F.lit(1))

    # On the winning refetch, messages with a smaller delivery id sort before the winning message.
    tiebreaker = F.when(F.col("delivery_id") < F.col("winning_delivery"), 1).otherwise(
        -1
    )
    success_key = build_sort_key("lead.processed_at", "winning_refetch", tiebreaker)
    cutoffs = F.array(
        build_upper_bound("finished_at"), build_upper_bound("until"), success_key
    )
    probes = messages.select(
        "source_file", "delivery_id", F.posexplode(cutoffs).alias("nth", "at")
    )
    refetch_key = build_sort_key("landed_at", "refetch_id", F.lit(0))
    refetch_events = refetches.withColumns({"at": refetch_key, "n": F.lit(1)})

    def value_at(cutoff_index: int, column: str) -> Column:
        return F.max(F.when(F.col("nth") == cutoff_index, F.col(column)))

    return (
        join_as_of(
            probes,
            refetch_events,
            ["source_file"],
            "at",
            {"n": F.sum, "landed_at": F.max},
        )
        .fillna(0, "n")
        .groupBy("delivery_id")
        .agg(
            (value_at(1, "n") - value_at(0, "n")).alias("possible"),
            value_at(1, "landed_at").alias("last_try_at"),
            F.greatest(value_at(2, "n") - value_at(0, "n"), F.lit(0)).alias("ahead"),
        )
    )


def _resolve_outcomes(messages: DataFrame) -> DataFrame:
    is_resolved = F.col("stored") | (
        F.isnotnull("lead") & (F.col("ahead") < F.col("possible"))
    )
    writes_lead = F.col("delivery_id") == F.col("winning_delivery")
    attempt_count = F.when(is_resolved, F.col("ahead") + 1).otherwise(F.col("possible"))
    return messages.filter("possible > 0").select(
        "delivery_id",
        F.when(writes_lead, "written")
        .when(is_resolved, "skipped")
        .otherwise("dead_letter")
        .alias("outcome"),
        (F.col("redrives") + attempt_count).cast("int").alias("redrives"),
        F.when(~is_resolved, F.col("last_try_at")).alias("last_try_at"),
        F.when(writes_lead, F.col("lead")).alias("lead"),
    )
