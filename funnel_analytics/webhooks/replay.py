"""Replay requests that were rejected after a signing key was rotated on one side only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.operators.joins import salted_lookup_join, salt_bitmask
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize, tidy_scratch
from funnel_analytics.sources.tables import DayRange
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import CRM, Provider


def replay_rejected_requests(
    root: DataRoot,
    provider: Provider,
    deliveries: DataFrame,
    alternate_key: str,
    delay_seconds: int = landing.LEAD_DELAY_SECONDS,
) -> DataFrame:
    """Reprocess the requests logged as 'invalid_signature', verifying them with `alternate_key`.

    Bodies land with their original date and timestamp, so the raw layer ends up as if both keys had
    always been valid. Writes and returns a report of each replayed request's `outcome` and its
    `effect` on its raw path: 'added', 'replaced' (an earlier body) or 'superseded' (by a later one).
    """
    rejected = (
        landing.request_log_table(root, provider)
        .read()
        .filter("outcome = 'invalid_signature'")
    )
    deliveries_to_replay = deliveries.join(rejected, "delivery_id", "left_semi")
    if provider is CRM:
        triaged = landing.triage_crm(
            deliveries_to_replay, alternate_key, delay_seconds=delay_seconds
        )
    else:
        triaged = landing.triage_bookings(deliveries_to_replay, alternate_key)

    report = root.snapshot(f"audit/{provider.name}_replay")
    with tidy_scratch(root.spark):
        requests = materialize(triaged, "replayed-requests")
        landing.land_requests(root, provider, requests)
        bodies = landing.raw_bodies_table(root, provider).read_days(DayRange(requests))
        report.replace(_classify_replay_effects(requests, bodies))
    return report.read()


def _classify_replay_effects(requests: DataFrame, bodies: DataFrame) -> DataFrame:
    replayed_ids = requests.select("delivery_id", F.lit(True).alias("replayed"))
    path_summary = (
        bodies.join(replayed_ids, "delivery_id", "left")
        .groupBy("source_file")
        .agg(
            F.max(F.struct("received_at", "delivery_id"))["delivery_id"].alias(
                "winner"
            ),
            F.max(F.isnull("replayed")).alias("landed_before"),
            salt_bitmask("delivery_id"),
        )
    )
    effect = (
        F.when(F.col("delivery_id") != F.col("winner"), "superseded")
        .when(F.col("landed_before"), "replaced")
        .when(~F.col("landed_before"), "added")
    )
    return salted_lookup_join(
        requests, path_summary, "source_file", "left", "delivery_id"
    ).select(
        "provider", "delivery_id", "outcome", "source_file", effect.alias("effect")
    )
