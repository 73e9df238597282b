"""Looking up who owns a lead. Owner documents usually appear a day after their lead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.functions.times import add_seconds
from funnel_analytics.operators.joins import salted_join
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.sources.scratch import materialize

OWNER_FIELDS = ["lead_owner", "lead_email", "funnel"]

# Ten minutes, one hour, six hours, one day, two days and one week.
LOOKUP_DELAYS = (600, 3600, 21600, 86400, 172800, 604800)


def get_latest_owners(owners: DataFrame) -> DataFrame:
    """Each lead's newest owner document. A version replaces earlier ones whole."""
    return latest_per_key(owners, ["lead_id"], ["available_at"]).drop("available_at")


def with_latest_owner(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """The leads with the owner fields of their newest document in place of the stored ones."""
    return leads.drop(*OWNER_FIELDS).join(get_latest_owners(owners), "lead_id", "left")


def join_owners_as_of(leads: DataFrame, owners: DataFrame, at: str) -> DataFrame:
    """Add to `leads`, one row per lead, the owner fields readable at time `at`; null if none."""
    asked = leads.select("lead_id", at)
    versions = salted_join(
        owners.distinct(), asked, "lead_id", "inner", spread_by="available_at"
    )
    readable = versions.filter(F.col("available_at") <= F.col(at))
    return leads.join(get_latest_owners(readable.drop(at)), "lead_id", "left")


def compute_owner_coverage(leads: DataFrame) -> DataFrame:
    """One row: how many leads have neither owner nor email, which means the lookup missed them."""
    missed = null_if_empty("lead_owner").isNull() & null_if_empty("lead_email").isNull()
    totals = leads.agg(F.count("*").alias("leads"), F.count_if(missed).alias("missing"))
    return totals.withColumn("share", F.try_divide("missing", "leads"))


def compute_lookup_delay_curve(
    arrivals: DataFrame,
    owners: DataFrame,
    stored: DataFrame,
    delays: Sequence[int] = LOOKUP_DELAYS,
) -> DataFrame:
    """The share of new leads that would get an owner if the lookup waited each of the `delays`.

    `arrivals` has a `lead_id` and `received_at` per accepted request.
    """
    first_seen = materialize(
        arrivals.groupBy("lead_id")
        .agg(F.min("received_at").alias("arrived_at"))
        .join(stored, "lead_id", "left_anti"),
        "new-leads",
    )
    versions = owners.select(
        "lead_id",
        "available_at",
        null_if_empty("lead_owner").isNotNull().alias("owned"),
    ).join(first_seen, "lead_id")

    def owned_after(delay: int) -> Column:
        readable = F.col("available_at") <= add_seconds("arrived_at", delay)
        return F.max_by("owned", F.when(readable, F.col("available_at"))).alias(
            f"owned_{delay}"
        )

    points = (
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("leads"),
            F.count_if(f"owned_{delay}").alias("with_owner"),
        )
        for delay in delays
    )
    # An inner join can be split on a lead with many versions; the union keeps leads without any.
    return (
        versions.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("lead_id")
        .agg(*(owned_after(delay) for delay in delays))
        .agg(F.array(*points).alias("points"))
        .select(F.inline("points"))
        .withColumn("share", F.try_divide("with_owner", "leads"))
    )
