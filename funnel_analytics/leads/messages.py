"""Retry handling and outcome resolution for delayed, at-least-once lead messages.

A message is first attempted at its due time and retried at fixed intervals on failure. Attempts
are ordered by time, then delivery id. The first successful attempt for a lead writes it, and all
later attempts are skipped. Since success depends only on the raw body visible at the attempt time,
all attempts can be evaluated in parallel rather than sequentially.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import has_key, is_object, with_document
from funnel_analytics.functions.times import add_seconds
from funnel_analytics.leads.events import get_event_field, is_lead_event
from funnel_analytics.leads.owners import OWNER_FIELDS, join_owners_as_of
from funnel_analytics.operators.joins import skew_aware_join, salted_join, salt_bitmask
from funnel_analytics.operators.timeline import join_as_of
from funnel_analytics.schemas import CRM_EVENT_SCHEMA

MESSAGE_COLUMNS = ["delivery_id", "lead_id", "source_file", "dt", "due_at", "attempts"]

EVENT_FIELDS = ["display_name", "status_label", "date_created"]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts before a message is dead-lettered, and the retry interval."""

    max_attempts: int = 3
    interval_seconds: int = 120

    def time_of(self, attempt: Column) -> Column:
        """Return the scheduled time of the given attempt number (1-based)."""
        return add_seconds("due_at", (attempt - 1) * self.interval_seconds)

    def open_attempts(self, as_of_micros: int | None) -> Column:
        """Return a message's remaining attempt numbers that are due by `as_of_micros`."""

        def is_open(attempt: Column) -> Column:
            not_attempted = attempt > F.col("attempts")
            if as_of_micros is None:
                return not_attempted
            return not_attempted & (
                F.unix_micros(self.time_of(attempt)) <= as_of_micros
            )

        return F.filter(F.sequence(F.lit(1), F.lit(self.max_attempts)), is_open)


def with_lead_fields(bodies: DataFrame) -> DataFrame:
    """Parse each CRM `body` and add the `EVENT_FIELDS`, or a `failure` reason if it is invalid."""
    has_invalid_data = get_event_field("data").isNull() & has_key("event", "data")
    failure = F.when(~is_object(), "unreadable_body").when(
        is_lead_event() & has_invalid_data, "data_not_an_object"
    )
    lead = F.when(is_lead_event(), get_event_field("data"))
    columns = {"failure": failure} | {name: lead[name] for name in EVENT_FIELDS}
    return (
        with_document(bodies, CRM_EVENT_SCHEMA)
        .withColumns(columns)
        .drop("json_type", "document")
    )


def evaluate_attempts(
    messages: DataFrame,
    bodies: DataFrame,
    policy: RetryPolicy,
    as_of_micros: int | None,
) -> DataFrame:
    """Return one row per open attempt, with the lead fields it would read or its `failure`.

    An attempt reads its raw path as of the attempt time, so it may see a later request's body.
    Attempts that read the same valid body as the previous open attempt cannot affect the outcome
    and are dropped. `as_of_micros` is in epoch microseconds; None treats every attempt as due.
    """
    body_version = F.struct("received_at", "delivery_id", "failure", *EVENT_FIELDS)
    versions = with_lead_fields(bodies).select(
        "source_file",
        F.col("received_at").alias("tried_at"),
        body_version.alias("seen"),
    )
    attempts = (
        messages.withColumn("attempt", F.explode(policy.open_attempts(as_of_micros)))
        .withColumn("tried_at", policy.time_of(F.col("attempt")))
        .select(
            "source_file", "tried_at", "delivery_id", "lead_id", "attempt", "attempts"
        )
    )
    follows_open_attempt = F.col("attempt") > F.col("attempts") + 1
    is_same_body = F.col("seen.received_at") <= add_seconds(
        "tried_at", -policy.interval_seconds
    )
    is_success = F.isnotnull("seen") & F.isnull("seen.failure")
    evaluated = join_as_of(
        attempts, versions, ["source_file"], "tried_at", {"seen": F.max}
    )
    return evaluated.filter(~(is_success & follows_open_attempt & is_same_body)).select(
        "delivery_id",
        "lead_id",
        "attempt",
        "tried_at",
        F.when(F.isnull("seen"), "missing_body")
        .otherwise(F.col("seen.failure"))
        .alias("failure"),
        *(f"seen.{name}" for name in EVENT_FIELDS),
    )


def get_first_successful_attempts(attempts: DataFrame) -> DataFrame:
    """Return each lead's first successful attempt as `winner`, and its time as `processed_at`.

    Only attempted messages need to be joined to `winner`, so the salt bitmask for that join is
    computed from the attempts.
    """
    success = F.when(
        F.isnull("failure"), F.struct("tried_at", "delivery_id", *EVENT_FIELDS)
    )
    return (
        attempts.groupBy("lead_id")
        .agg(F.min(success).alias("winner"), salt_bitmask("delivery_id"))
        .filter(F.isnotnull("winner"))
        .withColumn("processed_at", F.col("winner.tried_at"))
    )


def filter_available_owners(owners: DataFrame, successes: DataFrame) -> DataFrame:
    """Keep the owner versions available as of each lead's first successful attempt."""
    lookup_times = successes.select("lead_id", F.col("processed_at").alias("asked_at"))
    versions = skew_aware_join(owners, lookup_times, "lead_id", "inner")
    return versions.filter(F.col("available_at") <= F.col("asked_at")).drop("asked_at")


def resolve_message_outcomes(
    messages: DataFrame,
    attempts: DataFrame,
    successes: DataFrame,
    owners: DataFrame,
    policy: RetryPolicy,
    as_of_micros: int | None,
) -> DataFrame:
    """Assign each message an `outcome`: 'written', 'skipped', 'dead_letter' or 'pending'.

    `messages` must have a `stored` flag marking leads that already exist, and `successes` is the
    result of `get_first_successful_attempts(attempts)`. The `attempts` column is updated to the
    number of attempts made so far. Dead letters include a `reason`; written messages include the
    `lead` and its owner `lookup` status.
    """
    if "lookup" not in owners.columns:
        owners = owners.withColumn("lookup", F.lit("found"))
    enriched_successes = join_owners_as_of(successes, owners, "processed_at")
    last_failures = attempts.filter(
        (F.col("attempt") == policy.max_attempts) & F.isnotnull("failure")
    ).select("delivery_id", "failure")

    def is_stored_after(attempt: Column) -> Column:
        """Check whether the lead is stored after this attempt, which completes the message."""
        current_attempt = F.struct(
            policy.time_of(attempt).alias("tried_at"), "delivery_id"
        )
        first_success = F.struct("winner.tried_at", "winner.delivery_id")
        return F.col("stored") | (
            F.isnotnull("winner") & (current_attempt >= first_success)
        )

    attempt_count = F.coalesce(
        "closing_attempt", F.array_max("open_attempts"), "attempts"
    )
    outcome = (
        F.when(F.col("winner.delivery_id") == F.col("delivery_id"), "written")
        .when(F.isnotnull("closing_attempt"), "skipped")
        .when(attempt_count >= policy.max_attempts, "dead_letter")
        .otherwise("pending")
    )
    resolved = (
        salted_join(
            messages, enriched_successes, "lead_id", "left", spread_by="delivery_id"
        )
        .join(last_failures, "delivery_id", "left")
        .withColumn("open_attempts", policy.open_attempts(as_of_micros))
        .withColumn(
            "closing_attempt", F.array_min(F.filter("open_attempts", is_stored_after))
        )
        .withColumns({"attempts": attempt_count, "outcome": outcome})
    )
    outcome = F.col("outcome")
    event_columns = (f"winner.{name}" for name in EVENT_FIELDS)
    lead = F.struct("lead_id", *event_columns, *OWNER_FIELDS, "processed_at")
    return resolved.select(
        *MESSAGE_COLUMNS,
        "outcome",
        F.when(outcome != "pending", policy.time_of(F.col("attempts"))).alias(
            "finished_at"
        ),
        F.when(outcome == "dead_letter", F.col("failure")).alias("reason"),
        F.when(outcome == "written", lead).alias("lead"),
        F.when(outcome == "written", F.coalesce("lookup", F.lit("missing"))).alias(
            "lookup"
        ),
    )
