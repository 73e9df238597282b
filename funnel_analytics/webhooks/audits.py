"""Audits of webhook redeliveries and signature failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.functions.times import seconds_between
from funnel_analytics.webhooks.triage import accepted


def audit_redeliveries(requests: DataFrame) -> DataFrame:
    """Count redeliveries per provider and day.

    A redelivery that crosses midnight lands on both days, so it is counted in both.

    Bodies are compared by SHA-256, so only digests are shuffled. Duplicates are aggregated per day
    before the window function, so even a heavily redelivered body contributes one row per day.
    """
    daily_counts = (
        accepted(requests)
        .groupBy("provider", F.unhex(F.sha2("body", 256)).alias("digest"), "dt")
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn(
            "original_at",
            F.min("first_at").over(Window.partitionBy("provider", "digest")),
        )
    )
    is_cross_day = F.col("original_at") < F.col("first_at")
    resend_count = F.when(is_cross_day, F.col("copies")).otherwise(F.col("copies") - 1)
    delay_seconds = F.when(resend_count > 0, seconds_between("original_at", "last_at"))
    return daily_counts.groupBy("provider", "dt").agg(
        F.sum("copies").alias("accepted"),
        F.sum(resend_count).alias("resends"),
        F.sum(F.when(is_cross_day, F.col("copies")).otherwise(0)).alias(
            "cross_day_resends"
        ),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def audit_signature_failures(requests: DataFrame) -> DataFrame:
    """Count signature failures per provider, day and cause.

    `requests` must have been triaged with `require_signature=False`. Many digest mismatches on
    otherwise `usable` bodies indicate that a key was rotated on one side only. Replaying with the
    alternate key recovers those requests.
    """
    counts_by_cause = requests.groupBy(
        "provider", "dt", F.col("signature_fault").alias("cause")
    ).agg(
        F.count("*").alias("requests"),
        F.count("entity_id").alias("usable"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    daily_total = F.sum("requests").over(Window.partitionBy("provider", "dt"))
    return counts_by_cause.withColumn("share", F.col("requests") / daily_total).filter(
        F.isnotnull("cause")
    )
