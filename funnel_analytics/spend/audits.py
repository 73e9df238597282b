"""Data quality audits for spend reports: missing reports and the impact of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.paths import extract_partition_date
from funnel_analytics.functions.times import month_start
from funnel_analytics.operators.calendar import fill_missing_dates
from funnel_analytics.spend.transform import (
    RECORD_ORDER,
    SPEND_KEY,
    extract_spend_records,
)


def find_report_gaps(reports: DataFrame) -> DataFrame:
    """Return the days without a usable report, and when another report first covered each, if any.

    Reports overlap, so a gap usually only delays a day's spend. If `covered_on` is null, that
    day's spend is missing from all cost metrics.
    """
    quality = (
        F.when(F.col("verdict") != "ok", 1).when(F.size("records") == 0, 2).otherwise(3)
    )
    daily_quality = reports.groupBy(extract_partition_date().alias("day")).agg(
        F.max(quality).alias("quality")
    )
    coverage = extract_spend_records(reports).groupBy(F.col("date").alias("day"))
    coverage = coverage.agg(F.min(extract_partition_date()).alias("covered_on"))
    problem = F.get(
        F.lit(["missing", "unreadable", "empty"]), F.coalesce("quality", F.lit(0))
    )
    return (
        fill_missing_dates(daily_quality, "day")
        .select("day", problem.alias("problem"))
        .filter(F.isnotnull("problem"))
        .join(coverage, "day", "left")
        .withColumn("delay_days", F.datediff("covered_on", "day"))
    )


def revision_impact(records: DataFrame) -> DataFrame:
    """Compare each channel's first-reported monthly spend, which the marts use, with the latest.

    An unparseable amount does not override an earlier one. Days whose latest record has an
    unparseable amount are counted in `unreadable_days`.
    """
    sort_key = F.struct(*RECORD_ORDER)
    return (
        records.dropna(subset=SPEND_KEY)
        .groupBy(SPEND_KEY)
        .agg(
            F.min_by("spend", sort_key).alias("first"),
            F.max_by("spend", F.when(F.isnotnull("spend"), sort_key)).alias("last"),
            F.max_by(F.isnull("spend"), sort_key).alias("unreadable"),
        )
        .withColumn("revised", ~F.col("first").eqNullSafe(F.col("last")))
        .fillna(0, ["first", "last"])
        .groupBy("channel", month_start("date").alias("month"))
        .agg(
            F.count_if("revised").alias("revised_days"),
            F.count_if("unreadable").alias("unreadable_days"),
            F.sum("first").alias("first_spend"),
            F.sum("last").alias("latest_spend"),
            F.sum(F.col("last") - F.col("first")).alias("difference"),
        )
    )
