"""Lead status history from CRM events, which may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import HOUR_SECONDS, seconds_between
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.operators.timeline import collapse_runs

_TIEBREAK_COLUMNS = ["event_id", "delivery_id"]


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build contiguous status periods per lead (SCD Type 2); a recurring status starts a new one."""
    statuses = events.filter(F.isnotnull("status_label")).select(
        "lead_id", "changed_at", *_TIEBREAK_COLUMNS, "status_label"
    )
    deduplicated = latest_per_key(
        statuses, ["lead_id", "changed_at"], _TIEBREAK_COLUMNS
    )
    return collapse_runs(
        deduplicated, "lead_id", "changed_at", ["status_label"], count="events"
    )


def summarize_status_transitions(periods: DataFrame) -> DataFrame:
    """Summarize transition counts, shares and mean durations; open periods have null `next_status`."""
    next_periods = periods.select(
        "lead_id",
        (F.col("version") - 1).alias("version"),
        F.col("status_label").alias("next_status"),
    )
    duration_hours = seconds_between("valid_from", "valid_to") / HOUR_SECONDS
    transitions = (
        periods.join(next_periods, ["lead_id", "version"], "left")
        .groupBy("status_label", "next_status")
        .agg(F.count("*").alias("periods"), F.avg(duration_hours).alias("mean_hours"))
    )
    totals = transitions.groupBy("status_label").agg(F.sum("periods").alias("total"))
    share = (F.col("periods") / F.col("total")).alias("share")
    return transitions.join(totals, "status_label").select(*transitions.columns, share)
