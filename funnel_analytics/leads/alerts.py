"""Chat alerts for new leads and alarms for dead letters. Both are persisted but never sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.functions.times import period_start

# The alert template, and placeholders for missing event fields and owner fields.
ALERT_FORMAT = (
    "*New CRM Lead*\n"
    "Name: %s\n"
    "Lead ID: %s\n"
    "Created: %s\n"
    "Status: %s\n"
    "Email: %s\n"
    "Owner: %s\n"
    "Funnel: %s"
)
MISSING_VALUE_TEXT = "None"
PLACEHOLDERS = {
    "lead_email": "pending",
    "lead_owner": "pending (not yet assigned)",
    "funnel": "unknown",
}

ALARM_PERIOD_SECONDS = 300


def lead_alerts(leads: DataFrame) -> DataFrame:
    """Build one alert per lead, with its `alert_text` and the JSON `payload` for a chat webhook."""
    event_fields = ("display_name", "lead_id", "date_created", "status_label")
    text = F.format_string(
        ALERT_FORMAT,
        *(F.coalesce(name, F.lit(MISSING_VALUE_TEXT)) for name in event_fields),
        *(
            F.coalesce(null_if_empty(name), F.lit(default))
            for name, default in PLACEHOLDERS.items()
        ),
    )
    return leads.select("lead_id", "processed_at", text.alias("alert_text")).withColumn(
        "payload", F.to_json(F.struct(F.col("alert_text").alias("text")))
    )


def run_alarm(dead_letters: DataFrame) -> DataFrame:
    """Return one alarm row if the run produced any dead letters, otherwise no rows."""
    return dead_letters.agg(
        F.max("finished_at").alias("raised_at"), F.count("*").alias("dead_letters")
    ).filter(F.col("dead_letters") > 0)


def period_alarms(finished_messages: DataFrame) -> DataFrame:
    """Return one alarm row per five-minute window in which a message was dead-lettered."""
    is_dead_letter = F.col("outcome") == "dead_letter"
    return (
        finished_messages.groupBy(
            period_start("finished_at", ALARM_PERIOD_SECONDS).alias("period_start")
        )
        .agg(
            F.count_if(is_dead_letter).alias("dead_letters"),
            F.count_distinct(F.when(is_dead_letter, F.col("lead_id"))).alias("leads"),
            F.count("*").alias("messages"),
        )
        .filter(F.col("dead_letters") > 0)
    )
