"""Column expressions for attributing bookings to paid channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import parse_object_array
from funnel_analytics.functions.text import strip_whitespace
from funnel_analytics.schemas import ANSWER_SCHEMA

# Paid channels accepted in tracking fields, and the default source for unattributed bookings.
TRACKED_CHANNELS = ("facebook_paid_ads", "youtube_paid_ads", "tiktok_paid_ads")
ORGANIC = "organic_unknown"

# Channel abbreviations the team uses in the meeting names of paid pages, in order of precedence.
NAME_MARKERS = {
    "FB": "facebook_paid_ads",
    "YT": "youtube_paid_ads",
    "TC": "tiktok_paid_ads",
}


def get_marketing_source(channel_col: str = "channel") -> Column:
    """Return the marketing `source` column: the booking's channel, or `ORGANIC` if it is null."""
    return F.coalesce(channel_col, F.lit(ORGANIC)).alias("source")


def infer_channel_from_name(meeting_name_col: str = "meeting_name") -> Column:
    """Return the channel whose marker appears as a whole word in the meeting name, or null."""
    matches = (
        F.when(
            F.col(meeting_name_col).rlike(f"(?<![A-Za-z0-9]){marker}(?![A-Za-z0-9])"),
            channel,
        )
        for marker, channel in NAME_MARKERS.items()
    )
    return F.coalesce(*matches)


def build_tracking_rules(
    tracked: Sequence[str] = TRACKED_CHANNELS,
) -> dict[str, Column]:
    """Map each tracking field of a booking `document` to a channel expression, in precedence order.

    These fields are free text and mostly invalid, so values must match a tracked channel exactly.
    """

    def null_if_untracked(value: Column) -> Column:
        return F.when(value.isin(list(tracked)), value)

    def extract_answer_channel(entry: Column) -> Column:
        is_channel_question = entry["question"].rlike("(?i)channel|source")
        return F.when(
            is_channel_question, null_if_untracked(strip_whitespace(entry["answer"]))
        )

    answers = parse_object_array("payload.questions_and_answers", ANSWER_SCHEMA)
    return {
        "utm_campaign": null_if_untracked(
            F.col("document.payload.tracking.utm_campaign")
        ),
        "utm_source": null_if_untracked(F.col("document.payload.tracking.utm_source")),
        "answer": F.get(
            F.array_compact(F.transform(answers, extract_answer_channel)), 0
        ),
    }


def tracking_channel(tracked: Sequence[str] = TRACKED_CHANNELS) -> Column:
    """Return the channel from a booking `document`'s tracking fields, without the channel map."""
    return F.coalesce(*build_tracking_rules(tracked).values())
