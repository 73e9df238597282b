"""Build raw file paths and extract partition values from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.functions.times import DAY_SECONDS, parse_date

# Raw-layer locations for each source, as `format_string` templates.
BOOKING_FOLDER = "raw/calendly_webhook_events"
SPEND_FOLDER = "raw/calendly_spend"
VIDEO_FOLDER = "raw/wistia_stats"
BOOKING_PATH = BOOKING_FOLDER + "/dt=%s/invitee_%s.json"  # day, invitee id
CRM_PATH = "raw/crm_events/dt=%s/crm_event_%s.json"  # day, lead id
SPEND_NAME = "spend_data_%1$s.json"  # day
SPEND_PATH = SPEND_FOLDER + "/dt=%1$s/" + SPEND_NAME  # day
VIDEO_PATH = VIDEO_FOLDER + "/media_id=%s/dt=%s/%s.json"  # media id, day, file name


def build_events_path(*suffixes: Column) -> Column:
    """Build the video events file path from the `media_id`, `dt` and `pulled_at` columns.

    Non-null `suffixes` are appended to the file name to distinguish files from the same pull.
    """
    second_of_day = F.pmod(F.unix_seconds("pulled_at"), F.lit(DAY_SECONDS))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    file_name = F.concat_ws(
        "_", F.format_string("events_%02d%02d%02d", *time_parts), *suffixes
    )
    return F.format_string(
        VIDEO_PATH, "media_id", F.col("dt").cast("string"), file_name
    )


def is_json_file(name_prefix: str = "", path: str = "source_file") -> Column:
    """Check whether the file name starts with `name_prefix` and ends with '.json'."""
    is_json = F.col(path).endswith(".json")
    if not name_prefix:
        return is_json
    return is_json & F.substring_index(path, "/", -1).startswith(name_prefix)


def extract_media_id(path: str = "source_file") -> Column:
    """Extract `media_id=` as a string to preserve leading zeros; null if absent or empty."""
    return null_if_empty(F.regexp_extract(path, "media_id=([^/]*)/", 1))


def extract_partition_date(path: str = "source_file") -> Column:
    """Extract the `dt=` partition date; null if absent or invalid."""
    return parse_date(F.regexp_extract(path, "(?:^|/)dt=([^/]*)/", 1))
