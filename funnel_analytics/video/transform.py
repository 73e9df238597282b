"""Transform a directory of raw video files into the metadata, engagement and events tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import (
    is_object,
    is_object_array,
    parse_object_members,
    parse_json_strict,
    with_json_type,
)
from funnel_analytics.functions.paths import is_json_file, extract_media_id
from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.functions.times import parse_iso_timestamp
from funnel_analytics.schemas import METADATA_DOCUMENT_SCHEMA
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.raw_files import (
    RebuildResult,
    filter_valid_files,
    rebuild_table,
    with_validation_status,
)
from funnel_analytics.video.open_schema import (
    distinct_fields,
    field,
    extract_json,
    flatten_fields,
    extract_number,
    expand_fields_to_columns,
)

# File name prefix for each kind of video file.
FILE_NAME_PREFIXES = {
    "metadata": "metadata",
    "engagement": "engagement",
    "events": "events_",
}

# These columns are derived from the file path and override same-named fields in the file.
_PATH_COLUMNS = ["media_id", "source_file"]


def file_kind(kinds: Iterable[str] = FILE_NAME_PREFIXES) -> Column:
    """Classify a file by name as one of `kinds`, or null if none matches."""
    return F.coalesce(
        *(F.when(is_json_file(FILE_NAME_PREFIXES[kind]), kind) for kind in kinds)
    )


def validate_files(
    files: DataFrame, kinds: Collection[str] = FILE_NAME_PREFIXES
) -> DataFrame:
    """Filter files to the given `kinds` and add their `kind` and `verdict` in a single scan."""
    is_single_record = is_object()
    is_record_array = is_object_array()
    shape_checks = {
        "metadata": is_single_record,
        "engagement": is_single_record | is_record_array,
        "events": is_record_array,
    }
    has_valid_shape = F.coalesce(
        *(F.when(F.col("kind") == kind, shape_checks[kind]) for kind in kinds)
    )
    matched_files = files.withColumn("kind", file_kind(kinds)).filter(
        F.isnotnull("kind")
    )
    return with_validation_status(with_json_type(matched_files), has_valid_shape)


def top_level_members() -> Column:
    """Parse the members of each record in a valid file: one JSON object or an array of objects."""
    wrapped_body = F.concat(F.lit("["), "body", F.lit("]"))
    return parse_object_members(
        F.when(is_object(), wrapped_body).otherwise(F.col("body"))
    )


def parse_metadata(files: DataFrame) -> DataFrame:
    """Return one row per metadata file (one per media and day) with its `verdict`."""
    return (
        validate_files(files, ["metadata"])
        .withColumn(
            "document",
            prevent_inlining(parse_json_strict("body", METADATA_DOCUMENT_SCHEMA)),
        )
        .select(
            extract_media_id().alias("media_id"),
            F.coalesce(null_if_empty("document.hashedId"), "document.hashed_id").alias(
                "hashed_id"
            ),
            "document.name",
            "document.type",
            "document.duration",
            parse_iso_timestamp(F.col("document.created")).alias("created"),
            parse_iso_timestamp(F.col("document.updated")).alias("updated"),
            "document.status",
            "source_file",
            "verdict",
        )
    )


def parse_engagement(files: DataFrame) -> DataFrame:
    """Return one row per engagement file with its `verdict` and flattened `records`."""

    def flatten_record(members: Column) -> Column:
        return flatten_fields(
            F.filter(members, lambda member: ~member["key"].isin(_PATH_COLUMNS))
        )

    records = F.transform(top_level_members(), flatten_record)
    return _select_records(validate_files(files, ["engagement"]), records)


def parse_events(files: DataFrame) -> DataFrame:
    """Return one row per events file with its `verdict` and `records`."""
    events = F.transform(top_level_members(), distinct_fields)
    return _select_records(validate_files(files, ["events"]), events)


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode valid files into one row per record: `source_file`, `media_id`, `pos`, `fields`."""
    return parsed.withColumn("media_id", extract_media_id()).select(
        "source_file", "media_id", F.posexplode("records").alias("pos", "fields")
    )


def unpivot_engagement(records: DataFrame) -> DataFrame:
    """Unpivot engagement records to one row per non-null value, so the schema stays fixed."""
    member = F.col("member")
    return (
        records.withColumn("member", F.explode("fields"))
        .filter(member["type"] != "null")
        .select(
            "source_file",
            "pos",
            member["key"].alias("field"),
            "media_id",
            extract_number(member).alias("number_value"),
            F.when(member["type"].isin("string", "boolean"), member["text"]).alias(
                "text_value"
            ),
            F.when(member["type"] == "array", member["text"]).alias("json_value"),
        )
    )


def extract_known_event_fields(records: DataFrame) -> DataFrame:
    """Extract the event fields that consumers rely on, naming the rest in `other_fields`."""
    known_fields = {
        "event_key": field("event_key")["text"],
        "visitor_key": field("visitor_key")["text"],
        "received_at": parse_iso_timestamp(field("received_at")["text"]),
        "percent_viewed": extract_number(field("percent_viewed")),
        "conversion_data": extract_json(field("conversion_data")),
        "tags": extract_json(field("tags")),
    }
    other_fields = F.filter(
        "fields",
        lambda member: ~member["key"].isin(*known_fields, "media_id")
        & (member["type"] != "null"),
    )
    return records.select(
        "source_file",
        "pos",
        "media_id",
        *(value.alias(name) for name, value in known_fields.items()),
        F.array_join(F.sort_array(other_fields["key"]), ",").alias("other_fields"),
    )


def store_metadata(root: DataRoot, parsed: DataFrame) -> RebuildResult:
    """Overwrite the processed metadata table."""
    return rebuild_table(root, "media_metadata", parsed, filter_valid_files(parsed))


def store_engagement(root: DataRoot, parsed: DataFrame) -> RebuildResult:
    """Overwrite the processed engagement table. Rows are cumulative totals, so do not sum them."""
    return rebuild_table(
        root,
        "media_engagement",
        parsed,
        expand_fields_to_columns(explode_records(parsed), _PATH_COLUMNS),
    )


def store_events(root: DataRoot, parsed: DataFrame) -> RebuildResult:
    """Overwrite the processed events table. Events ingested more than once are not deduplicated."""
    events = expand_fields_to_columns(
        explode_records(parsed), _PATH_COLUMNS, times={"received_at"}
    )
    return rebuild_table(root, "video_events", parsed, events)


def rebuild_video_tables(root: DataRoot, files: DataFrame) -> list[RebuildResult]:
    """Overwrite all three processed video tables, parsing each file once."""

    def rebuild(
        parsed: DataFrame, store_fn: Callable[[DataRoot, DataFrame], RebuildResult]
    ) -> RebuildResult:
        with cached(parsed):
            return store_fn(root, parsed)

    return run_concurrently(
        root.spark,
        lambda: rebuild(parse_metadata(files), store_metadata),
        lambda: rebuild(parse_engagement(files), store_engagement),
        lambda: rebuild(parse_events(files), store_events),
    )


def _select_records(validated_files: DataFrame, records: Column) -> DataFrame:
    valid_records = F.when(F.col("verdict") == "ok", records)
    return validated_files.select(
        "source_file", "verdict", prevent_inlining(valid_records).alias("records")
    )
