"""Explicit schemas. Stored data never uses schema inference, so all-null columns keep their type."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

# The `http_status` of a successful request.
HTTP_OK = 200


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DELIVERIES_SCHEMA = struct(
    delivery_id=LONG,
    received_at=TIMESTAMP,
    headers=ArrayType(struct(name=STRING, value=STRING)),
    body=STRING,
    is_base64_encoded=BOOLEAN,
)
FILES_SCHEMA = struct(source_file=STRING, body=STRING)
CHANNEL_MAP_SCHEMA = struct(event_type_id=STRING, channel=STRING)
SPEND_POLLS_SCHEMA = struct(poll_id=LONG, polled_at=TIMESTAMP, manifest=STRING)
LEAD_OWNERS_SCHEMA = struct(
    lead_id=STRING,
    lead_owner=STRING,
    lead_email=STRING,
    funnel=STRING,
    available_at=TIMESTAMP,
)
TRACKED_MEDIA_SCHEMA = struct(media_id=STRING, cursor_at=TIMESTAMP)
CRM_REFETCHES_SCHEMA = struct(
    refetch_id=LONG, source_file=STRING, landed_at=TIMESTAMP, body=STRING
)
SNAPSHOT_RESPONSES_SCHEMA = struct(
    media_id=STRING, pulled_at=TIMESTAMP, kind=STRING, http_status=INT, body=STRING
)
VIDEO_PAGES_SCHEMA = struct(
    media_id=STRING, pulled_at=TIMESTAMP, page=INT, http_status=INT, body=STRING
)
VIDEO_FEED_SCHEMA = struct(
    event_key=STRING,
    media_id=STRING,
    pulled_at=TIMESTAMP,
    http_status=INT,
    received_at=TIMESTAMP,
    visitor_key=STRING,
    email=STRING,
    percent_viewed=DOUBLE,
    country=STRING,
    embed_url=STRING,
    conversion_data=struct(clicked=BOOLEAN),
    tags=ArrayType(STRING),
)

# Provider JSON payloads, limited to the fields that the jobs read.
ANSWER_SCHEMA = struct(question=STRING, answer=STRING)
HOST_SCHEMA = struct(user_email=STRING, user_name=STRING)
BOOKING_EVENT_SCHEMA = struct(
    payload=struct(
        id=STRING,
        uri=STRING,
        name=STRING,
        email=STRING,
        created_at=STRING,
        status=STRING,
        timezone=STRING,
        rescheduled=BOOLEAN,
        old_invitee=STRING,
        tracking=struct(utm_campaign=STRING, utm_source=STRING),
        questions_and_answers=ArrayType(ANSWER_SCHEMA),
        scheduled_event=struct(
            name=STRING,
            event_type=STRING,
            start_time=STRING,
            end_time=STRING,
            event_memberships=ArrayType(HOST_SCHEMA),
        ),
    )
)
CRM_EVENT_SCHEMA = struct(
    event=struct(
        id=STRING,
        action=STRING,
        object_type=STRING,
        lead_id=STRING,
        date_created=STRING,
        data=struct(
            id=STRING, display_name=STRING, status_label=STRING, date_created=STRING
        ),
    )
)
SPEND_REPORT_SCHEMA = ArrayType(struct(date=STRING, channel=STRING, spend=STRING))
METADATA_DOCUMENT_SCHEMA = struct(
    hashedId=STRING,
    hashed_id=STRING,
    name=STRING,
    type=STRING,
    duration=DOUBLE,
    created=STRING,
    updated=STRING,
    status=STRING,
)

BOOKINGS_SCHEMA = struct(
    booking_id=STRING,
    invitee_name=STRING,
    invitee_email=STRING,
    channel=STRING,
    campaign_raw=STRING,
    event_type_url=STRING,
    event_type_id=STRING,
    booked_at=TIMESTAMP,
    meeting_name=STRING,
    meeting_start_time=TIMESTAMP,
    meeting_end_time=TIMESTAMP,
    employee_email=STRING,
    employee_name=STRING,
    timezone=STRING,
    status=STRING,
    rescheduled=BOOLEAN,
    source_file=STRING,
)
SPEND_SCHEMA = struct(date=DATE, channel=STRING, spend=DOUBLE, source_file=STRING)
LEADS_SCHEMA = struct(
    lead_id=STRING,
    display_name=STRING,
    status_label=STRING,
    date_created=STRING,
    lead_owner=STRING,
    lead_email=STRING,
    funnel=STRING,
    processed_at=TIMESTAMP,
)
MEDIA_METADATA_SCHEMA = struct(
    media_id=STRING,
    hashed_id=STRING,
    name=STRING,
    type=STRING,
    duration=DOUBLE,
    created=TIMESTAMP,
    updated=TIMESTAMP,
    status=STRING,
    source_file=STRING,
)

INPUT_TABLES = {
    "booking_deliveries": DELIVERIES_SCHEMA,
    "crm_deliveries": DELIVERIES_SCHEMA,
    "crm_refetches": CRM_REFETCHES_SCHEMA,
    "booking_files": FILES_SCHEMA,
    "spend_files": FILES_SCHEMA,
    "video_files": FILES_SCHEMA,
    "channel_map": CHANNEL_MAP_SCHEMA,
    "spend_polls": SPEND_POLLS_SCHEMA,
    "lead_owners": LEAD_OWNERS_SCHEMA,
    "tracked_media": TRACKED_MEDIA_SCHEMA,
    "snapshot_answers": SNAPSHOT_RESPONSES_SCHEMA,
    "video_pages": VIDEO_PAGES_SCHEMA,
    "video_feed": VIDEO_FEED_SCHEMA,
    "bookings": BOOKINGS_SCHEMA,
    "leads": LEADS_SCHEMA,
}
