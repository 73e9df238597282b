"""Test data builders. All keys, names and addresses here are synthetic."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from funnel_analytics.schemas import INPUT_TABLES
from funnel_analytics.webhooks.queries import SAMPLE_KEYS

FACEBOOK = "facebook_paid_ads"
YOUTUBE = "youtube_paid_ads"
TIKTOK = "tiktok_paid_ads"
ORGANIC = "organic_unknown"

# A Monday. Naive datetimes are treated as UTC throughout the tests.
START = datetime(2026, 8, 3)

Row = Mapping[str, object] | tuple


def at(**offset: float) -> datetime:
    """Return START plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def make_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an input table from dicts or tuples of its leading columns; omitted columns are null."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Row] = ()) -> DataFrame:
    """Build an input table like `make_arrow_table`, but return a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the space-separated `columns`, inferring types from the values."""
    arrays = [pa.array(values) for values in zip(*rows)]
    arrays = [
        a.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(a.type) else a
        for a in arrays
    ]
    return spark.createDataFrame(pa.table(arrays, names=columns.split()))


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write every input table to `folder` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        parquet.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def to_text(body: object) -> str:
    """Return strings unchanged and serialize anything else as JSON."""
    return body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)


def files(spark: SparkSession, bodies_by_path: Mapping[str, object]) -> DataFrame:
    """Build a DataFrame of raw files from a mapping of path to body."""
    return table(
        spark,
        "booking_files",
        [(path, to_text(body)) for path, body in bodies_by_path.items()],
    )


def digest(key: bytes, message: str) -> str:
    """Compute the HMAC-SHA256 hex digest using the standard library."""
    return hmac.new(key, message.encode(), hashlib.sha256).hexdigest()


def webhook_request(
    delivery_id: int, received_at: datetime, body: str, *headers: tuple[str, str]
) -> dict:
    """Build a webhook request row."""
    header_structs = [{"name": name, "value": value} for name, value in headers]
    return {
        "delivery_id": delivery_id,
        "received_at": received_at,
        "body": body,
        "headers": header_structs,
    }


def booking_request(delivery_id: int, received_at: datetime, event: object) -> dict:
    """Build a booking request with a valid signature."""
    body = to_text(event)
    signature = "t=17,v1=" + digest(SAMPLE_KEYS.booking.encode(), f"17.{body}")
    return webhook_request(
        delivery_id, received_at, body, ("Calendly-Webhook-Signature", signature)
    )


def crm_request(delivery_id: int, received_at: datetime, event: object) -> dict:
    """Build a CRM request with a valid signature."""
    body = to_text(event)
    signature_header = (
        "Close-Sig-Hash",
        digest(bytes.fromhex(SAMPLE_KEYS.crm), f"17{body}"),
    )
    return webhook_request(
        delivery_id, received_at, body, signature_header, ("Close-Sig-Timestamp", "17")
    )


def booking_event(booking_id: str, page: str = "page", **payload: object) -> dict:
    """Build a booking event, created at START unless overridden in `payload`."""
    defaults = {
        "uri": f"https://booking.example/invitees/{booking_id}",
        "created_at": START.isoformat() + "Z",
        "scheduled_event": {
            "event_type": f"https://booking.example/event_types/{page}"
        },
    }
    return {"event": "invitee.created", "payload": defaults | payload}


def lead_event(lead_id: str, name: str = "Ada Example", **event: object) -> dict:
    """Build a CRM event whose object type defaults to 'lead'."""
    data = {"id": lead_id, "display_name": name, "status_label": "Fresh"}
    return {"event": {"object_type": "lead", "lead_id": lead_id, "data": data} | event}


def view(event_key: str | None, received_at: datetime | None, **fields: object) -> dict:
    """Build a feed row, by default with a fixed visitor and media ID, pulled a week after START."""
    defaults = {
        "media_id": "m",
        "pulled_at": at(days=7),
        "http_status": 200,
        "visitor_key": "v",
    }
    return defaults | {"event_key": event_key, "received_at": received_at} | fields
