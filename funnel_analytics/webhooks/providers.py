"""Signature parsing and entity ID extraction for each webhook provider."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnel_analytics.functions.paths import BOOKING_PATH, CRM_PATH
from funnel_analytics.functions.text import extract_last_segment, null_if_empty
from funnel_analytics.schemas import BOOKING_EVENT_SCHEMA, CRM_EVENT_SCHEMA

# The providers' signature headers.
BOOKING_SIGNATURE_HEADER = "calendly-webhook-signature"
CRM_DIGEST_HEADER = "close-sig-hash"
CRM_TIMESTAMP_HEADER = "close-sig-timestamp"


@dataclass(frozen=True)
class Provider:
    """Configuration for a webhook provider.

    `signature` parses `headers` and returns the prefix prepended to the body for signing and the
    supplied digest; either may be null if the headers are malformed. `entity_id` extracts the ID
    from the parsed `document`.
    """

    name: str
    raw_path: str
    schema: StructType
    key_bytes: Callable[[str], bytes]
    signature: Callable[[], tuple[Column, Column]]
    entity_id: Callable[[], Column]


@dataclass(frozen=True)
class SigningKeys:
    """Signing secrets for both providers, excluded from `repr` to keep them out of logs."""

    booking: str = field(repr=False)
    crm: str = field(repr=False)

    def of(self, provider: Provider) -> str:
        """Return the signing secret for `provider`."""
        return getattr(self, provider.name)


def _get_header(name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, ignoring header case."""
    return F.get(
        F.filter("headers", lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _parse_booking_signature() -> tuple[Column, Column]:
    """Parse the `t=<seconds>,v1=<digest>` header, using the last value of a repeated field."""
    parts = F.split(_get_header(BOOKING_SIGNATURE_HEADER), ",")

    def get_last_value(name: str) -> Column:
        matches = F.filter(parts, lambda part: part.startswith(f"{name}="))
        return F.substr(F.try_element_at(matches, F.lit(-1)), F.lit(len(name) + 2))

    is_well_formed = F.forall(parts, lambda part: part.contains("="))
    return F.concat(get_last_value("t"), F.lit(".")), F.when(
        is_well_formed, get_last_value("v1")
    )


def _parse_crm_signature() -> tuple[Column, Column]:
    return null_if_empty(_get_header(CRM_TIMESTAMP_HEADER)), _get_header(
        CRM_DIGEST_HEADER
    )


def _extract_invitee_id() -> Column:
    return F.coalesce(
        null_if_empty("document.payload.id"),
        extract_last_segment(F.col("document.payload.uri")),
    )


def _extract_lead_id() -> Column:
    """Return the event's `lead_id`, falling back to `data.id` for lead events.

    Note and opportunity events carry `lead_id`, but events about the lead itself may omit it.
    """
    fallback_id = F.when(
        F.col("document.event.object_type") == "lead", F.col("document.event.data.id")
    )
    return F.coalesce(null_if_empty("document.event.lead_id"), fallback_id)


BOOKING = Provider(
    "booking",
    BOOKING_PATH,
    BOOKING_EVENT_SCHEMA,
    str.encode,
    _parse_booking_signature,
    _extract_invitee_id,
)
CRM = Provider(
    "crm",
    CRM_PATH,
    CRM_EVENT_SCHEMA,
    bytes.fromhex,
    _parse_crm_signature,
    _extract_lead_id,
)
PROVIDERS = (BOOKING, CRM)
