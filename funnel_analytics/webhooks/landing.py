"""Webhook ingestion jobs: land accepted bodies by day, enqueue lead messages and log outcomes."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import tracking_channel
from funnel_analytics.functions.times import add_seconds
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import BatchTable, DailyTable, DayRange
from funnel_analytics.webhooks.providers import BOOKING, CRM, Provider
from funnel_analytics.webhooks.triage import accepted, triage

logger = logging.getLogger(__name__)

# Delay processing of a new lead by ten minutes so that an owner can be assigned first.
LEAD_DELAY_SECONDS = 600

_RAW_BODIES_SCHEMA = struct(
    delivery_id=LONG,
    received_at=TIMESTAMP,
    entity_id=STRING,
    source_file=STRING,
    body=STRING,
    dt=DATE,
)
_MESSAGES_SCHEMA = struct(
    delivery_id=LONG, lead_id=STRING, source_file=STRING, dt=DATE, due_at=TIMESTAMP
)
_EXTRA_LOG_COLUMNS = {BOOKING: {"channel": STRING}, CRM: {"due_at": TIMESTAMP}}


def raw_bodies_table(root: DataRoot, provider: Provider) -> DailyTable:
    """Return the table of accepted bodies, which keeps history for point-in-time reads of a path."""
    return root.daily(
        f"raw/{provider.name}_events", _RAW_BODIES_SCHEMA, ["delivery_id"]
    )


def lead_messages(root: DataRoot) -> BatchTable:
    """Return the lead queue: one message per accepted CRM request, referencing its raw path."""
    return root.batches("queue/lead_messages", _MESSAGES_SCHEMA)


def request_log_table(root: DataRoot, provider: Provider) -> DailyTable:
    """Return the request outcome log. A rerun adds a row for a request only if its outcome differs."""
    schema = struct(
        provider=STRING,
        delivery_id=LONG,
        received_at=TIMESTAMP,
        dt=DATE,
        verified=BOOLEAN,
        outcome=STRING,
        status_code=INT,
        entity_id=STRING,
        source_file=STRING,
        **_EXTRA_LOG_COLUMNS[provider],
    )
    table_name = f"audit/{provider.name}_requests"
    return root.daily(table_name, schema, ["delivery_id", "outcome"], partitioned=False)


def triage_bookings(
    deliveries: DataFrame, signing_key: str, require_signature: bool = True
) -> DataFrame:
    """Triage booking requests and derive `channel` from their tracking fields."""
    requests = _triage_for_landing(deliveries, BOOKING, signing_key, require_signature)
    return requests.withColumn("channel", tracking_channel()).drop("document")


def triage_crm(
    deliveries: DataFrame,
    signing_key: str,
    require_signature: bool = True,
    delay_seconds: int = LEAD_DELAY_SECONDS,
) -> DataFrame:
    """Triage CRM requests and add `due_at`, the scheduled processing time of accepted requests."""
    due_at = F.when(
        F.col("outcome") == "accepted", add_seconds("received_at", delay_seconds)
    )
    requests = _triage_for_landing(deliveries, CRM, signing_key, require_signature)
    return requests.withColumn("due_at", due_at).drop("document")


def build_lead_messages(crm_requests: DataFrame) -> DataFrame:
    """Build one lead message per accepted CRM request, including redeliveries."""
    return (
        accepted(crm_requests)
        .withColumnRenamed("entity_id", "lead_id")
        .select(_MESSAGES_SCHEMA.names)
    )


def land_requests(root: DataRoot, provider: Provider, requests: DataFrame) -> None:
    """Write triaged requests idempotently. The caller should cache `requests`."""
    days = DayRange(requests)
    # Compute the bounds first to populate the cache; otherwise both writers would verify and parse
    # the requests.
    _ = days.bounds

    def write_accepted() -> None:
        raw_bodies_table(root, provider).append_new(accepted(requests), days)
        if provider is CRM:
            # Enqueue after writing the bodies so that no message references a missing body.
            _enqueue(lead_messages(root), build_lead_messages(requests), days)

    request_log = request_log_table(root, provider)
    run_concurrently(
        root.spark, write_accepted, lambda: request_log.append_new(requests, days)
    )


def ingest_bookings(
    root: DataRoot,
    deliveries: DataFrame,
    signing_key: str,
    require_signature: bool = True,
) -> DataFrame:
    """Verify, triage and land booking requests, and return the outcome log."""
    with cached(
        triage_bookings(deliveries, signing_key, require_signature)
    ) as requests:
        land_requests(root, BOOKING, requests)
    return request_log_table(root, BOOKING).read()


def ingest_crm(
    root: DataRoot,
    deliveries: DataFrame,
    signing_key: str,
    require_signature: bool = True,
    delay_seconds: int = LEAD_DELAY_SECONDS,
) -> DataFrame:
    """Verify, triage and land CRM requests, enqueue their messages, and return the outcome log."""
    with cached(
        triage_crm(deliveries, signing_key, require_signature, delay_seconds)
    ) as requests:
        land_requests(root, CRM, requests)
    return request_log_table(root, CRM).read()


def read_raw_layer(root: DataRoot, provider: Provider) -> DataFrame:
    """Return the latest raw body per entity and day, with the number of versions in `writes`."""
    return latest_per_key(
        raw_bodies_table(root, provider).read(),
        ["entity_id", "dt", "source_file"],
        ["received_at", "delivery_id"],
        writes=F.count("*"),
    )


def _enqueue(queue: BatchTable, messages: DataFrame, days: DayRange) -> None:
    """Append messages that are not already queued. Batch labels start with the batch's last day."""
    if days.bounds is None:
        return
    first_day, last_day = days.bounds
    recent_messages = queue.read(
        [label for label in queue.labels() if label >= str(first_day)]
    )
    new_messages = messages.join(
        days.select_from(recent_messages), "delivery_id", "left_anti"
    )
    queue.append(new_messages, f"{last_day}-{uuid.uuid4().hex[:12]}")


def _triage_for_landing(
    deliveries: DataFrame, provider: Provider, signing_key: str, require_signature: bool
) -> DataFrame:
    if not require_signature:
        logger.warning(
            "Signature checking is OFF for %s requests: anyone can post", provider.name
        )
    return triage(deliveries, provider, signing_key, require_signature)
