"""Streaming queries for CRM requests: delayed message release, lead enrichment and alarms.

An event-time clock tracks the maximum `received_at` seen so far. A heartbeat advances it while the
stream is idle, and `drain` flushes all pending messages once the input has ended.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.functions.times import SECOND_MICROS, utc_date
from funnel_analytics.leads.alerts import ALARM_PERIOD_SECONDS, period_alarms
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.leads.owner_documents import try_read_owners
from funnel_analytics.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import BatchTable, DayRange
from funnel_analytics.streaming.runner import Trigger, start_query
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import CRM

_RELEASES_SCHEMA = struct(
    delivery_id=LONG,
    lead_id=STRING,
    source_file=STRING,
    due_at=TIMESTAMP,
    released_at=TIMESTAMP,
)
_ALARMS_SCHEMA = struct(
    period_start=TIMESTAMP, dead_letters=LONG, leads=LONG, messages=LONG, dt=DATE
)


class _CrmStream(ABC):
    """Base stream that lands each batch, advances the clock and passes its messages to `_advance`."""

    _name: str

    def __init__(
        self,
        root: DataRoot,
        signing_key: str,
        require_signature: bool = True,
        delay_seconds: int = landing.LEAD_DELAY_SECONDS,
    ) -> None:
        self.root = root
        self._triage_options = (signing_key, require_signature, delay_seconds)
        self._clock: int | None = None

    def start(
        self, deliveries: DataFrame, trigger: Trigger = None, heartbeat: bool = False
    ) -> StreamingQuery:
        """Start or resume the stream.

        Live streams need `heartbeat`; otherwise the latest leads stay pending until the next request.
        The heartbeat is a checkpointed source, so the setting must not change across restarts on the
        same root.
        """
        request_log = landing.request_log_table(self.root, CRM)
        if request_log.folder.exists():
            (self._clock,) = (
                request_log.read().agg(F.unix_micros(F.max("received_at"))).first()
            )
        requests = landing.triage_crm(deliveries, *self._triage_options)
        if heartbeat:
            heartbeats = self.root.spark.readStream.format("rate").load()
            heartbeats = heartbeats.select(F.col("timestamp").alias("received_at"))
            requests = requests.unionByName(heartbeats, allowMissingColumns=True)
        return start_query(requests, self.root, self._name, self._on_batch, trigger)

    def drain(self) -> None:
        """Flush all pending messages. Call only after the input has ended and the stream is stopped."""
        self._advance(None, None, None)

    def _on_batch(self, batch: DataFrame, label: str) -> None:
        is_request = F.isnotnull("delivery_id")
        received_micros = F.unix_micros("received_at")
        with cached(batch):
            max_times = batch.agg(
                F.max(F.when(is_request, received_micros)), F.max(received_micros)
            )
            max_request_micros, max_row_micros = max_times.first()
            if max_row_micros is None:
                return
            # Use heartbeats only when idle; otherwise they would advance the clock past a backlog.
            batch_micros = (
                max_row_micros if max_request_micros is None else max_request_micros
            )
            self._clock = (
                batch_micros if self._clock is None else max(self._clock, batch_micros)
            )
            messages = None
            if max_request_micros is not None:
                landing.land_requests(self.root, CRM, batch.filter(is_request))
                messages = landing.build_lead_messages(batch)
            self._advance(messages, self._clock, label)

    @abstractmethod
    def _advance(
        self, messages: DataFrame | None, clock_micros: int | None, label: str | None
    ) -> None:
        """Enqueue any new messages and process those due by `clock_micros`, or all if it is None."""


class DelayedRelease(_CrmStream):
    """Buffers each lead message until it is due, then appends it to `released` exactly once."""

    _name = "crm_release"

    @property
    def journal(self) -> BatchTable:
        """The table that records each batch's released and pending messages in one atomic write."""
        return self.root.batches("queue/lead_holds", _RELEASES_SCHEMA)

    @property
    def released(self) -> BatchTable:
        """The table of released messages, with the event time at which each was released."""
        return self.root.batches("queue/released_leads", _RELEASES_SCHEMA)

    def held(self) -> DataFrame:
        """Return the messages that are not yet due."""
        return (
            self.journal.read_last().filter(F.isnull("released_at")).drop("released_at")
        )

    def _advance(
        self, messages: DataFrame | None, clock_micros: int | None, label: str | None
    ) -> None:
        pending = self.held()
        if messages is not None:
            pending = pending.union(messages.select(pending.columns))
        if messages is not None or not pending.isEmpty():
            now = (
                F.col("due_at")
                if clock_micros is None
                else F.timestamp_micros(F.lit(clock_micros))
            )
            released_at = F.when(F.col("due_at") <= now, now)
            self.journal.append(pending.withColumn("released_at", released_at), label)
        self.released.follow(
            self.journal, lambda batch: batch.filter(F.isnotnull("released_at"))
        )


class LeadEnrichment(_CrmStream):
    """Processes requests into enriched leads and alerts. Requests must arrive in `received_at` order.

    `read_owners` is called for each batch to pick up new owner documents; if it fails, that batch's
    leads get no owner data. Each five-minute window containing a dead letter gets one row in
    `alarms` as soon as the window closes.
    """

    _name = "crm_enrichment"

    def __init__(
        self,
        store: LeadStore,
        signing_key: str,
        read_owners: Callable[[], DataFrame],
        require_signature: bool = True,
        delay_seconds: int = landing.LEAD_DELAY_SECONDS,
    ) -> None:
        super().__init__(store.root, signing_key, require_signature, delay_seconds)
        self.store = store
        self.alarms = store.root.daily(
            "outbox/period_alarms", _ALARMS_SCHEMA, ["period_start"], partitioned=False
        )
        self._read_owners = read_owners
        self._alarmed_until: int | None = None
        self._alarmed_batches = 0

    def _advance(
        self, messages: DataFrame | None, clock_micros: int | None, label: str | None
    ) -> None:
        pending = self.store.waiting(messages)
        if messages is not None or not pending.isEmpty():
            read_bodies = landing.raw_bodies_table(self.root, CRM).read_days
            owners = try_read_owners(self.root.spark, self._read_owners)
            # Defer attempts at the current timestamp, since the next batch may have more requests for it.
            cutoff_micros = None if clock_micros is None else clock_micros - 1
            self.store.decide(pending, read_bodies, owners, cutoff_micros, label)
        run_concurrently(
            self.root.spark,
            self.store.publish,
            lambda: self._raise_alarms(clock_micros),
        )

    def _raise_alarms(self, clock_micros: int | None) -> None:
        """Write alarms for windows closed since the last check, or all closed windows after a restart."""
        batch_labels = self.store.journal.labels()
        finished_at = F.col("finished_at")
        finished_messages = self.store.finished(batch_labels[self._alarmed_batches :])
        if self._alarmed_until is not None:
            finished_messages = finished_messages.filter(
                finished_at >= F.timestamp_micros(F.lit(self._alarmed_until))
            )
        if clock_micros is not None:
            open_window_start = clock_micros - clock_micros % (
                ALARM_PERIOD_SECONDS * SECOND_MICROS
            )
            if open_window_start == self._alarmed_until:
                return
            finished_messages = finished_messages.filter(
                finished_at < F.timestamp_micros(F.lit(open_window_start))
            )
        with cached(
            period_alarms(finished_messages).withColumn("dt", utc_date("period_start"))
        ) as alarms:
            days = DayRange(alarms)
            if days.bounds is not None:
                self.alarms.append_new(alarms, days)
        if clock_micros is not None:
            # Only the batch that crossed into the open window can contain messages that finished in it.
            self._alarmed_until, self._alarmed_batches = open_window_start, max(
                len(batch_labels) - 1, 0
            )
