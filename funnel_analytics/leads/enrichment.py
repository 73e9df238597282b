"""Enrichment job that processes lead messages into stored leads, alerts and dead letters.

Each run first commits its outcomes as one atomic journal batch. Leads, alerts, dead letters and
alarms are then derived from the journal batch by batch, so the writes are idempotent: if a run
fails between any two of them, the next run completes the rest without creating duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.functions.times import to_epoch_micros
from funnel_analytics.leads.alerts import lead_alerts, run_alarm
from funnel_analytics.leads.messages import (
    MESSAGE_COLUMNS,
    RetryPolicy,
    evaluate_attempts,
    get_first_successful_attempts,
    filter_available_owners,
    resolve_message_outcomes,
)
from funnel_analytics.leads.owner_documents import is_readable
from funnel_analytics.operators.joins import salted_lookup_join, salt_bitmask
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize, tidy_scratch
from funnel_analytics.sources.tables import (
    BatchTable,
    DayRange,
    IncrementalSummary,
    empty_dataframe,
)

logger = logging.getLogger(__name__)

# Returns the accepted CRM requests in a date range, so a run only parses the days it needs.
BodyReader = Callable[[DayRange], DataFrame]

_JOURNAL_SCHEMA = struct(
    delivery_id=LONG,
    lead_id=STRING,
    source_file=STRING,
    dt=DATE,
    due_at=TIMESTAMP,
    attempts=INT,
    outcome=STRING,
    finished_at=TIMESTAMP,
    reason=STRING,
    lead=schemas.LEADS_SCHEMA,
    lookup=STRING,
    alert=BOOLEAN,
)
_DEAD_LETTERS_SCHEMA = _JOURNAL_SCHEMA[: _JOURNAL_SCHEMA.names.index("lead")]
_REDRIVES_SCHEMA = struct(
    delivery_id=LONG,
    outcome=STRING,
    redrives=INT,
    last_try_at=TIMESTAMP,
    lead=schemas.LEADS_SCHEMA,
    alert=BOOLEAN,
)
_ALERTS_SCHEMA = struct(
    lead_id=STRING, processed_at=TIMESTAMP, alert_text=STRING, payload=STRING
)


class LeadStore:
    """Enrichment output tables under one data root, shared by the batch and streaming jobs."""

    def __init__(
        self, root: DataRoot, alerts: bool = True, policy: RetryPolicy = RetryPolicy()
    ) -> None:
        self.root = root
        self.journal = root.batches("queue/lead_outcomes", _JOURNAL_SCHEMA)
        self.leads = root.leads()
        self.outbox = root.batches("outbox/lead_alerts", _ALERTS_SCHEMA)
        self.dead_letters = root.batches("queue/dead_letters", _DEAD_LETTERS_SCHEMA)
        self.redrives = root.batches("queue/redrives", _REDRIVES_SCHEMA)
        self.alarms = root.batches("outbox/dead_letter_alarms")
        self.alerts = alerts
        self._policy = policy
        lead_id_snapshot = root.snapshot("state/lead_ids", struct(lead_id=STRING))
        self._lead_ids = IncrementalSummary(
            self.leads, lead_id_snapshot, lambda ids: ids
        )

    def import_history(self, leads: DataFrame) -> None:
        """Import historical leads once, without generating alerts."""
        self.leads.append(leads.select(schemas.LEADS_SCHEMA.names), label="history")

    def finished(self, labels: list[str] | None = None) -> DataFrame:
        """Return messages with a terminal outcome in the given journal batches (default: all)."""
        return self.journal.read(labels).filter(F.col("outcome") != "pending")

    def added_leads(self) -> DataFrame:
        """Return the stored leads, excluding imported history."""
        return self.leads.read([*self.journal.labels(), *self.redrives.labels()])

    def lookups(self) -> DataFrame:
        """Return the leads written by enrichment, with their owner `lookup` status."""
        return (
            self.journal.read()
            .filter(F.col("outcome") == "written")
            .select("lead.*", "lookup")
        )

    def redriven(self) -> DataFrame:
        """Return all dead-lettered messages with their latest `outcome` and `redrives` count."""
        latest = latest_per_key(
            self.redrives.read().drop("alert"), ["delivery_id"], ["redrives"]
        )
        return (
            self.dead_letters.read()
            .drop("outcome")
            .join(latest, "delivery_id", "left")
            .fillna({"outcome": "dead_letter", "redrives": 0})
            .withColumn("finished_at", F.coalesce("last_try_at", "finished_at"))
            .drop("last_try_at")
        )

    def open_dead_letters(self) -> DataFrame:
        """Return the dead letters not yet resolved by a redrive, with their failure `reason`."""
        return (
            self.redriven()
            .filter(F.col("outcome") == "dead_letter")
            .drop("outcome", "lead")
        )

    def with_stored_flag(self, messages: DataFrame) -> DataFrame:
        """Add a `stored` flag: the lead already exists or is marked written in either journal."""
        self._store_leads()
        self._lead_ids.maintain()
        batch_keys = messages.groupBy("lead_id").agg(salt_bitmask("delivery_id"))
        stored_ids = self._lead_ids.read().withColumn("stored", F.lit(True))
        # Join the batch keys first so Spark can broadcast a small batch, not shuffle all leads.
        stored_ids = stored_ids.join(batch_keys, "lead_id")
        flagged = salted_lookup_join(
            messages, stored_ids, "lead_id", "left", "delivery_id"
        )
        return flagged.fillna(False, "stored")

    def waiting(self, new_messages: DataFrame | None = None) -> DataFrame:
        """Return the messages left pending by the last run, unioned with any `new_messages`."""
        pending = self.journal.read_last().filter(F.col("outcome") == "pending")
        pending = pending.select(MESSAGE_COLUMNS)
        if new_messages is None:
            return pending
        return pending.unionByName(new_messages.withColumn("attempts", F.lit(0)))

    def decide(
        self,
        pending: DataFrame,
        read_bodies: BodyReader,
        owners: DataFrame,
        as_of_micros: int | None,
        label: str | None = None,
    ) -> None:
        """Evaluate the attempts due by `as_of_micros` and append the outcomes to the journal.

        `as_of_micros` is in epoch microseconds; None evaluates all attempts. If `owners` cannot be
        read, new leads are stored without an owner.
        """

        def write_journal(owner_versions: DataFrame) -> None:
            # The lookup scans the owners twice, so prefilter to the versions this run can use.
            available_owners = materialize(
                filter_available_owners(owner_versions, successes), "owners"
            )
            outcomes = resolve_message_outcomes(
                messages,
                attempts,
                successes,
                available_owners,
                self._policy,
                as_of_micros,
            )
            self.journal.append(outcomes.withColumn("alert", F.lit(self.alerts)), label)

        with tidy_scratch(self.root.spark):
            messages = materialize(self.with_stored_flag(pending), "messages")
            new_lead_messages = messages.filter("NOT stored")
            bodies = read_bodies(DayRange(new_lead_messages))
            attempts = materialize(
                evaluate_attempts(
                    new_lead_messages, bodies, self._policy, as_of_micros
                ),
                "tries",
            )
            with cached(get_first_successful_attempts(attempts)) as successes:
                try:
                    write_journal(owners)
                except Exception:
                    if is_readable(owners):
                        raise
                    write_journal(
                        empty_dataframe(self.root.spark, schemas.LEAD_OWNERS_SCHEMA)
                    )

    def publish(self) -> None:
        """Write any leads, alerts, dead letters and alarms not yet published from the journal."""
        # All three writers read these rows. The leads write runs first and populates the cache.
        with cached(_filter_publishable(self.journal.read_last())):
            try:
                self._store_and_alert()
            finally:
                self._report_dead_letters()

    def _store_leads(self) -> None:
        for journal in (self.journal, self.redrives):
            self.leads.follow(
                journal, lambda batch: _get_written_leads(_filter_publishable(batch))
            )

    def _store_and_alert(self) -> None:
        def build_alerts(batch: DataFrame) -> DataFrame:
            return lead_alerts(
                _get_written_leads(_filter_publishable(batch).filter("alert"))
            )

        self._store_leads()
        try:
            for journal in (self.journal, self.redrives):
                self.outbox.follow(journal, build_alerts)
        except Exception:
            logger.exception("Could not write lead alerts; the next run writes them")

    def _report_dead_letters(self) -> None:
        def select_dead_letters(batch: DataFrame) -> DataFrame:
            dead_letters = _filter_publishable(batch).filter(
                F.col("outcome") == "dead_letter"
            )
            return dead_letters.select(_DEAD_LETTERS_SCHEMA.names)

        self.dead_letters.follow(self.journal, select_dead_letters)
        self.alarms.follow(self.dead_letters, run_alarm)


def enrich_leads(
    store: LeadStore,
    messages: DataFrame,
    read_bodies: BodyReader,
    owners: DataFrame,
    as_of: datetime | None = None,
    label: str | None = None,
) -> None:
    """Process `messages` up to `as_of`, or to completion if it is None.

    Input messages that an earlier run already journaled are not ingested again.
    """
    if store.journal.exists():
        journaled = DayRange(messages).select_from(store.journal.read())
        messages = messages.join(journaled, "delivery_id", "left_anti")
    as_of_micros = None if as_of is None else to_epoch_micros(as_of)
    store.decide(store.waiting(messages), read_bodies, owners, as_of_micros, label)
    store.publish()


def enrich_from_queue(
    store: LeadStore,
    queue: BatchTable,
    read_bodies: BodyReader,
    owners: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Run `enrich_leads` incrementally on the batches queued since the last call.

    The journal batch takes the label of the last queue batch consumed, so the outcomes and the
    queue offset are committed in a single write.
    """
    new_labels = queue.labels_after(store.journal.labels())
    enrich_leads(
        store,
        queue.read(new_labels),
        read_bodies,
        owners,
        as_of,
        new_labels[-1] if new_labels else None,
    )


def _filter_publishable(journal: DataFrame) -> DataFrame:
    return journal.filter(F.col("outcome").isin("written", "dead_letter"))


def _get_written_leads(journal: DataFrame) -> DataFrame:
    return journal.filter(F.col("outcome") == "written").select("lead.*")
