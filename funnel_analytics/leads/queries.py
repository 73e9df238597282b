"""Lead jobs and audit queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.leads import changes, current, owners
from funnel_analytics.leads.enrichment import LeadStore, enrich_leads
from funnel_analytics.leads.events import extract_lead_events
from funnel_analytics.leads.redrive import redrive_dead_letters
from funnel_analytics.schemas import LEAD_OWNERS_SCHEMA
from funnel_analytics.session import run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.sources.tables import empty_dataframe
from funnel_analytics.webhooks.landing import build_lead_messages, triage_crm
from funnel_analytics.webhooks.providers import CRM
from funnel_analytics.webhooks.queries import load_keys, load_requests
from funnel_analytics.webhooks.triage import accepted


def lead_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each new lead once, with its owner as of processing time; return the added leads."""
    return load_enriched(
        spark, data_dir, load_table(spark, data_dir, "lead_owners")
    ).added_leads()


def lead_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment and return the chat alerts written to the outbox."""
    store = load_enriched(spark, data_dir, load_table(spark, data_dir, "lead_owners"))
    return store.outbox.read().drop("payload")


def lead_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment and return each message's outcome: written, skipped or dead letter."""
    # Owner data does not affect message outcomes.
    finished = load_enriched(
        spark, data_dir, empty_dataframe(spark, LEAD_OWNERS_SCHEMA)
    ).finished()
    return finished.select(
        "delivery_id", "lead_id", "outcome", "attempts", "finished_at"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment, then redrive dead letters with refetched bodies; one row per dead letter."""
    owner_documents, refetches = load_tables(
        spark, data_dir, "lead_owners", "crm_refetches"
    )
    store = load_enriched(spark, data_dir, owner_documents)
    redrive_dead_letters(store, refetches, owner_documents)
    lead_columns = (
        "lead.display_name",
        "lead.status_label",
        "lead.lead_owner",
        "lead.processed_at",
    )
    return store.redriven().select(
        "delivery_id", "lead_id", "outcome", "redrives", *lead_columns
    )


def lead_owner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of stored leads that the owner lookup missed."""
    return owners.compute_owner_coverage(load_table(spark, data_dir, "leads"))


def owner_lookup_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many new leads would get an owner at each lookup delay."""
    requests = accepted(load_requests(spark, data_dir, CRM))
    arrivals = requests.withColumnRenamed("entity_id", "lead_id")
    owner_documents, stored_leads = load_tables(spark, data_dir, "lead_owners", "leads")
    return owners.compute_lookup_delay_curve(arrivals, owner_documents, stored_leads)


def lead_owner_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill owners for the stored leads; return one row per lead showing what was filled."""
    leads, owner_documents = load_tables(spark, data_dir, "leads", "lead_owners")
    return current.backfill_owners(
        DataRoot.scratch(spark, "owner-backfill"), leads, owner_documents
    )


def leads_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CRM's create, update and delete events to the stored leads."""
    stored_leads = load_table(spark, data_dir, "leads")
    events = _events(spark, data_dir)
    return current.merge_changes(
        DataRoot.scratch(spark, "lead-merge"), stored_leads, events
    )


def lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each lead."""
    return changes.build_status_periods(_events(spark, data_dir))


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of transitions between each pair of lead statuses."""
    return changes.summarize_status_transitions(
        materialize(lead_status_history(spark, data_dir), "periods")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_lead_events(accepted(load_requests(spark, data_dir, CRM)))


def load_enriched(
    spark: SparkSession, data_dir: str, owner_documents: DataFrame
) -> LeadStore:
    """Run enrichment on all CRM requests in `data_dir` and return the resulting scratch store."""
    deliveries, history = load_tables(spark, data_dir, "crm_deliveries", "leads")
    store = LeadStore(DataRoot.scratch(spark, "enrichment"))
    requests, _ = run_concurrently(
        spark,
        lambda: materialize(
            accepted(triage_crm(deliveries, load_keys(spark).crm)), "crm-requests"
        ),
        lambda: store.import_history(history),
    )
    enrich_leads(
        store,
        build_lead_messages(requests),
        lambda days: days.select_from(requests),
        owner_documents,
    )
    return store
