"""Tests for lead enrichment from delayed messages and for updates to the current leads table."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnel_analytics.leads import current, owner_documents
from funnel_analytics.leads.enrichment import LeadStore, enrich_leads
from funnel_analytics.leads.events import extract_lead_events
from funnel_analytics.plans import refresh
from funnel_analytics.schemas import LEAD_OWNERS_SCHEMA
from funnel_analytics.webhooks.landing import (
    ingest_crm,
    lead_messages,
    build_lead_messages,
    triage_crm,
)
from funnel_analytics.webhooks.providers import CRM
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from funnel_analytics.webhooks.triage import accepted, triage
from tests.builders import at, crm_request, lead_event, table
from tests.comparison import assert_rows, rows_of
from tests.faults import failing_writes, stopping_before

REQUESTS = [
    crm_request(1, at(), lead_event("renamed", "First name")),
    crm_request(2, at(seconds=600), lead_event("renamed", "Name at the try")),
    crm_request(3, at(), lead_event("repaired", data=None)),
    crm_request(4, at(seconds=700), lead_event("repaired", "Repaired")),
    crm_request(5, at(), lead_event("broken", data="text")),
    crm_request(6, at(), lead_event("known", data=None)),
    crm_request(7, at(seconds=-1), lead_event("midnight", object_type="opportunity")),
    crm_request(8, at(), lead_event("midnight", "On the next day")),
]
OWNERS = [
    ("renamed", "In time", "a@x.example", "", at(seconds=600)),
    ("renamed", "Too late", "b@x.example", "Quiz", at(seconds=601)),
]
EXISTING_LEADS = [{"lead_id": "known", "processed_at": at(days=-9)}]

EXPECTED_OUTCOMES = [
    (1, "written", 1, at(seconds=600)),
    (2, "skipped", 1, at(seconds=1200)),
    (3, "written", 2, at(seconds=720)),
    (4, "skipped", 1, at(seconds=1300)),
    (5, "dead_letter", 3, at(seconds=840)),
    (6, "skipped", 1, at(seconds=600)),
    (7, "written", 1, at(seconds=599)),
    (8, "skipped", 1, at(seconds=600)),
]
EXPECTED_LEADS = [
    (
        "renamed",
        "Name at the try",
        "Fresh",
        None,
        "In time",
        "a@x.example",
        "",
        at(seconds=600),
    ),
    ("repaired", "Repaired", "Fresh", None, None, None, None, at(seconds=720)),
    ("midnight", None, None, None, None, None, None, at(seconds=599)),
]


def assert_processed_exactly_once(store: LeadStore) -> None:
    """Assert that the store contains exactly the rows expected from processing REQUESTS once."""
    assert_rows(
        store.finished().select("delivery_id", "outcome", "attempts", "finished_at"),
        EXPECTED_OUTCOMES,
    )
    assert_rows(store.added_leads(), EXPECTED_LEADS)
    assert store.leads.read().count() == len(EXPECTED_LEADS) + len(EXISTING_LEADS)
    assert_rows(
        store.outbox.read().select("lead_id"), [lead[:1] for lead in EXPECTED_LEADS]
    )
    assert_rows(
        store.dead_letters.read().select("delivery_id", "reason"),
        [(5, "data_not_an_object")],
    )
    assert_rows(store.alarms.read(), [(at(seconds=840), 1)])


def enrich(
    store: LeadStore, as_of=None, alter_bodies=lambda bodies: bodies, documents=None
):
    spark = store.root.spark
    requests = accepted(
        triage_crm(table(spark, "crm_deliveries", REQUESTS), SAMPLE_KEYS.crm)
    )
    documents = documents or table(spark, "lead_owners", OWNERS)
    store.import_history(table(spark, "leads", EXISTING_LEADS))
    enrich_leads(
        store,
        build_lead_messages(requests),
        lambda _: alter_bodies(requests),
        documents,
        as_of,
    )
    return store


def test_incremental_runs_match_a_single_run(root):
    store = enrich(LeadStore(root), as_of=at(seconds=600))
    assert_rows(store.added_leads().select("lead_id"), [("renamed",), ("midnight",)])
    for as_of in (at(seconds=839), None, None):
        enrich(store, as_of)
    assert_processed_exactly_once(store)


@pytest.mark.parametrize("table_name", ["queue/dead_letters", "processed/leads"])
def test_rerun_recovers_from_crash_between_writes(spark, root, table_name):
    store = LeadStore(root)
    store.import_history(table(spark, "leads", EXISTING_LEADS))
    with stopping_before(table_name):
        enrich(store)
    assert store.outbox.read().count() <= store.leads.read().count() - len(
        EXISTING_LEADS
    )
    assert_processed_exactly_once(enrich(LeadStore(root)))


def test_failed_alert_write_does_not_block_leads_and_is_retried(root):
    with failing_writes("outbox/lead_alerts"):
        store = enrich(LeadStore(root))
    assert_rows(store.added_leads(), EXPECTED_LEADS)

    store.publish()
    payloads = dict(rows_of(store.outbox.read(), "lead_id", "payload"))
    assert json.loads(payloads["midnight"]) == {
        "text": "*New CRM Lead*\nName: None\nLead ID: midnight\nCreated: None\nStatus: None\n"
        "Email: pending\nOwner: pending (not yet assigned)\nFunnel: unknown"
    }


def test_leads_stored_with_alerts_disabled_never_trigger_alerts(root):
    enrich(LeadStore(root, alerts=False), as_of=at(seconds=600))
    store = enrich(LeadStore(root))
    assert_rows(store.added_leads(), EXPECTED_LEADS)
    assert_rows(store.outbox.read().select("lead_id"), [("repaired",)])


def test_missing_or_unreadable_body_dead_letters_only_affected_messages(root):
    def corrupt_bodies(bodies):
        corrupted_body = F.when(F.col("entity_id") == "broken", "{").otherwise(
            F.col("body")
        )
        return bodies.filter("entity_id != 'renamed'").withColumn(
            "body", corrupted_body
        )

    store = enrich(LeadStore(root), alter_bodies=corrupt_bodies)
    assert_rows(store.added_leads(), EXPECTED_LEADS[1:])
    assert_rows(
        store.dead_letters.read().select("delivery_id", "reason"),
        [(1, "missing_body"), (2, "missing_body"), (5, "unreadable_body")],
    )


def test_malformed_owner_document_yields_null_owner(spark, root, tmp_path):
    owners_dir = tmp_path / "owners"
    owners_dir.mkdir()
    (owners_dir / "renamed.json").write_text(
        '{"lead_owner": "Found", "display_name": "stale"}'
    )
    # Deliberately truncated JSON.
    (owners_dir / "repaired.json").write_text('{"lead_owner": "Cut"')
    documents = owner_documents.read_owner_documents(spark, str(owners_dir))
    store = enrich(
        LeadStore(root), documents=owner_documents.parse_owner_documents(documents)
    )
    assert_rows(
        store.lookups().select("display_name", "lookup", "lead_owner"),
        [
            ("Name at the try", "found", "Found"),
            ("Repaired", "unreadable", None),
            (None, "missing", None),
        ],
    )
    assert store.outbox.read().count() == 3


def test_unreadable_owner_source_does_not_block_leads(spark, root, tmp_path):
    missing = owner_documents.try_read_owners(
        spark, lambda: spark.read.parquet(str(tmp_path / "none"))
    )
    assert missing.isEmpty()
    # Deliberately invalid Parquet that only fails when the file is scanned.
    (tmp_path / "owners.parquet").write_text("not a Parquet file")
    corrupt_df = spark.read.schema(LEAD_OWNERS_SCHEMA).parquet(
        str(tmp_path / "owners.parquet")
    )
    added = enrich(LeadStore(root), documents=corrupt_df).added_leads()
    assert_rows(
        added.select("lead_id", "lead_owner"),
        [(lead[0], None) for lead in EXPECTED_LEADS],
    )


def test_consumed_queue_batches_are_not_reread(spark, root):
    store = LeadStore(root)
    documents = table(spark, "lead_owners", OWNERS)
    store.import_history(table(spark, "leads", EXISTING_LEADS))
    ingest_crm(root, table(spark, "crm_deliveries", REQUESTS[:4]), SAMPLE_KEYS.crm)
    refresh.enrich_queued_leads(store, documents, at(seconds=600))
    consumed_files = lead_messages(root).read().inputFiles()

    ingest_crm(root, table(spark, "crm_deliveries", REQUESTS), SAMPLE_KEYS.crm)
    for file in consumed_files:
        Path(file.removeprefix("file://")).write_text("damaged on purpose")
    refresh.enrich_queued_leads(store, documents)
    assert_processed_exactly_once(store)


def test_backfill_fills_missing_fields_idempotently_without_alerts(spark, root):
    stored = table(
        spark, "leads", [("renamed", "Ada", None, None, "Kept", "", None, at())]
    )
    documents = table(spark, "lead_owners", OWNERS)
    assert rows_of(
        current.backfill_owners(root, stored, documents), "filled_fields"
    ) == [(2,)]
    assert rows_of(
        current.backfill_owners(root, stored, documents), "filled_fields"
    ) == [(0,)]
    assert_rows(
        current.current_leads(root).read().drop("changed_at"),
        [("renamed", "Ada", None, None, "Kept", "b@x.example", "Quiz", at())],
    )
    assert not (root.folder / "outbox").exists()


def test_merge_changes_is_idempotent(spark, root):
    stored = table(
        spark, "leads", [("a", "Old", None, None, "Owner", None, None, at()), ("gone",)]
    )
    requests = [
        crm_request(
            1, at(), lead_event("a", "Newest", date_created="2026-08-02T00:00:00")
        ),
        crm_request(
            2,
            at(hours=1),
            lead_event("a", "Resent", date_created="2026-08-01T00:00:00"),
        ),
        crm_request(
            3,
            at(),
            lead_event("gone", action="deleted", date_created="2026-08-02T00:00:00"),
        ),
        crm_request(
            4, at(), lead_event("b", "New", date_created="2026-08-02T00:00:00")
        ),
    ]
    events = extract_lead_events(
        accepted(triage(table(spark, "crm_deliveries", requests), CRM, SAMPLE_KEYS.crm))
    )
    for _ in range(2):
        current.merge_changes(root, stored, events)
        assert_rows(
            current.current_leads(root).read().drop("changed_at"),
            [
                ("a", "Newest", "Fresh", None, "Owner", None, None, at()),
                ("b", "New", "Fresh", None, None, None, None, at()),
            ],
        )


@pytest.mark.parametrize(
    "order", ["backfill merge", "merge backfill", "merge backfill " * 2]
)
def test_merge_and_backfill_are_order_independent(spark, root, order):
    stored = table(spark, "leads", [("gone",), ("kept", "Kept")])
    actions = {"gone": "deleted", "new": "created"}
    event_fields = {"date_created": "2026-08-02T00:00:00"}
    bodies = [
        lead_event(x, "New", action=action, **event_fields)
        for x, action in actions.items()
    ]
    signed_requests = [crm_request(n, at(), body) for n, body in enumerate(bodies)]
    requests = table(spark, "crm_deliveries", signed_requests)
    events = extract_lead_events(accepted(triage(requests, CRM, SAMPLE_KEYS.crm)))
    documents = [
        (lead_id, "Owner", None, None, at()) for lead_id in ("gone", "new", "stranger")
    ]
    for job in order.split():
        if job == "merge":
            current.merge_changes(root, stored, events)
        else:
            current.backfill_owners(
                root, stored, table(spark, "lead_owners", documents)
            )
    leads = spark.sql(
        f"SELECT display_name, lead_owner FROM {root.database}.current_leads"
    )
    assert_rows(leads, [("Kept", None), ("New", "Owner")])


def test_deleted_lead_is_restored_only_by_a_newer_event(spark, root):
    store = LeadStore(root)
    store.import_history(
        table(spark, "leads", [("a", "Old", None, None, "Stored owner")])
    )

    def run_refresh(run_number: int, *changes: tuple[str, str, int]) -> list[tuple]:
        requests = [
            crm_request(
                10 * run_number + n,
                at(days=run_number),
                lead_event(
                    lead_id,
                    action,
                    action=action,
                    date_created=f"2026-08-0{day}T00:00:00",
                ),
            )
            for n, (lead_id, action, day) in enumerate(changes)
        ]
        deliveries = table(spark, "crm_deliveries", requests)
        documents = table(
            spark, "lead_owners", [(x, "Late", None, None, at(days=9)) for x in "ab"]
        )
        leads = refresh.refresh_current_leads(
            store, deliveries, documents, SAMPLE_KEYS.crm
        )
        return rows_of(leads, "lead_id", "display_name", "lead_owner")

    assert run_refresh(1, ("a", "deleted", 2)) == []
    assert run_refresh(2, ("a", "resent", 1), ("b", "created", 1)) == [
        ("b", "created", "Late")
    ]
    assert run_refresh(3, ("a", "updated", 3))[0] == ("a", "updated", "Stored owner")
    assert_rows(store.leads.read().select("display_name"), [("Old",), ("created",)])
    assert_rows(store.outbox.read().select("lead_id"), [("b",)])
