"""Tests for refreshing the current leads table in one run. All personal data is synthetic."""

from __future__ import annotations

from funnel_analytics.leads import current
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.plans.refresh import refresh_current_leads
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests.builders import at, crm_request, lead_event, table
from tests.comparison import assert_rows


def test_refresh_writes_table_once_and_both_audit_reports(spark, root):
    event_fields = {"date_created": at().isoformat() + "Z"}
    rename_request = crm_request(
        1, at(), lead_event("twice", "Renamed", **event_fields)
    )
    requests = [
        rename_request,
        rename_request,
        crm_request(2, at(), lead_event("gone", action="deleted", **event_fields)),
        crm_request(3, at(), lead_event("new", "New", **event_fields)),
    ]
    owners = [
        (lead_id, "Late", None, "", at(days=1))
        for lead_id in ("twice", "twice", "gone", None)
    ]
    history = [
        ("twice", "Old"),
        ("twice", "Old"),
        ("gone", "Old"),
        ("quiet", None),
        (None, "No id"),
    ]
    store = LeadStore(root)
    store.import_history(table(spark, "leads", history))
    inputs = table(spark, "crm_deliveries", requests), table(
        spark, "lead_owners", owners
    )

    refresh_current_leads(store, *inputs, SAMPLE_KEYS.crm)

    expected = [
        ("twice", "Renamed", "Late", "updated", 1),
        ("twice", "Renamed", "Late", "updated", 1),
        ("new", "New", None, "updated", 0),
        ("quiet", None, None, "kept", 0),
        (None, "No id", None, "kept", 0),
    ]
    assert_rows(
        spark.sql(
            f"SELECT lead_id, display_name, lead_owner FROM {root.database}.current_leads"
        ),
        [row[:3] for row in expected],
    )
    assert_rows(
        root.snapshot("audit/lead_changes")
        .read()
        .select("lead_id", "display_name", "change"),
        [(lead_id, name, change) for lead_id, name, _, change, _ in expected],
    )
    assert_rows(
        root.snapshot("audit/owner_backfill").read().select("lead_id", "filled_fields"),
        [(lead_id, filled_fields) for lead_id, *_, filled_fields in expected],
    )
    assert current.current_leads(root).superseded() == []
