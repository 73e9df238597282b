"""Tests for locating deleted leads' records in a data root. All personal data is synthetic."""

from __future__ import annotations

from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.plans.erasure import deleted_lead_traces
from funnel_analytics.plans.refresh import refresh_current_leads
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests.builders import at, crm_request, lead_event, table
from tests.comparison import assert_rows, rows_of


def test_traces_only_currently_deleted_leads_to_their_files(spark, root):
    changes = [
        ("gone", "created"),
        ("gone", "updated"),
        ("gone", "deleted"),
        ("back", "deleted"),
        ("back", "updated"),
        ("kept", "created"),
    ]
    requests = []
    for day, (lead_id, action) in enumerate(changes):
        event = lead_event(
            lead_id, action=action, date_created=at(days=day).isoformat()
        )
        requests.append(crm_request(day, at(days=day), event))
    owners = table(
        spark, "lead_owners", [("gone", "Sam", "ada@example.org", "ads", at())]
    )
    deliveries = table(spark, "crm_deliveries", requests)
    refresh_current_leads(LeadStore(root), deliveries, owners, SAMPLE_KEYS.crm)

    traces = deleted_lead_traces(root).cache()
    assert_rows(
        traces.select("lead_id", "deleted_at").distinct(), [("gone", at(days=2))]
    )
    assert dict(rows_of(traces.groupBy("table_path").sum("row_count"))) == {
        "raw/crm_events": 3,
        "audit/crm_requests": 3,
        "queue/lead_messages": 3,
        "queue/lead_outcomes": 3,
        "processed/leads": 1,
        "outbox/lead_alerts": 1,
        "state/last_lead_changes": 1,
        "state/second_owner_lookups": 1,
    }
    raw_files = [
        row.file for row in traces.filter("table_path = 'raw/crm_events'").collect()
    ]
    assert_rows(spark.read.parquet(*raw_files).select("entity_id"), [("gone",)] * 3)


def test_empty_root_has_no_traces(root):
    assert deleted_lead_traces(root).isEmpty()
