"""Test that enrichment prunes irrelevant owners and attempts. All personal data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql import functions as F

from funnel_analytics.leads.enrichment import LeadStore, enrich_leads
from funnel_analytics.leads.messages import RetryPolicy, evaluate_attempts
from funnel_analytics.sources import scratch
from funnel_analytics.webhooks.landing import build_lead_messages, triage_crm
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from funnel_analytics.webhooks.triage import accepted
from tests.builders import at, crm_request, lead_event, table
from tests.comparison import assert_rows
from tests.counting import counted
from tests.test_leads import OWNERS, REQUESTS, assert_processed_exactly_once, enrich


def triage_accepted_requests(spark, requests):
    return accepted(
        triage_crm(table(spark, "crm_deliveries", requests), SAMPLE_KEYS.crm)
    )


def test_owners_are_scanned_once_and_edge_cases_do_not_affect_output(spark, root):
    edge_cases = [
        (None, "No lead", None, None, at()),
        ("repaired", "No time", None, None, None),
        ("midnight", "Replaced", None, None, at(days=-1)),
        ("midnight", None, None, None, at()),
        ("unheard of", "No request", None, None, at()),
    ]
    versions = [*OWNERS, *OWNERS, *edge_cases]
    owners, rows_read = counted(table(spark, "lead_owners", versions))
    assert_processed_exactly_once(enrich(LeadStore(root), documents=owners))
    assert rows_read.value == len(versions)


def test_skips_retry_of_same_valid_body(spark):
    requests = triage_accepted_requests(spark, REQUESTS)
    prior_attempts = F.when(F.col("delivery_id") == 2, 1).otherwise(0)
    messages = (
        build_lead_messages(requests)
        .filter("delivery_id <= 6")
        .withColumn("attempts", prior_attempts)
    )
    attempts = evaluate_attempts(
        messages, requests.filter("entity_id != 'known'"), RetryPolicy(), None
    )
    assert_rows(
        attempts.select("delivery_id", "attempt", "failure"),
        [
            (1, 1, None),
            (2, 2, None),
            (3, 1, "data_not_an_object"),
            (3, 2, None),
            (4, 1, None),
            *((5, attempt, "data_not_an_object") for attempt in (1, 2, 3)),
            *((6, attempt, "missing_body") for attempt in (1, 2, 3)),
        ],
    )


def test_empty_inputs_produce_no_output(spark, root):
    store = LeadStore(root)
    requests = triage_accepted_requests(spark, [])
    enrich_leads(
        store,
        build_lead_messages(requests),
        lambda _: requests,
        table(spark, "lead_owners"),
    )
    assert store.finished().isEmpty() and store.added_leads().isEmpty()


def test_scratch_tables_are_not_rescanned_for_deduplication_or_salting(root):
    original_write_and_read = scratch._write_and_read
    read_stats = {}

    def counting_write_and_read(df, folder):
        stored = original_write_and_read(df, folder)
        df, rows_read = counted(stored)
        read_stats[folder.path.rpartition("/")[2].split("-")[0]] = (
            rows_read,
            stored.count(),
        )
        return df

    with patch.object(scratch, "_write_and_read", counting_write_and_read):
        assert_processed_exactly_once(enrich(LeadStore(root)))
    for name, max_scans in {"messages": 3, "tries": 2}.items():
        rows_read, row_count = read_stats[name]
        assert rows_read.value <= max_scans * row_count, name


def test_outcomes_of_failed_duplicate_pending_and_incomplete_messages(spark, root):
    # Synthetic requests: the first five have a malformed body and arrive the day before the rest.
    malformed = [
        crm_request(n, at(seconds=-1), lead_event("a", data=None)) for n in range(5)
    ]
    valid = [crm_request(n, at(hours=n - 5), lead_event("a")) for n in (5, 5, 6)]
    edge_cases = [crm_request(n, at(), lead_event(f"odd {n}")) for n in (7, 8)]
    requests = triage_accepted_requests(spark, [*malformed, *valid, *edge_cases])
    delivery_id = F.col("delivery_id")
    null_delivery_by_column = {"lead_id": 7, "dt": 8, "due_at": 8}
    messages = build_lead_messages(requests).withColumns(
        {
            name: F.when(delivery_id != n, F.col(name))
            for name, n in null_delivery_by_column.items()
        }
    )
    store = LeadStore(root)
    owners = table(spark, "lead_owners")
    enrich_leads(
        store, messages, lambda days: days.select_from(requests), owners, at(minutes=30)
    )
    assert_rows(
        store.journal.read().select("delivery_id", "outcome", "attempts"),
        [
            *((n, "skipped", 2) for n in range(5)),
            (5, "written", 1),
            (5, "written", 1),
            (6, "pending", 0),
            (7, "dead_letter", 3),
            (8, "pending", 0),
        ],
    )
