"""Tests for reads per micro-batch in the lead stream. All requests and people are synthetic."""

from __future__ import annotations

from unittest.mock import patch

from funnel_analytics.leads.enrichment import LeadStore
from tests.counting import counted
from tests.test_leads import EXPECTED_OUTCOMES, assert_processed_exactly_once, enrich


def test_leads_alerts_and_dead_letters_share_one_journal_scan(root):
    store = LeadStore(root)
    with patch.object(store, "publish"):
        enrich(store)
    batch, rows_read = counted(store.journal.read_last())
    with patch.object(store.journal, "_read", lambda _: batch):
        store.publish()
    assert_processed_exactly_once(store)
    assert rows_read.value == len(EXPECTED_OUTCOMES)


def test_empty_journal_publishes_nothing(root):
    store = LeadStore(root)
    store.publish()
    assert not (
        store.leads.exists() or store.outbox.exists() or store.dead_letters.exists()
    )
