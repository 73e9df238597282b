"""Tests dead-letter redrive against a sequential reference. The malformed bodies are synthetic."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.leads.redrive import redrive_dead_letters
from funnel_analytics.plans.refresh import enrich_queued_leads
from funnel_analytics.webhooks.landing import ingest_crm
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests.builders import to_text, at, crm_request, lead_event, table
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before


def raw_event_path(lead_id: str, day: int) -> str:
    return f"raw/crm_events/dt={at(days=day).date()}/crm_event_{lead_id}.json"


def test_redrive_matches_sequential_retries_regardless_of_run_time(spark, root):
    rng = Random(0)
    leads = [f"l{n}" for n in range(40)]
    # The offsets hit both boundaries exactly: the end of the third attempt and the 14-day limit.
    failed = [
        (n, rng.choice(leads), rng.randrange(2), rng.randrange(2)) for n in range(90)
    ]
    offsets = [0, 840, 841, 842, 5000, 5000, 14 * 86400, 14 * 86400 + 1, 14 * 86400 + 2]
    repairs = [
        (
            at(days=day, seconds=rng.choice(offsets)),
            n,
            lead_id,
            day,
            rng.random() < 0.25,
        )
        for n, (_, lead_id, day, _) in enumerate(rng.choices(failed, k=200))
    ]

    stored_ids, written = set(leads[:5]), []
    outcomes = {n: ["dead_letter", 0] for n, *_ in failed}
    for landed_at, refetch_id, lead_id, day, is_valid in sorted(repairs):
        for n, *path_key, second in failed:
            age = landed_at - at(days=day, seconds=second)
            in_window = timedelta(seconds=840) < age <= timedelta(days=14)
            if (
                path_key == [lead_id, day]
                and in_window
                and outcomes[n][0] == "dead_letter"
            ):
                outcomes[n][1] += 1
                if lead_id in stored_ids:
                    outcomes[n][0] = "skipped"
                elif is_valid:
                    outcomes[n][0] = "written"
                    stored_ids.add(lead_id)
                    owner = "Owner" if landed_at >= at(days=1) else None
                    written.append((lead_id, f"repair {refetch_id}", owner, landed_at))

    requests = [
        *(
            crm_request(n, at(days=d, seconds=s), lead_event(x, data=None))
            for n, x, d, s in failed
        ),
        *(
            crm_request(100 + n, at(days=30), lead_event(lead))
            for n, lead in enumerate(leads[:5])
        ),
    ]
    invalid_bodies = [None, "{", "[]", to_text(lead_event("any", data="text"))]
    refetches = [
        (
            (
                n,
                raw_event_path(lead_id, day),
                landed_at,
                to_text(lead_event("other", f"repair {n}")),
            )
            if is_valid
            else (
                n,
                raw_event_path(lead_id, day),
                landed_at,
                rng.choice(invalid_bodies),
            )
        )
        for landed_at, n, lead_id, day, is_valid in repairs
    ]
    owners = table(
        spark, "lead_owners", [(x, "Owner", None, None, at(days=1)) for x in leads]
    )
    store = LeadStore(root)
    refetches = table(spark, "crm_refetches", refetches)
    ingest_crm(root, table(spark, "crm_deliveries", requests), SAMPLE_KEYS.crm)
    enrich_queued_leads(store, owners)

    with stopping_before("processed/leads"):
        redrive_dead_letters(store, refetches, owners, as_of=at(days=1, seconds=841))
    for _ in range(2):
        redrive_dead_letters(store, refetches, owners)

    expected = [(n, *outcome) for n, outcome in outcomes.items()]
    assert_rows(store.redriven().select("delivery_id", "outcome", "redrives"), expected)
    recovered = store.added_leads().filter("display_name LIKE 'repair%'")
    assert_rows(
        recovered.select("lead_id", "display_name", "lead_owner", "processed_at"),
        written,
    )
    assert_rows(
        store.outbox.read().select("lead_id"), [(lead_id,) for lead_id in stored_ids]
    )
    unresolved = {
        (n, "data_not_an_object")
        for n, status, _ in expected
        if status == "dead_letter"
    }
    assert (
        set(rows_of(store.open_dead_letters(), "delivery_id", "reason")) == unresolved
    )
