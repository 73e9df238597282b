"""Tests for webhook signature verification, triage and ingestion. Keys and bodies are synthetic."""

from __future__ import annotations

import base64
from pathlib import Path

from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import BOOKING, BOOKING_SIGNATURE_HEADER, CRM
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from funnel_analytics.webhooks.replay import replay_rejected_requests
from funnel_analytics.webhooks.triage import triage
from tests.builders import (
    TIKTOK,
    to_text,
    at,
    booking_event,
    booking_request,
    crm_request,
    digest,
    lead_event,
    webhook_request,
    table,
)
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before


def test_booking_signature_headers(spark):
    body = to_text(booking_event("b1"))
    valid_digest = digest(SAMPLE_KEYS.booking.encode(), f"17.{body}")
    expected_by_headers = {
        (f"t=17,v1={valid_digest}",): True,
        (f"t=1,v0=a=b,v1={valid_digest},t=17",): True,
        (f"t=17,v1={valid_digest}", "t=0,v1=0"): True,
        ("t=0,v1=0", f"t=17,v1={valid_digest}"): False,
        (f"t=17, v1={valid_digest}",): False,
        (f"t=17,v1={valid_digest},",): False,
        (f"t=17,v1={valid_digest.upper()}",): False,
        (f"v1={valid_digest}",): False,
        (): False,
    }
    requests = [
        webhook_request(
            delivery_id,
            at(),
            body,
            *((BOOKING_SIGNATURE_HEADER.upper(), v) for v in values),
        )
        for delivery_id, values in enumerate(expected_by_headers)
    ]
    triaged = triage(
        table(spark, "booking_deliveries", requests), BOOKING, SAMPLE_KEYS.booking
    )
    assert_rows(
        triaged.select("delivery_id", "verified"),
        enumerate(expected_by_headers.values()),
    )


def test_crm_outcomes_in_order_of_precedence(spark):
    encoded = crm_request(2, at(), lead_event("é"))
    encoded |= {
        "body": base64.b64encode(encoded["body"].encode()),
        "is_base64_encoded": True,
    }
    requests = [
        crm_request(1, at(), lead_event("own")),
        encoded,
        crm_request(
            3,
            at(),
            {"event": {"object_type": "lead", "lead_id": "", "data": {"id": "d"}}},
        ),
        crm_request(
            4, at(), {"event": {"object_type": "opportunity", "data": {"id": "o"}}}
        ),
        crm_request(5, at(), "[]"),
        crm_request(6, at(), "{}") | {"body": "altered"},
        crm_request(7, at(), ""),
    ]
    triaged = triage(table(spark, "crm_deliveries", requests), CRM, SAMPLE_KEYS.crm)
    assert_rows(
        triaged.select("delivery_id", "outcome", "status_code", "entity_id"),
        [
            (1, "accepted", 200, "own"),
            (2, "accepted", 200, "é"),
            (3, "accepted", 200, "d"),
            (4, "ignored", 200, None),
            (5, "invalid_json", 400, None),
            (6, "invalid_signature", 401, None),
            (7, "invalid_signature", 401, None),
        ],
    )


def test_malformed_key_rejects_requests_unless_verification_is_disabled(spark, caplog):
    deliveries = table(spark, "crm_deliveries", [crm_request(1, at(), lead_event("a"))])
    assert rows_of(triage(deliveries, CRM, "not hex"), "outcome") == [
        ("invalid_signature",)
    ]
    unverified = landing.triage_crm(deliveries, "not hex", require_signature=False)
    assert rows_of(unverified, "outcome", "verified") == [("accepted", False)]
    assert "checking is OFF" in caplog.text
    assert "not hex" not in caplog.text


def test_signing_key_does_not_leak_into_query_plan_or_repr(spark, samples, capsys):
    deliveries = spark.read.parquet(str(samples / "sf0.001/booking_deliveries.parquet"))
    triaged = triage(deliveries, BOOKING, SAMPLE_KEYS.booking)
    triaged.collect()
    triaged.explain(extended=True)
    output = (capsys.readouterr().out + repr(SAMPLE_KEYS)).lower()
    for pad in (0x00, 0x36, 0x5C):
        assert (
            bytes(byte ^ pad for byte in SAMPLE_KEYS.booking.encode()).hex()
            not in output
        )
    assert SAMPLE_KEYS.booking not in output


def test_raw_layer_keeps_latest_body_per_day_across_runs(spark, root, tmp_path: Path):
    event = booking_event("b1", name="é é", tracking={"utm_source": TIKTOK})
    latest_body = " " + to_text(event).replace("é", "\\u00e9", 1) + "\n"
    requests = [
        booking_request(1, at(hours=9), latest_body),
        booking_request(2, at(hours=8), booking_event("b1")),
        booking_request(3, at(hours=24), booking_event("b1")),
        booking_request(4, at(hours=10), booking_event("b1")) | {"headers": []},
    ]
    for batch in (requests[:1], requests, requests):
        deliveries = table(spark, "booking_deliveries", batch)
        delivery_log = landing.ingest_bookings(root, deliveries, SAMPLE_KEYS.booking)

    assert_rows(
        delivery_log.select("delivery_id", "channel"),
        [(1, TIKTOK), (2, None), (3, None), (4, None)],
    )
    assert_rows(
        landing.read_raw_layer(root, BOOKING).select("delivery_id", "writes", "body"),
        [(1, 2, latest_body), (3, 1, requests[2]["body"])],
    )
    partitions = sorted(
        path.name for path in tmp_path.glob("root/raw/booking_events/dt=*")
    )
    assert partitions == ["dt=2026-08-03", "dt=2026-08-04"]


def test_message_is_enqueued_once_and_only_after_body_is_written(spark, root):
    deliveries = table(spark, "crm_deliveries", [crm_request(1, at(), lead_event("a"))])
    with stopping_before("raw/crm_events"):
        landing.ingest_crm(root, deliveries, SAMPLE_KEYS.crm)
    assert landing.lead_messages(root).read().isEmpty()

    for _ in range(2):
        landing.ingest_crm(root, deliveries, SAMPLE_KEYS.crm, delay_seconds=60)
    path = "raw/crm_events/dt=2026-08-03/crm_event_a.json"
    assert_rows(
        landing.lead_messages(root).read(),
        [(1, "a", path, at().date(), at(seconds=60))],
    )
    assert landing.raw_bodies_table(root, CRM).read().count() == 1


def test_replay_with_alternate_key_recovers_requests_without_overwriting_newer_bodies(
    spark, root
):
    def sign_with_alternate_key(delivery_id: int, hour: int, event: object) -> dict:
        body = to_text(event)
        signature = ("Close-Sig-Hash", digest(b"made-up other key", f"17{body}"))
        return webhook_request(
            delivery_id, at(hours=hour), body, signature, ("Close-Sig-Timestamp", "17")
        )

    requests = [
        *(
            crm_request(n, at(hours=2), lead_event(lead_id))
            for n, lead_id in enumerate("ab")
        ),
        sign_with_alternate_key(2, 1, lead_event("a")),
        sign_with_alternate_key(3, 2, lead_event("b")),
        sign_with_alternate_key(4, 1, lead_event("c")),
        sign_with_alternate_key(5, 2, lead_event("c")),
        sign_with_alternate_key(6, 1, []),
        webhook_request(7, at(), to_text(lead_event("d"))),
    ]
    deliveries = table(spark, "crm_deliveries", requests)
    landing.ingest_crm(root, deliveries, SAMPLE_KEYS.crm)
    for _ in range(2):
        replayed = replay_rejected_requests(
            root, CRM, deliveries, b"made-up other key".hex()
        )
        assert_rows(
            replayed.select("delivery_id", "outcome", "effect"),
            [
                (2, "accepted", "superseded"),
                (3, "accepted", "replaced"),
                (4, "accepted", "superseded"),
                (5, "accepted", "added"),
                (6, "invalid_json", None),
                (7, "invalid_signature", None),
            ],
        )
    assert_rows(
        landing.read_raw_layer(root, CRM).select("delivery_id"), [(0,), (3,), (5,)]
    )
    assert_rows(
        landing.lead_messages(root).read().select("delivery_id"),
        [(n,) for n in range(6)],
    )
