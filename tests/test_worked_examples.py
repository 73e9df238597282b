"""Tests for audit, mart and journey queries on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from funnel_analytics.cli import discover_queries
from funnel_analytics.marts import cost
from tests.builders import (
    FACEBOOK,
    ORGANIC,
    TIKTOK,
    YOUTUBE,
    to_text,
    at,
    booking_event,
    booking_request,
    crm_request,
    make_df,
    lead_event,
    webhook_request,
    table,
    view,
    write_tables,
)
from tests.comparison import assert_rows

QUERIES = discover_queries()
JULY, AUGUST = date(2026, 7, 1), date(2026, 8, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given rows; all other tables are empty."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def day(offset: int) -> date:
    return at(days=offset).date()


def booked(columns: str, *rows: tuple) -> list[dict]:
    """Build booking rows in ingestion order from tuples of `booking_id` and the named columns."""
    column_names = ["booking_id", *columns.split()]
    return [
        dict(zip(column_names, row), source_file=f"{n:04}")
        for n, row in enumerate(rows)
    ]


def make_spend_reports(*files: list[tuple]) -> list[tuple]:
    """Build spend files, oldest first, from lists of `(day offset, channel, amount)` records."""

    def make_record(offset: int, channel: str | None, amount: object) -> dict:
        return {"date": str(day(offset)), "channel": channel, "spend": amount}

    bodies = ([make_record(*values) for values in file] for file in files)
    return [(f"{n}.json", to_text(body)) for n, body in enumerate(bodies)]


def video_files(*files: tuple[int, str, object]) -> list[tuple]:
    """Build raw files for media "m" from `(day offset, name, body)` tuples."""
    return [
        (f"media_id=m/dt={day(d)}/{name}.json", to_text(body))
        for d, name, body in files
    ]


def test_redelivery_after_midnight_is_counted_on_received_date(run):
    times = [at(hours=23), at(hours=23, seconds=1.9), at(hours=25)]
    requests = [
        booking_request(n, time, booking_event("a")) for n, time in enumerate(times)
    ]
    result = run(
        "webhook_redelivery_audit",
        booking_deliveries=[*requests, booking_request(9, at(), booking_event("b"))],
        crm_deliveries=[crm_request(1, at(), lead_event("l"))],
    )
    assert_rows(
        result,
        [
            ("booking", day(0), 3, 1, 0, 1),
            ("booking", day(1), 1, 1, 1, 7200),
            ("crm", day(0), 1, 0, 0, None),
        ],
    )


def test_signature_failures_distinguish_wrong_digest_from_missing_signature(run):
    valid = crm_request(1, at(), lead_event("l"))
    # Both bodies are modified after signing, and the second is also invalid JSON.
    tampered = valid | {"delivery_id": 2, "body": valid["body"] + " "}
    malformed = valid | {"delivery_id": 3, "body": "{", "received_at": at(hours=2)}
    deliveries = [
        valid,
        tampered,
        malformed,
        webhook_request(4, at(hours=1), valid["body"]),
    ]
    assert_rows(
        run("webhook_signature_failures", crm_deliveries=deliveries),
        [
            ("crm", day(0), "wrong_digest", 2, 1, at(), at(hours=2), 0.5),
            ("crm", day(0), "no_signature", 1, 1, at(hours=1), at(hours=1), 0.25),
        ],
    )


def test_channel_map_audits_report_stale_and_unmapped_event_types(run):
    bookings = booked(
        "event_type_id booked_at meeting_name",
        ("a", "mapped", at()),
        ("a", "mapped", at()),
        (None, "mapped", at(days=2)),
        ("b", "new", at(), "Call (YT)"),
        ("b", "new", at(days=1), "Demo FB"),
        ("c", "other", None, "MATCH"),
    )
    tables = {
        "bookings": bookings,
        "channel_map": [("mapped", FACEBOOK), ("stale", TIKTOK)],
    }
    assert_rows(
        run("channel_map_coverage", **tables),
        [("mapped", FACEBOOK, 2, at(days=2)), ("stale", TIKTOK, 0, None)],
    )
    assert_rows(
        run("unmapped_event_types", **tables),
        [
            ("new", 1, at(), at(days=1), "Call (YT)", YOUTUBE),
            ("other", 1, None, None, "MATCH", None),
        ],
    )


def test_campaign_values_are_classified_without_normalization(run):
    ip_candidates = ["1.2.3.255", "001.2.3.4", "1.2.3.256", "1.2.3.4\n"]
    values = [None, FACEBOOK, FACEBOOK.upper(), "", *ip_candidates]
    assert_rows(
        run(
            "utm_quality",
            bookings=booked("campaign_raw", *((None, value) for value in values)),
        ),
        [
            ("null", 1, 0.125),
            ("tracked", 1, 0.125),
            ("ip_address", 2, 0.25),
            ("other", 4, 0.5),
        ],
    )


def test_attribution_precedence_is_event_type_then_campaign_then_source_then_answer(
    run,
):
    utm_params = {"utm_campaign": YOUTUBE, "utm_source": TIKTOK}
    answers = [{"question": "Which Channel?", "answer": f" {YOUTUBE} "}]
    events = [
        booking_event("a", "paid", tracking=utm_params),
        booking_event("b", tracking=utm_params),
        booking_event(
            "c", tracking={"utm_source": TIKTOK}, questions_and_answers=answers
        ),
        booking_event("d", questions_and_answers=answers),
        *[booking_event("e")] * 2,
    ]
    files = [(f"{n}.json", to_text(event)) for n, event in enumerate(events)]
    assert_rows(
        run(
            "attribution_rule_audit",
            booking_files=files,
            channel_map=[("paid", FACEBOOK)],
        ),
        [
            ("event_type", FACEBOOK, YOUTUBE, 1),
            ("utm_campaign", YOUTUBE, YOUTUBE, 1),
            ("utm_source", TIKTOK, TIKTOK, 1),
            ("answer", YOUTUBE, YOUTUBE, 1),
            ("none", None, None, 2),
        ],
    )


def test_back_to_back_meetings_do_not_overlap(run):
    bookings = booked(
        "employee_email meeting_start_time meeting_end_time status",
        ("first", "h", at(), at(hours=1)),
        ("next", "h", at(hours=1), at(hours=2)),
        ("twin", "h", at(hours=1), at(hours=2)),
        ("long", "h", at(hours=1.5), at(days=9)),
        ("inside", "h", at(days=8), at(days=8, hours=1)),
        ("elsewhere", "H", at(), at(hours=1)),
        ("dropped", "h", at(), at(hours=1)),
        ("dropped", "h", at(), at(hours=1), "canceled"),
    )
    assert_rows(
        run("host_double_bookings", bookings=bookings).select(
            "booking_id", "overlapping_meetings"
        ),
        [("next", 2), ("twin", 2), ("long", 3), ("inside", 1)],
    )


def test_spend_gaps_show_backfill_from_later_report(run):
    def make_spend_file(offset: int, body: object) -> tuple:
        return f"dt={day(offset)}/spend.json", to_text(body)

    # The second file is intentionally truncated.
    backfill = [{"date": str(day(offset))} for offset in (1, 3, 4)]
    files = [
        make_spend_file(0, [{"date": str(day(0))}]),
        make_spend_file(2, "[{"),
        make_spend_file(3, []),
        make_spend_file(4, backfill),
    ]
    assert_rows(
        run("spend_report_gaps", spend_files=files),
        [
            (day(1), "missing", day(4), 3),
            (day(2), "unreadable", None, None),
            (day(3), "empty", day(4), 1),
        ],
    )


def test_unparseable_amount_is_not_counted_as_revision(run):
    files = make_spend_reports(
        [(0, FACEBOOK, 100), (1, FACEBOOK, 50), (2, FACEBOOK, None)],
        [(0, FACEBOOK, 90), (1, FACEBOOK, "n/a"), (2, FACEBOOK, 7)],
        [(0, FACEBOOK, None)],
    )
    result = run("spend_revision_impact", spend_files=files)
    assert_rows(result, [(FACEBOOK, AUGUST, 2, 2, 150.0, 147.0, -3.0)])


def test_lead_counts_as_missed_only_when_owner_and_email_are_both_missing(run):
    fields = [(None, None), ("", ""), (" ", None), (None, "a@x.example")]
    leads = [(str(n), None, None, None, *pair) for n, pair in enumerate(fields)]
    assert_rows(run("lead_owner_coverage", leads=leads), [(4, 2, 0.5)])


def test_longer_lookup_delay_finds_more_owners_until_one_is_unassigned(run):
    arrivals = [("a", at()), ("a", at(days=3)), ("b", at()), ("stored", at())]
    result = run(
        "owner_lookup_delay_curve",
        crm_deliveries=[
            crm_request(n, t, lead_event(x)) for n, (x, t) in enumerate(arrivals)
        ],
        leads=[("stored",)],
        lead_owners=[
            ("a", "Owner", None, None, at(hours=1)),
            ("b", "Owner", None, None, at(hours=6, microseconds=1)),
            ("b", "", None, None, at(days=3)),
        ],
    )
    owned_by_delay = {600: 0, 3600: 1, 21600: 1, 86400: 2, 172800: 2, 604800: 1}
    assert_rows(
        result,
        [(delay, 2, owned, owned / 2) for delay, owned in owned_by_delay.items()],
    )


def test_status_transitions_use_event_time_not_arrival_time(run):
    changes = [("a", "Won", 9), ("a", "Fresh", 0), ("a", "Fresh", 2), ("b", "Fresh", 0)]
    changes += [("b", "Won", 3), ("c", "Fresh", 0)]
    events = [
        lead_event(
            lead_id,
            data={"status_label": status},
            date_created=at(hours=hour).isoformat(),
        )
        for lead_id, status, hour in changes
    ]
    deliveries = [crm_request(n, at(days=1), event) for n, event in enumerate(events)]
    assert_rows(
        run("lead_status_transitions", crm_deliveries=deliveries),
        [
            ("Fresh", "Won", 2, 6.0, 2 / 3),
            ("Fresh", None, 1, None, 1 / 3),
            ("Won", None, 2, None, 1.0),
        ],
    )


def test_only_new_events_overflow_and_past_cursor_ahead_pull_does_not_mask_failure(run):
    def make_listing(media_id: str, new_count: int) -> list[dict]:
        times = [at(hours=1)] * new_count + [at(hours=-1)] * (1001 - new_count)
        return [view(str(n), time, media_id=media_id) for n, time in enumerate(times)]

    feed = [
        *make_listing("long list", 5),
        *make_listing("flood", 1001),
        view("e", at(), media_id="future"),
        view("e", at(), media_id="was blind", pulled_at=at(hours=1)),
        view(None, None, media_id="was blind", http_status=503),
    ]
    cursors = {
        "long list": at(),
        "flood": at(),
        "future": at(days=8),
        "was blind": at(days=1),
    }
    tracked = [*cursors.items(), ("idle",)]
    result = run("video_cursor_health", video_feed=feed, tracked_media=tracked)
    assert_rows(
        result.select("media_id", "pulls", "blind_pulls", "oversize_pulls", "state"),
        [
            ("long list", 1, 0, 0, "healthy"),
            ("flood", 1, 0, 1, "overflowing"),
            ("future", 1, 1, 0, "cursor_ahead"),
            ("was blind", 2, 1, 0, "failing"),
            ("idle", 0, 0, 0, "never_listed"),
        ],
    )


def test_reverting_to_previous_name_creates_new_metadata_version(run):
    names = {0: "A", 3: "A", 4: None, 5: None, 6: "A"}
    files = video_files(
        *((d, "metadata", {"name": n, "updated": d}) for d, n in names.items())
    )
    assert_rows(
        run("media_metadata_history", video_files=files).drop(
            "type", "duration", "status"
        ),
        [
            ("m", 1, "A", day(0), day(4), 2),
            ("m", 2, None, day(4), day(6), 2),
            ("m", 3, "A", day(6), None, 1),
        ],
    )


def test_cumulative_snapshots_are_diffed_not_summed(run):
    files = video_files(
        (0, "metadata", {"name": "Old", "duration": 60}),
        (1, "metadata", {"name": "New"}),
        (0, "engagement", {"play_count": 10.9}),
        (3, "engagement", {"stats": {"play_count": 25}, "play_count": 1}),
        (4, "engagement", [{"play_count": 20, "engagement": 0.5}, {"play_count": 99}]),
        (0, "events_1", [{"event_key": "a", "visitor_key": "v"}, {"event_key": "b"}]),
        (1, "events_1", [{"event_key": "a", "visitor_key": "v"}]),
    )
    latest = run("media_latest_snapshot", video_files=files)
    assert_rows(latest, [("m", "New", None, 20.0, 0.5, 2, 1)])
    assert_rows(
        run("media_daily_plays", video_files=files),
        [
            ("m", day(0), 10, None, None, False),
            ("m", day(3), 25, 3, 15, False),
            ("m", day(4), 20, 1, None, True),
        ],
    )


def test_schema_drift_lists_each_top_level_field_by_type(run):
    files = video_files(
        (0, "events_1", [{"tags": [], "ip": None}, {"tags": ["a"]}]),
        (5, "events_1", [{"tags": [], "ip": "", "data": {"inner": 1}}]),
        (9, "events_1", [{"skipped": 1}, 7]),
    )
    assert_rows(
        run("video_schema_drift", video_files=files),
        [
            ("events", "tags", "array", 3, 2, day(0), day(5)),
            ("events", "ip", "null", 1, 0, day(0), day(0)),
            ("events", "ip", "string", 1, 1, day(5), day(5)),
            ("events", "data", "object", 1, 0, day(5), day(5)),
        ],
    )


def test_engagement_and_retention_use_latest_record_per_view(run):
    feed = [
        view("a", at(), percent_viewed=0.1, pulled_at=at(hours=6)),
        view("a", at(), percent_viewed=0.75, conversion_data={"clicked": True}),
        view("b", at(hours=23), percent_viewed=0.25),
        view("c", at(), percent_viewed=float("nan"), visitor_key=None),
        view("d", None, percent_viewed=1.5),
        view(None, at(), percent_viewed=1.0),
    ]
    assert_rows(
        run("video_daily_engagement", video_feed=feed),
        [("m", day(0), 3, 1, 0.5, 1), ("m", None, 1, 1, 1.5, 0)],
    )
    assert_rows(
        run("video_retention_curve", video_feed=feed),
        [
            ("m", 25, 2, 2, 1.0),
            ("m", 50, 2, 1, 0.5),
            ("m", 75, 2, 1, 0.5),
            ("m", 100, 2, 0, 0.0),
        ],
    )


def test_click_value_propagates_back_through_views_under_30_minutes_apart(run):
    feed = [
        view("1", at(), media_id="intro"),
        view("2", at(minutes=29), media_id="demo"),
        view("3", at(minutes=58), media_id="offer", conversion_data={"clicked": True}),
        view("4", at(), media_id="demo", visitor_key="slow"),
        view("5", at(minutes=30), media_id="offer", visitor_key="slow"),
    ]
    assert_rows(
        run("video_click_path_value", video_feed=feed),
        [("offer", 2, 0.5, 0.5), ("demo", 2, 0.0, 0.25), ("intro", 1, 0.0, 0.25)],
    )


def test_local_timeslots_handle_daylight_saving_transition(run):
    before_dst = datetime(2026, 3, 8, 6, 30)
    after_dst = datetime(2026, 3, 8, 7, 30)
    bookings = booked(
        "meeting_start_time timezone",
        ("a", before_dst, "America/New_York"),
        ("b", after_dst, "America/New_York"),
        ("c", datetime(2026, 3, 8, 18, 15), "Asia/Kathmandu"),
        ("d", after_dst, "No/Zone"),
        ("e", after_dst, None),
    )
    assert_rows(
        run("meeting_volume_by_local_timeslot", bookings=bookings).drop("source"),
        [(True, 1, 7, 1), (True, 3, 7, 1), (True, 0, 1, 1), (False, 7, 7, 2)],
    )


def test_same_week_number_in_different_years_is_counted_separately(run):
    offsets = [-364, -1, -7, 0, 6]
    bookings = booked(
        "employee_email meeting_start_time status",
        *((str(offset), "h", at(days=offset)) for offset in offsets),
        ("dropped", "h", at(), "canceled"),
    )
    result = run("meeting_load_by_calendar_week", bookings=bookings)
    assert_rows(result, [("h", 5, 3, 5 / 3, day(-7), 2)])


def test_cancellation_increases_cost_per_kept_call(run):
    bookings = booked(
        "channel booked_at status",
        ("a", FACEBOOK, at()),
        ("b", FACEBOOK, at(days=5), "active"),
        ("b", FACEBOOK, at(days=5), "canceled"),
    )
    spend = make_spend_reports(
        [(0, FACEBOOK, 60), (1, FACEBOOK, 40), (-10, FACEBOOK, 5)]
    )
    assert_rows(
        run("cost_per_kept_call", bookings=bookings, spend_files=spend),
        [
            (FACEBOOK, AUGUST, 100.0, 2, 1, 50.0, 100.0),
            (FACEBOOK, JULY, 5.0, 0, 0, None, None),
        ],
    )


def test_rolling_cost_merges_bookings_from_history_files_and_requests(run):
    existing = {"booking_id": "moved", "channel": FACEBOOK, "booked_at": at()}
    updated = booking_event("moved", "paid", created_at="2026-08-04T00:00:00Z")
    result = run(
        "rolling_cost_per_booking",
        spend_files=make_spend_reports([(-1, FACEBOOK, 30), (7, FACEBOOK, 12)]),
        channel_map=[("paid", FACEBOOK)],
        bookings=[existing | {"source_file": "x.json"}],
        booking_files=[("x.json", to_text(updated))],
        booking_deliveries=[
            booking_request(1, at(), booking_event("requested", "paid"))
        ],
    )
    assert_rows(
        result.drop("channel"),
        [
            (day(-1), 30.0, 0, None, None, 1),
            (day(0), 0.0, 1, 30.0, 30.0, 0),
            (day(1), 0.0, 1, 15.0, 15.0, 0),
            *((day(offset), 0.0, 0, 15.0, 15.0, offset - 1) for offset in range(2, 6)),
            (day(6), 0.0, 0, 0.0, 15.0, 5),
            (day(7), 12.0, 0, 12.0, 21.0, 6),
        ],
    )


def test_daily_funnel_fills_date_gaps(run):
    result = run(
        "marketing_daily_funnel",
        spend_files=make_spend_reports(
            [(0, FACEBOOK, 60), (0, None, 30)], [(0, FACEBOOK, 60)]
        ),
        leads=[
            {"lead_id": x, "date_created": "2026-08-03T23:00:00-05:00"} for x in "abc"
        ],
        bookings=booked(
            "booked_at channel", ("a", at(), YOUTUBE), ("b", at()), ("c", at(days=2))
        ),
    )
    assert_rows(
        result,
        [
            (day(0), 90.0, 3, 2, 1, 30.0, 90.0),
            (day(1), 0.0, 0, 0, 0, None, None),
            (day(2), 0.0, 0, 1, 0, None, None),
        ],
    )


def test_reconciliation_detects_inflated_mart_counts(spark):
    paid_bookings = [("a", FACEBOOK, at()), ("b", FACEBOOK, at(days=1))]
    bookings = booked("channel booked_at", *paid_bookings, ("c",))
    mart = make_df(
        spark, "source bookings", [(FACEBOOK, 3), (FACEBOOK, 1), (TIKTOK, 2)]
    )
    spend_records = make_df(spark, "channel date", [(FACEBOOK, day(0))] * 3)
    assert_rows(
        cost.reconcile_counts(mart, table(spark, "bookings", bookings), spend_records),
        [(FACEBOOK, 4, 2, 2, 4), (TIKTOK, 2, 0, 2, 0), (ORGANIC, 0, 1, -1, 1)],
    )


def test_leaderboard_keeps_top_ten_but_computes_shares_over_all_campaigns(run):
    campaigns = [*"abcdefghijk", "k"]
    bookings = booked(
        "campaign_raw booked_at",
        *((str(n), campaign, at()) for n, campaign in enumerate(campaigns)),
        ("earlier", "a", at(days=-5)),
        ("blank", "", at()),
    )
    assert_rows(
        run("campaign_leaderboard", bookings=bookings).drop("source"),
        [
            (JULY, 1, "a", 1, 1.0, 0),
            (AUGUST, 1, "k", 2, 2 / 12, 0),
            (AUGUST, 2, "a", 1, 1 / 12, 1),
            *(
                (AUGUST, rank, name, 1, 1 / 12, 0)
                for rank, name in enumerate("bcdefghi", 3)
            ),
        ],
    )


def test_rollup_counts_distinct_invitees_and_separates_null_month_from_subtotals(run):
    bookings = booked(
        "invitee_email booked_at channel status rescheduled",
        ("a", "A@x.example ", at(), FACEBOOK, "canceled", True),
        ("b", "a@x.example", None, None, "Canceled"),
    )
    paid_metrics = (1, 1, 1, 1, 1.0)
    organic_metrics = (1, 1, 0, 0, 0.0)
    assert_rows(
        run("booking_outcome_rollup", bookings=bookings),
        [
            ("source_month", FACEBOOK, AUGUST, *paid_metrics),
            ("source", FACEBOOK, None, *paid_metrics),
            ("month", None, AUGUST, *paid_metrics),
            ("source_month", ORGANIC, None, *organic_metrics),
            ("source", ORGANIC, None, *organic_metrics),
            ("month", None, None, *organic_metrics),
            ("total", None, None, 2, 1, 1, 1, 0.5),
        ],
    )


def test_anomaly_score_is_null_when_28_day_baseline_has_zero_variance(run):
    offsets = [*range(28), *[28] * 29, 30]
    bookings = booked(
        "booked_at", *((str(n), at(days=offset)) for n, offset in enumerate(offsets))
    )
    result = run("booking_anomaly_scores", bookings=bookings).drop("source")
    assert_rows(
        result.filter(result.booking_date < day(30)),
        [
            *((day(offset), 1, None, None, None) for offset in range(28)),
            (day(28), 29, 1.0, 0.0, None),
            (day(29), 0, 2.0, 28**0.5, -2 / 28**0.5),
        ],
    )


def test_conversion_window_includes_day_30_and_excludes_day_31(run):
    owners = {"same": "Ann", "last": "Ann", "late": "Bo", "early": "Bo"}
    tables = {
        "leads": [
            (x, None, None, "2026-08-03T12:00:00Z") for x in [*owners, "unknown"]
        ],
        "lead_owners": [
            (x, owner, f" {x}@X.example", "Quiz", at()) for x, owner in owners.items()
        ],
        "bookings": booked(
            "invitee_email booked_at channel",
            ("b0", "same@x.example", at(hours=1), FACEBOOK),
            ("b1", "same@x.example", at(days=1)),
            ("b30", "last@x.example", at(days=31, microseconds=-1)),
            ("b31", "late@x.example", at(days=31)),
            ("before", "early@x.example", at(microseconds=-1)),
        ),
    }
    assert_rows(
        run("lead_to_booking_conversion", **tables).drop("lead_date"),
        [
            ("same", "Quiz", "b0", FACEBOOK, 0),
            ("last", "Quiz", "b30", ORGANIC, 30),
            *((lead_id, "Quiz", None, None, None) for lead_id in ("late", "early")),
            ("unknown", None, None, None, None),
        ],
    )
    assert_rows(
        run("lead_cohort_conversion", **tables),
        [
            (day(0), "Quiz", 4, 1, 1, 2, 0.5, 15.0),
            (day(0), "unknown", 1, 0, 0, 0, 0.0, None),
        ],
    )
    assert_rows(
        run("lead_owner_scorecard", **tables),
        [("Ann", 2, 2, 1.0, 2.0), ("Bo", 2, 0, 1.0, 0.0)],
    )


def test_credit_sums_to_invitee_count_for_each_attribution_model(run):
    bookings = booked(
        "invitee_email booked_at channel",
        ("2", "a@x.example", at(), YOUTUBE),
        ("1", "A@x.example", at(), FACEBOOK),
        ("3", "a@x.example", at(days=1), YOUTUBE),
        ("4", "a@x.example", at(days=2)),
        ("5", "b@x.example", at(), FACEBOOK),
        ("6", " ", at(), TIKTOK),
    )
    assert_rows(
        run("multi_touch_attribution", bookings=bookings),
        [(FACEBOOK, 2, 1, 1.25, 2), (YOUTUBE, 0, 0, 0.5, 1), (ORGANIC, 0, 1, 0.25, 1)],
    )
