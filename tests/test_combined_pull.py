"""Test the combined video pull against a sequential reference. Bad responses are synthetic."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyarrow import parquet

from funnel_analytics.plans import scheduled
from funnel_analytics.sources.inputs import load_tables
from funnel_analytics.video import audits, combined_pull, queries, recovery, snapshots
from funnel_analytics.video.pages import explode_page_events
from tests.builders import FACEBOOK, to_text, at, table, write_tables
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before
from tests.odd_tables import EdgeCaseTableGenerator

INPUT_TABLES = ("snapshot_answers", "video_pages", "tracked_media")


def parse_response(response: tuple[int, str | None] | None) -> object:
    if response is None or response[0] != 200:
        raise ValueError("no answer")
    return json.loads(response[1] or "")


def time_of(event: dict) -> datetime | None:
    text = str(event.get("received_at"))
    if not re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)?", text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def read_new_events(
    responses: dict, cursor: datetime | None, page_limit: int
) -> list[dict]:
    new_events = []
    for page_number in range(1, page_limit + 1):
        page = parse_response(responses.get(page_number))
        if isinstance(page, dict):
            page = [] if page.get("events") is None else page["events"]
        if not isinstance(page, list) or not all(
            isinstance(event, dict) for event in page
        ):
            raise ValueError("not a page")
        for event in page:
            if cursor and time_of(event) and time_of(event) <= cursor:
                return new_events
            new_events.append(event)
        if len(page) < 100:
            break
    return new_events


def run_reference_pull(data_dir: str, page_limit: int) -> tuple[list[tuple], dict]:
    tables = (parquet.read_table(f"{data_dir}/{name}.parquet") for name in INPUT_TABLES)
    snapshot_responses, pages, tracked = map(rows_of, tables)
    cursors = dict(tracked)
    pulls = defaultdict(dict)
    log = []
    landed = {}
    for media_id, pulled_at, call, *response in snapshot_responses + pages:
        if media_id in cursors:
            pulls[media_id, pulled_at][call] = response
    for (media_id, pulled_at), responses in sorted(pulls.items()):
        events = []
        try:
            for step in ("metadata", "engagement"):
                parse_response(responses.get(step))
            step = "events"
            events, step = (
                read_new_events(responses, cursors[media_id], page_limit),
                None,
            )
        except ValueError:
            pass
        if events:
            landed[media_id, pulled_at] = events
        cursors[media_id] = max(
            filter(None, map(time_of, events)), default=cursors[media_id]
        )
        fields = ",".join(sorted({key for event in events for key in event}))
        log.append((media_id, pulled_at, step, len(events), fields, cursors[media_id]))
    return log, landed


@pytest.mark.parametrize(("tables", "page_limit"), [("sample", 10), ("odd", 2)])
def test_batch_replay_matches_sequential_pulls(
    spark, root, samples, tmp_path, tables, page_limit
):
    edge_case_dir = write_tables(
        tmp_path / "odd", **EdgeCaseTableGenerator(seed=2).all()
    )
    data_dir = edge_case_dir if tables == "odd" else str(samples / "sf0.01")
    log, landed = run_reference_pull(data_dir, page_limit)
    responses, pages, tracked = load_tables(spark, data_dir, *INPUT_TABLES)

    cutoff = sorted(row[1] for row in log)[len(log) // 2].replace(tzinfo=UTC)
    first_batch = (df.filter(df.pulled_at <= cutoff) for df in (responses, pages))
    with stopping_before("state/video_pull_cursors"):
        combined_pull.run_combined_pull(root, *first_batch, tracked, page_limit)
    assert_rows(
        combined_pull.run_combined_pull(root, responses, pages, tracked, page_limit),
        log,
    )
    event_batches = rows_of(combined_pull.pulled_events_table(root).read())
    assert len(event_batches) == len(landed)
    assert {
        (media_id, pulled_at): json.loads(body)
        for media_id, pulled_at, body, _ in event_batches
    } == landed


def test_audit_reports_each_lost_event_once_with_reason(spark, root):
    def make_page(
        media_id: str, day: int, page_number: int, **event_hours: int
    ) -> tuple:
        views = [
            {"event_key": k, "received_at": at(hours=h).isoformat()}
            for k, h in event_hours.items()
        ]
        return media_id, at(days=day), page_number, 200, to_text(views)

    page_rows = [
        make_page("m", 1, 1, landed=5, ancient=0, hidden=4, second_chance=6),
        make_page("m", 2, 1, second_chance=6, landed=5, hidden=4, tardy=3, tardier=5),
        make_page("m", 3, 1, unlucky=50, excess=49),
        make_page("m", 4, 1, **{f"flood{n}": 80 for n in range(100)}),
        make_page("m", 4, 2, excess=49),
        make_page("untracked", 1, 1, ignored=1),
    ]
    kinds = ("metadata", "engagement")
    responses = [
        ("m", at(days=day), kind, 200, "{}") for day in (1, 2, 4) for kind in kinds
    ]
    pages = table(spark, "video_pages", page_rows * 2)
    tracked = table(spark, "tracked_media", [("m", at())])
    combined_pull.run_combined_pull(
        root, table(spark, "snapshot_answers", responses), pages, tracked, 1
    )
    assert_rows(
        audits.lost_page_events(root, pages, tracked, page_limit=1).drop("media_id"),
        [
            ("ancient", at(days=1), 1, 1, at(), "before_start"),
            ("hidden", at(days=1), 1, 2, at(hours=4), "not_reached"),
            ("tardy", at(days=2), 1, 3, at(hours=3), "late"),
            ("tardier", at(days=2), 1, 4, at(hours=5), "late"),
            ("unlucky", at(days=3), 1, 0, at(hours=50), "failed_pull"),
            ("excess", at(days=4), 2, 0, at(hours=49), "over_limit"),
        ],
    )


def test_recovery_backfills_lost_events_once_and_skips_those_the_next_pull_ingests(
    spark, root
):
    def make_view(key: str, hours: int | None) -> dict:
        received_at = None if hours is None else at(hours=hours).isoformat()
        return {"event_key": key, "received_at": received_at, "org": {"id": 10**19 + 1}}

    first = make_view("first", 5)
    old = make_view("old", 0)
    untimed = make_view("x", None)
    new = make_view("new", 30)
    late = make_view("late", 4)
    deferred = make_view("y", None)
    events_by_day = {
        1: [first, old, untimed],
        2: [deferred, new, late],
        3: [deferred, new, first, late],
    }
    tracked = table(spark, "tracked_media", [("m", at())])

    def pull_and_recover(*days: int) -> list[tuple]:
        page_rows = [
            ("m", at(days=day), 1, 200, to_text(events_by_day[day])) for day in days
        ]
        responses = [
            ("m", at(days=day), kind, 503 if day == 2 else 200, "{}")
            for day in days
            for kind in ("metadata", "engagement")
        ]
        pages = table(spark, "video_pages", page_rows * 2)
        combined_pull.run_combined_pull(
            root, table(spark, "snapshot_answers", responses), pages, tracked
        )
        recovered = recovery.recover_page_events(root, pages, tracked)
        return sorted(rows_of(recovered.select("event_key", "reason")))

    reasons = [("late", "failed_pull"), ("old", "before_start"), ("x", "not_reached")]
    assert pull_and_recover(1, 2) == pull_and_recover(1, 2, 3) == reasons
    files = sorted(rows_of(combined_pull.read_pulled_event_files(root)))
    assert [(path.split("/")[-1], json.loads(body)) for path, body in files] == [
        ("events_000000.json", [first]),
        ("events_000000_1.json", [old, untimed]),
        ("events_000000_1.json", [late]),
        ("events_000000.json", [deferred, new]),
    ]


def test_loss_audit_matches_events_missed_by_sequential_pulls(spark, samples):
    data_dir = str(samples / "sf0.01")
    _, landed = run_reference_pull(data_dir, page_limit=10)
    _, pages, tracked = load_tables(spark, data_dir, *INPUT_TABLES)
    events = (
        explode_page_events(pages)
        .join(tracked, "media_id")
        .select("media_id", "body")
        .dropna()
    )
    lost = {
        (media_id, json.loads(body).get("event_key"))
        for media_id, body in rows_of(events)
    }
    lost -= {
        (pull[0], event.get("event_key")) for pull in landed for event in landed[pull]
    }
    audited = queries.video_page_loss_audit(spark, data_dir).select(
        "media_id", "event_key"
    )
    assert_rows(audited, [(media_id, key) for media_id, key in lost if key is not None])


def test_each_page_explodes_to_raw_events_or_one_status_row(spark):
    event = {
        "received_at": "2026-08-03T02:00:00+02:00",
        "percent_viewed": "0.5",
        "id": 10**19 + 1,
    }
    bodies = [
        [event] * 100,
        {"events": [{}]},
        [],
        {},
        "<html>",
        7,
        [{}, "{}"],
        {"events": "[]"},
    ]
    pages = [
        ("m", at(), page_number, 200, to_text(body))
        for page_number, body in enumerate(bodies)
    ]
    pages += [pages[0], ("m", at(), 8, 429, "[]")]
    exploded = explode_page_events(table(spark, "video_pages", pages))
    raw_json = json.dumps(event, separators=",:")
    assert_rows(
        exploded.drop("media_id", "pulled_at"),
        [
            *((0, "ok", pos, at(), raw_json) for pos in range(100)),
            (1, "ok", 0, None, "{}"),
            *((page, "ok", None, None, None) for page in (2, 3)),
            (4, "not_json", None, None, None),
            *((page, "wrong_shape", None, None, None) for page in (5, 6, 7)),
            (8, "failed", None, None, None),
        ],
    )


def test_scheduled_jobs_ingest_and_rebuild_idempotently_despite_failures(
    spark, root, tmp_path
):
    spend_path = "raw/calendly_spend/dt=2026-08-03/spend_data_2026-08-03.json"
    report = to_text([{"date": "2026-08-03", "channel": FACEBOOK, "spend": 80}])
    engagement = to_text([{"play_count": 2}, {"stats": {"play_count": 3}}])
    page = to_text([{"received_at": "2026-08-03T05:00:00Z", "org": "Example"}])
    data_dir = write_tables(
        tmp_path / "input",
        spend_files=[(spend_path, report), (spend_path.replace("03", "02"), report)],
        spend_polls=[(1, at(hours=34), '["spend_data_2026-08-03.json"]')],
        tracked_media=[("m", None), ("failing", at())],
        snapshot_answers=[
            ("m", at(hours=6), "metadata", 200, "[]"),
            ("m", at(hours=6), "engagement", 200, engagement),
            ("failing", at(hours=6), "metadata", 503, "{}"),
            ("failing", at(hours=6), "engagement", 200, "{}"),
        ],
        video_pages=[
            (media_id, at(hours=6), 1, 200, page) for media_id in ("m", "failing")
        ],
    )
    inputs = load_tables(spark, data_dir, *scheduled.INPUTS)
    with stopping_before("audit/video_pulls"):
        scheduled.pull_and_rebuild(root, *inputs)
    folder = "raw/wistia_stats/media_id=m/dt=2026-08-03"
    for _ in range(2):
        assert_rows(
            scheduled.pull_and_rebuild(root, *inputs),
            [
                (spend_path, "spend", False, 1, 80.0, None),
                (f"{folder}/metadata.json", "media_metadata", True, 0, None, None),
                (f"{folder}/engagement.json", "media_engagement", False, 2, 5.0, None),
                (
                    f"{folder}/events_060000.json",
                    "video_events",
                    False,
                    1,
                    None,
                    at(hours=5),
                ),
            ],
        )
    assert_rows(
        combined_pull.pull_log_table(root)
        .read()
        .select("media_id", "failed_at", "cursor_after"),
        [("m", None, at(hours=5)), ("failing", "metadata", at())],
    )
    assert snapshots.landed_snapshots_table(root).read().count() == 2
    assert_rows(
        spark.sql(f"SELECT org FROM {root.database}.video_events"), [("Example",)]
    )
