"""End-to-end pipeline tests through the library API and the CLI."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyarrow import parquet

from funnel_analytics.cli import main
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.plain_sql import build_statement
from funnel_analytics.plans import refresh
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table
from funnel_analytics.streaming.video import read_hourly_activity
from funnel_analytics.webhooks.providers import PROVIDERS
from funnel_analytics.webhooks.queries import SAMPLE_KEYS
from tests import test_leads
from tests.builders import (
    FACEBOOK,
    make_arrow_table,
    to_text,
    at,
    booking_event,
    booking_request,
    view,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.odd_tables import EdgeCaseTableGenerator


def run_job(root: DataRoot, job: str, *options: str | Path) -> None:
    main(
        [
            job,
            "--root",
            root.folder.path,
            "--database",
            root.database,
            *map(str, options),
        ]
    )


def test_separately_scheduled_jobs_read_upstream_outputs(spark, root, tmp_path):
    report = to_text([{"date": "2026-08-03", "channel": FACEBOOK, "spend": 80}])
    data_dir = write_tables(
        tmp_path / "input",
        booking_deliveries=[booking_request(1, at(), booking_event("b1", "paid"))],
        channel_map=[("paid", FACEBOOK)],
        crm_deliveries=test_leads.REQUESTS,
        lead_owners=test_leads.OWNERS,
        leads=test_leads.EXISTING_LEADS,
        spend_files=[
            ("raw/calendly_spend/dt=2026-08-03/spend_data_2026-08-03.json", report)
        ],
        spend_polls=[(1, at(hours=34), '["spend_data_2026-08-03.json"]')],
        tracked_media=[("m", None)],
        snapshot_answers=[
            ("m", at(), "metadata", 200, '{"name": "Demo"}'),
            ("m", at(), "engagement", 200, '{"n": 2}'),
        ],
        video_feed=[
            view("e1", at(microseconds=7), tags=[]),
            view("e2", None, percent_viewed=math.nan),
        ],
    )
    (tmp_path / "booking.key").write_text(SAMPLE_KEYS.booking + "\n")
    (tmp_path / "crm.key").write_text(SAMPLE_KEYS.crm)

    run_job(
        root,
        "ingest-bookings",
        "--input",
        data_dir,
        "--booking-key-file",
        tmp_path / "booking.key",
    )
    run_job(
        root, "ingest-crm", "--input", data_dir, "--crm-key-file", tmp_path / "crm.key"
    )
    run_job(root, "enrich-leads", "--input", data_dir, "--as-of", "2026-08-04")
    for provider, job in [("booking", "replay-bookings"), ("crm", "replay-crm")]:
        key_args = [f"--{provider}-key-file", tmp_path / f"{provider}.key"]
        run_job(root, job, "--input", data_dir, *key_args)
    for job in (
        "redrive-dead-letters",
        "pull-spend",
        "pull-video-events",
        "land-video-snapshots",
    ):
        run_job(root, job, "--input", data_dir)
    for job in ("rebuild-bookings-and-spend", "rebuild-video-tables"):
        run_job(
            root,
            job,
            "--input",
            data_dir,
            "--raw-tree",
            tmp_path / "no other raw files",
        )
    for job in ("refresh-catalog", "rebuild-marts", "restore-catalog"):
        run_job(root, job)

    def read_table(name: str):
        return spark.table(f"{root.database}.{name}")

    assert_rows(read_table("cost_per_booking_by_channel"), [(FACEBOOK, 80.0, 1, 80.0)])
    assert_rows(
        read_table("leads").filter("lead_id != 'known'"), test_leads.EXPECTED_LEADS
    )
    assert_rows(
        read_table("media_metadata").select("media_id", "name"), [("m", "Demo")]
    )
    assert "percent_viewed" not in read_table("video_events").columns
    assert_rows(read_table("media_engagement").select("n"), [(2,)])
    assert_rows(
        read_table("video_events").select(
            "media_id", "event_key", "received_at", "tags"
        ),
        [("m", "e1", at(microseconds=7), "[]"), ("m", "e2", None, None)],
    )


def test_raw_scan_quarantines_malformed_files(root, tmp_path):
    # The malformed bodies are synthetic.
    tree = {
        "raw/calendly_webhook_events/dt=2026-08-03/invitee_a.json": "{}",
        "raw/calendly_spend/dt=2026-08-03/spend.json": "",
        "raw/wistia_stats/media_id=007/events_1.json": "[1]",
        "raw/wistia_stats/media_id=007/notes.txt": "hello",
    }
    for name, body in tree.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    run_job(root, "scan-raw", "--input", tmp_path, "--raw-tree", tmp_path)
    assert_rows(
        root.snapshot("audit/raw_inventory").read().select("source_file", "verdict"),
        zip(tree, ["ok", "not_json", "wrong_shape", "ignored"]),
    )
    quarantine = root.snapshot("audit/quarantine").read()
    assert_rows(
        quarantine.select("verdict", "body"), [("not_json", ""), ("wrong_shape", "[1]")]
    )


def test_streaming_job_processes_available_data_and_stops(root, tmp_path):
    feed_dir = tmp_path / "video_feed.parquet"
    feed_dir.mkdir()
    for index, keys in enumerate(["ab", "bc"]):
        views = make_arrow_table("video_feed", [view(key, at()) for key in keys])
        parquet.write_table(views, feed_dir / f"{index}.parquet")
        run_job(root, "stream-video-activity", "--input", tmp_path)
    assert_rows(read_hourly_activity(root), [("m", at(), 3, 0)])


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> Path:
    """Write the edge-case input tables and signing keys to a temporary directory.

    Each table is a directory so that both batch and streaming jobs can read it.
    """
    input_dir = tmp_path_factory.mktemp("inbox")
    for name, rows in EdgeCaseTableGenerator(seed=4).all().items():
        (input_dir / f"{name}.parquet").mkdir()
        parquet.write_table(
            make_arrow_table(name, rows), input_dir / f"{name}.parquet/1.parquet"
        )
    for provider in PROVIDERS:
        (input_dir / provider.name).write_text(SAMPLE_KEYS.of(provider))
    return input_dir


@pytest.mark.parametrize(
    ("job", "key", "output"),
    [
        ("upsert-bookings", None, "processed/bookings"),
        ("remap-channels", None, "processed/bookings"),
        ("backfill-owners", None, "processed/current_leads"),
        ("merge-lead-changes", None, "processed/current_leads"),
        ("refresh-leads", "crm", "processed/current_leads"),
        ("pull-video", None, "raw/video_event_lists"),
        ("pull-and-rebuild", None, "processed/video_events"),
        ("recover-video-events", None, "raw/video_events"),
        ("stream-bookings", "booking", "raw/booking_events"),
        ("stream-daily-cost", "booking", "marts/live_daily_cost_per_booking"),
        ("stream-trend", None, "state/trend_ledger"),
        ("stream-spend", None, "processed/revised_spend"),
        ("stream-lead-release", "crm", "queue/released_leads"),
        ("stream-leads", "crm", "outbox/lead_alerts"),
        ("stream-video-events", None, "raw/video_events"),
        ("stream-video-sessions", None, "marts/live_sessions"),
        ("stream-view-matches", None, "marts/live_view_matches"),
    ],
)
def test_command_populates_output_table(spark, root, inbox, job, key, output):
    LeadStore(root).import_history(load_table(spark, str(inbox), "leads"))
    input_args = [] if job == "merge-lead-changes" else ["--input", inbox]
    run_job(
        root, job, *input_args, *([f"--{key}-key-file", inbox / key] if key else [])
    )
    assert not spark.read.parquet(root.path(output)).isEmpty()


def test_video_page_recovery_is_idempotent(spark, root, samples):
    for job in ("pull-video", "recover-video-pages", "recover-video-pages"):
        run_job(root, job, "--input", samples / "sf0.01")
    recovered = spark.read.parquet(root.path("raw/video_recovered_events"))
    assert (
        recovered.count()
        == recovered.select("media_id", "event_key").distinct().count()
        > 0
    )


def test_trained_models_score_every_row(spark, root, inbox, tmp_path):
    run_job(root, "train-models", "--input", inbox, "--held-out-from", "2026-08-05")
    for name in ("bookings", "leads"):
        run_job(root, f"score-{name}", "--input", inbox, "--output", tmp_path / name)
        scored = spark.read.parquet(str(tmp_path / name))
        assert scored.count() == load_table(spark, str(inbox), name).count()


def test_query_command_runs_query_by_name(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output = str(tmp_path / "result")
    main(["query", "--name", "utm_quality", "--input", data_dir, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), build_statement("utm_quality"), data_dir
    )
    with pytest.raises(SystemExit, match="utm_quality"):
        main(["query", "--name", "unknown", "--input", data_dir])


def test_rebuild_marts_fails_without_processed_tables(root):
    with pytest.raises(SystemExit, match="no processed tables"):
        run_job(root, "rebuild-marts")


def test_job_reports_missing_root_argument(capsys):
    with pytest.raises(SystemExit):
        main(["rebuild-video-tables", "--input", "somewhere"])
    assert "required: --root" in capsys.readouterr().err
