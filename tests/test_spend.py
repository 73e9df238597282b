"""Tests for ingesting spend reports and deduplicating overlapping records."""

from __future__ import annotations

import json
from datetime import date

from funnel_analytics.spend import pull, transform
from tests.builders import FACEBOOK, at, files, table
from tests.comparison import assert_rows, rows_of

DAY = date(2026, 8, 2)
REPORT = "spend_data_2026-08-02.json"
REPORT_PATH = f"raw/calendly_spend/dt=2026-08-02/{REPORT}"


def test_keeps_first_report_unless_revisions_are_enabled(spark, root):
    def report(*amounts: object) -> list[dict]:
        return [
            {"date": str(DAY), "channel": FACEBOOK, "spend": amount}
            for amount in amounts
        ]

    raw_df = files(
        spark,
        {
            "1.json": report("12.50", 12.5),
            "2.json": report(20),
            "3.json": [*report(9), 7],
        },
    )
    result = transform.rebuild_spend(root, raw_df)
    assert_rows(result.rows, [(DAY, FACEBOOK, 12.5, "1.json")])
    assert_rows(result.skipped(), [("3.json", "wrong_shape")])
    assert_rows(
        root.snapshot("audit/spend_conflicts").read(),
        [(FACEBOOK, DAY, 2, 3, 12.5, 20.0)],
    )
    assert_rows(root.snapshot("audit/spend_overlap").read(), [(3, 1, 2, 3)])

    revised = transform.rebuild_spend(root, raw_df, take_revisions=True)
    assert_rows(revised.rows, [(DAY, FACEBOOK, 20.0, "2.json")])


def test_malformed_or_non_finite_amounts_parse_as_null(spark):
    cases = [
        (-3, -3.0),
        (1e21, 1e21),
        ("0.5", 0.5),
        ("NaN", None),
        ("1d", None),
        ("1e999", None),
    ]
    report = [
        {"channel": str(n), "spend": raw_value}
        for n, (raw_value, _) in enumerate(cases)
    ]
    spend = transform.build_daily_spend(files(spark, {"a.json": report}))
    assert_rows(
        spend.select("channel", "spend"),
        [(str(n), a) for n, (_, a) in enumerate(cases)],
    )


def test_daily_report_is_ingested_once_and_never_overwritten(spark, root):
    polls = table(
        spark,
        "spend_polls",
        [
            (1, at(hours=10), "<html>"),
            (2, at(hours=11), json.dumps({"files": [REPORT]})),
            (3, at(hours=11), json.dumps([REPORT])),
            (4, at(hours=12), None),
            (5, at(hours=34), json.dumps(["spend_data_2026-08-03.json"])),
        ],
    )
    first = rows_of(pull.pull_reports(root, polls, files(spark, {REPORT_PATH: "é"})))
    assert [row[2:] for row in first] == [
        ("not_yet_available", None, None),
        ("ingested", REPORT_PATH, 2),
        ("already_ingested", None, None),
        ("already_ingested", None, None),
        ("error", None, None),
    ]

    landed = pull.landed_reports_table(root)
    original_files = landed.read().inputFiles()
    assert (
        rows_of(pull.pull_reports(root, polls, files(spark, {REPORT_PATH: "revised"})))
        == first
    )
    assert landed.read().inputFiles() == original_files
    assert_rows(landed.read().select("dt", "body"), [(DAY, "é")])
