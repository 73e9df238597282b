"""Tests for license notice detection and SPDX expression parsing, using synthetic notices."""

import pytest

from funnel_analytics.llm.license_expressions import evaluate
from funnel_analytics.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    generate_prose,
)


@pytest.mark.parametrize(
    ("expression", "licenses", "restriction"),
    [
        ("mit", "mit", 0.1),
        ("gpl-3.0+ or mit.", "gpl-3.0+ mit", 0.1),
        ("mit or gpl-2.0 and cc-by-nc-sa-4.0", "cc-by-nc-sa-4.0 gpl-2.0 mit", 0.1),
        ("(mit or gpl-2.0) and cc-by-nc-sa-4.0", "cc-by-nc-sa-4.0 gpl-2.0 mit", 0.9),
        (
            "mit and gpl-2.0-or-later with classpath-exception-2.0",
            "gpl-2.0-or-later mit",
            0.45,
        ),
        ("gpl-2.0 with linux-syscall-note", "gpl-2.0", 0.45),
        ("apache-2.0 with commons-clause", "apache-2.0", 0.8),
        ("licenseref-own */", "licenseref-own", 0.8),
        ("mit\nand gpl-3.0", "mit", 0.1),
        ("mit) see the file", "mit", 0.1),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, "isc", 0.1, id="deep"),
    ],
)
def test_evaluates_expressions_with_spdx_operator_precedence(
    expression, licenses, restriction
):
    assert evaluate(expression.encode()) == (
        set(licenses.split()),
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "expression", ["", "or mit", "mit and", "(mit", "()", "a with (b or c)"]
)
def test_malformed_expression_returns_none(expression):
    assert evaluate(expression.encode()) is None


def test_phrases_match_whole_words_within_a_single_document(spark):
    texts = [
        "Given UNDER the\nMIT-License; cc by nc, CC-BY-NC",
        "thunder the mit licenses, under the mit licenseé, cc by",
        "nc and the Apache License, Version 2.0",
        "// SPDX-License-Identifier: (MIT OR GPL-3.0)\nSPDX-License-Identifier:",
        generate_prose(100_000, 1) + "All rights reserved",
    ]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    rows = collect_sorted_by_id(scan_licenses(docs))
    word_offsets = [[finding["word"] for finding in row["findings"]] for row in rows]
    assert word_offsets == [[1, 5, 8], [], [3], [0, 8], [100_000]]
    assert [(row["labels"], row["restriction"]) for row in rows] == [
        (["cc-by-nc", "mit"], 0.9),
        ([], 0.0),
        (["apache-2"], 0.1),
        (["gpl-3.0", "malformed-spdx", "mit"], 0.8),
        (["all-rights-reserved"], 1.0),
    ]


def test_detects_restrictive_licenses_by_full_name_or_url(spark):
    texts = [
        "Creative Commons Attribution-NoDerivatives 4.0",
        "Creative Commons Attribution Non-Commercial",
        "see creativecommons.org/licenses/by-sa/4.0/",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [row["labels"] for row in rows] == [["cc-by-nd"], ["cc-by-nc"], ["cc-by-sa"]]


def test_reports_overlapping_matches(spark):
    (row,) = collect_sorted_by_id(
        scan_licenses(documents(spark, ["no no no"]), {"No, no": "own"})
    )
    assert [finding["word"] for finding in row["findings"]] == [0, 1]


def test_edge_cases_and_empty_input_have_no_findings(spark):
    rows = collect_sorted_by_id(scan_licenses(edge_case_documents(spark)))
    assert [row["n_words"] for row in rows] == [0, 0, 0, 1, 0, 0, 3, 1, 60, 60, 60]
    assert not any(
        row["findings"] or row["labels"] or row["restriction"] for row in rows
    )
    assert collect_sorted_by_id(scan_licenses(documents(spark, []))) == []
