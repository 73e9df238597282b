"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import benchmark

SHARED_TEXT = generate_prose(60, 1)
BENCHMARK_TEXT = generate_prose(30, 2)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark(spark, [BENCHMARK_TEXT, None]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))

    return run_pipeline


def test_each_stage_processes_previous_stage_output(spark, run):
    original = generate_prose(200, 3)
    texts = [
        original.upper(),
        original,
        original,
        original + "one more line.",
        f"{generate_prose(100, 4)}1{SHARED_TEXT}1",
        f"{generate_prose(100, 5)}2{SHARED_TEXT}2",
        generate_prose(100, 6) + BENCHMARK_TEXT,
        generate_prose(250, 7),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).selectExpr("*", "bigint(length(text)) AS n_chars")
    rows = run(with_conflicting_columns(docs.union(docs.filter("doc_id = 7"))))
    # The uppercase copy is filtered out before it can become its cluster's representative, and
    # duplicates are dropped before substring deduplication, which would erase the entire original.
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (1, original),
        (4, f"{generate_prose(100, 4)}11"),
        (5, f"{generate_prose(100, 5)}22"),
        (7, generate_prose(250, 7)),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_mixing_stage_resamples_sources_to_target_weights(spark):
    docs = documents(
        spark, [generate_prose(50, n) for n in range(60)], source=["a", "b", None] * 20
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "a": 10,
        "b": 20,
        None: 30,
    }


def test_empty_corpus_returns_no_rows(spark, run):
    assert run(documents(spark, [])) == []
