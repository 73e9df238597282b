"""Tests for corpus queries on sample data against reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import pandas as pd
import pytest

from funnel_analytics.llm import queries
from funnel_analytics.llm.__main__ import main
from funnel_analytics.llm.licenses import BASE_NOTICES
from tests.llm.test_decontamination import split
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import plain_counts
from tests.llm.test_repeats import brute_force_repeat_masks


@pytest.fixture
def result(spark, samples):
    """Return a function that runs a query and joins its output with the documents and labels."""

    def run_query(query, scale_factor="sf0.01"):
        data_dir = samples / scale_factor
        docs, labels = (
            pd.read_parquet(data_dir / f"{table}.parquet")
            for table in ("documents", "labels")
        )
        rows = query(spark, str(data_dir)).toPandas()
        assert sorted(rows.doc_id) == sorted(docs.doc_id)
        return docs.merge(rows).merge(labels, how="left").sort_values("doc_id")

    return run_query


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assert_fold(rows, num_folds, held_out_fold):
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold
        for doc_id in rows.doc_id
    ]


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.5, 0.99),
        (queries.toxicity_scores, "toxic", 0.7, 0.98),
    ],
)
def test_predicts_held_out_labels(result, query, label, threshold, accuracy):
    rows = result(query, "sf0.1")
    assert_fold(rows, 3, 1)
    assert (
        rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= threshold)).all()
    )
    held_out = rows[rows.held_out].dropna(subset=label)
    assert (held_out.predicted == held_out[label]).mean() >= accuracy
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


def test_predicts_held_out_languages(result):
    rows = result(queries.document_languages)
    assert_fold(rows, 4, 2)
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.99


def test_page_texts_match_article_blocks(spark, samples):
    extracted_df = queries.page_texts(spark, str(samples / "sf0.1"))
    texts = dict(extracted_df.select("page_id", "text").collect())
    for page in pd.read_parquet(samples / "sf0.1/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert texts[page.page_id] == "\n".join(filter(None, blocks))


def test_sampled_size_per_source_is_within_half_a_document_of_target(result):
    rows = result(queries.source_mix)
    by_source = rows.groupby("source")
    assert list(rows["size"]) == [plain_counts(text)["n_words"] for text in rows.text]
    assert by_source.target.first().sum() == pytest.approx(rows["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (rows.taken <= 3 * rows["size"]).all()


def test_contamination_matches_brute_force_ngram_lookup(result, samples):
    ngram_index = defaultdict(set)
    for item in pd.read_parquet(samples / "sf0.01/benchmark.parquet").itertuples():
        words = split(item.text)
        for start in range(len(words) - 12):
            ngram_index[tuple(words[start : start + 13])].add(str(item.item_id))
    for row in result(queries.benchmark_contamination).itertuples():
        words = split(row.text)
        matches = {
            i: ngram_index.get(tuple(words[i : i + 13]), set())
            for i in range(len(words))
        }
        hit_positions = {
            i + n for i, item_ids in matches.items() if item_ids for n in range(13)
        }
        item_ids = sorted(set().union(*matches.values()))
        assert (row.n_words, row.n_hit, row.n_items) == (
            len(words),
            len(hit_positions),
            len(item_ids),
        )
        assert row.items_sha256 == sha256(",".join(item_ids).encode())
        assert row.contaminated == (0 < len(words) <= 20 * len(hit_positions))


def test_license_findings_match_brute_force_scan(result):
    for row in result(queries.license_findings).fillna({"first_word": -1}).itertuples():
        words = [word.decode() for word in split(row.text)]
        labels_by_offset = {
            i: label
            for phrase, label in BASE_NOTICES.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        assert (row.n_base, row.first_word) == (
            len(labels_by_offset),
            min(labels_by_offset, default=-1),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))


def test_standard_policy_keeps_only_high_quality_documents(result):
    rows = result(queries.quality_verdicts)
    expected = pd.DataFrame(map(plain_counts, rows.text)).drop(
        columns="n_distinct_words"
    )
    assert rows[expected.columns].to_numpy().tolist() == expected.to_numpy().tolist()
    is_short = rows.n_words < 50
    is_repetitive = 2 * rows.n_repeat_words > rows.n_words
    assert (rows.base_failed == is_short | is_repetitive).all()
    labelled = rows.dropna(subset="quality")
    assert (labelled.kept == (labelled.quality == 1) & ~labelled.base_failed).all()


def test_repeated_passages_match_brute_force(result):
    rows = result(queries.repeated_passages)
    texts = [text.encode() for text in rows.text]
    for row, text, mask in zip(
        rows.itertuples(), texts, brute_force_repeat_masks(texts, 200)
    ):
        assert (row.n_removed, row.n_spans) == (
            sum(mask),
            bytes([0, *mask]).count(b"\x00\x01"),
        )
        assert row.kept_sha256 == sha256(
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate)
        )


def test_near_duplicate_clusters_match_brute_force(result):
    rows = result(queries.near_duplicate_classes)
    assert list(rows.class_id) == brute_force_clusters(list(rows.text))
    assert rows.groupby("class_id").kept.sum().eq(1).all()


def test_cli_runs_query_by_name(spark, samples, tmp_path):
    main(["quality_verdicts", str(samples / "sf0.001"), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 200
