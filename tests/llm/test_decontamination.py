"""Tests for benchmark overlap detection, checked against a brute-force sliding-window reference."""

import random
import re

import pyarrow as pa
import pytest

from funnel_analytics.llm import decontamination
from funnel_analytics.llm.decontamination import (
    MatchConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    generate_prose,
    words,
)


def benchmark(spark, texts, ids=None):
    columns = {"item_id": ids or list(range(len(texts))), "text": texts}
    schema = pa.schema({"item_id": "int64", "text": "string"})
    return spark.createDataFrame(pa.table(columns, schema))


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def sliding_window_overlap(text, items, max_mismatches):
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(split, items)):
        window_size = min(len(item), 13)
        allowed_mismatches = min(max_mismatches, max(window_size - 3, 0) // 3)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(tokens) - window_size + 1):
                pairs = zip(
                    item[item_start : item_start + window_size],
                    tokens[doc_start : doc_start + window_size],
                )
                if sum(a != b for a, b in pairs) <= allowed_mismatches:
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(str(item_id))
    return len(tokens), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(mismatches=1, index_bytes=700)]
)
def test_overlap_matches_brute_force_reference(spark, matching):
    rng = random.Random(0)
    items = [" ".join(words(rng.randint(13, 25), seed)) for seed in range(8)]
    items += [None, "Solo", "just two", "la " * 20, items[2], "?!", "three small words"]
    texts = [
        "SOLO, solo",
        "just",
        "two, just TWO!",
        "la " * 12,
        "la " * 30,
        *EDGE_CASE_TEXTS[:7],
    ]
    for seed in range(40):
        passage = rng.choice(items[:8]).split()[rng.randrange(4) :][
            : rng.randint(11, 20)
        ]
        if seed % 3 == 0:
            passage[rng.randrange(len(passage))] = "other"
        texts.append(
            generate_prose(seed % 4, 100 + seed)
            + "; ".join(passage)
            + " "
            + generate_prose(seed % 5, seed)
        )
    rows = collect_sorted_by_id(
        compute_benchmark_overlap(
            documents(spark, texts), benchmark(spark, items), matching
        )
    )
    actual = [(row["n_words"], row["hit_words"], row["item_ids"]) for row in rows]
    assert actual == [
        sliding_window_overlap(text, items, matching.mismatches) for text in texts
    ]


def test_drops_document_at_five_percent_overlap(spark):
    item = generate_prose(13, 7)
    docs = documents(
        spark,
        [generate_prose(247, 8) + item, generate_prose(248, 8) + item],
        doc_id=[20, 21],
    )
    docs = edge_case_documents(spark).unionByName(docs, allowMissingColumns=True)
    clean_docs = drop_contaminated(docs, benchmark(spark, [item], ids=[None]))
    rows = collect_sorted_by_id(clean_docs)
    assert clean_docs.columns == docs.columns
    assert [row["doc_id"] for row in rows] == [*range(9), 8, 21, None]
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_detects_overlap_at_end_of_long_document(spark):
    docs = documents(spark, [generate_prose(200_000, 1) + generate_prose(13, 2)])
    (row,) = collect_sorted_by_id(
        compute_benchmark_overlap(docs, benchmark(spark, [generate_prose(13, 2)]))
    )
    assert row["hit_words"] == list(range(200_000, 200_013)) and not row["contaminated"]


def test_deduplicates_benchmark_items_before_indexing(spark, monkeypatch):
    original_index = decontamination._index
    item_counts = []

    def index_spy(docs, items, matching):
        item_counts.append(len(items))
        return original_index(docs, items, matching)

    monkeypatch.setattr(decontamination, "_index", index_spy)
    items = benchmark(spark, ["a b"] * 1000, ids=[5] * 1000)
    (row,) = collect_sorted_by_id(
        compute_benchmark_overlap(
            documents(spark, ["a b"]), items, MatchConfig(index_bytes=1000)
        )
    )
    assert (row["item_ids"], item_counts) == (["5"], [1])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_sorted_by_id(
            compute_benchmark_overlap(documents(spark, []), benchmark(spark, ["a b"]))
        )
        == []
    )
    (row,) = collect_sorted_by_id(
        compute_benchmark_overlap(documents(spark, ["a b"]), benchmark(spark, []))
    )
    assert (row["n_words"], row["hit_words"], row["contaminated"]) == (2, [], False)
