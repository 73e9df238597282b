"""Tests for near-duplicate clustering against exact, brute-force pairwise similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from funnel_analytics.llm import near_duplicates
from funnel_analytics.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
)
from funnel_analytics.llm.prefix_filter import contenders
from funnel_analytics.llm.probminhash import ShingleBags, sketch
from funnel_analytics.llm.texts import TextBatch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    generate_prose,
    words,
)


def bag(text: str) -> dict[bytes, float]:
    tokens = text.encode().lower().split()
    counts = Counter(
        b" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(a: dict, b: dict) -> float:
    """Return the probability Jaccard index, or 0 if the overlap is too small to reach 0.5."""
    if sum(a[shingle] for shingle in a.keys() & b.keys()) < 0.5 * len(a):
        return 0
    all_shingles = list(a.keys() | b.keys())
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in all_shingles])
        for weights in (a, b)
    )
    in_both = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[in_both, None], y / y[in_both, None]).sum(1)).sum()


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and similarity(bags[a], bags[b]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def mutate_tokens(tokens: list[str], num_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"{w}{rng.randrange(10**6)}" if i in edit_positions else w
        for i, w in enumerate(tokens)
    ]


def test_sketch_collision_rate_matches_weighted_similarity():
    line = generate_prose(20, 1)
    texts = [
        line * 30 + generate_prose(40, 2),
        line + generate_prose(40, 2) + generate_prose(15, 3),
    ]
    bags = ShingleBags.of(TextBatch.of(texts), 5)
    expected = similarity(*map(bag, texts))
    first, second = sketch(bags, 8192)
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)
    assert bags.similarity(0, 1) == pytest.approx(expected)


def test_sketch_is_independent_of_other_texts_in_batch():
    single = sketch(ShingleBags.of(TextBatch.of([generate_prose(9, 1)]), 5), 192)
    batched = sketch(
        ShingleBags.of(
            TextBatch.of([generate_prose(5000, 2), generate_prose(9, 1), None]), 5
        ),
        192,
    )
    assert (single[0] == batched[1]).all()


def test_clusters_match_brute_force(spark):
    rng, chain = random.Random(0), [words(200, 50)]
    for _ in range(8):
        chain.append(mutate_tokens(chain[-1], 3, rng))
    variants = [
        mutate_tokens(words(120, n // 6), rng.randrange(5), rng) for n in range(72)
    ]
    # Sharing 80 of 100 shingles is exactly at the threshold; sharing 79 is below it.
    boundary_cases = [words(104, 60), words(84, 60), words(104, 61), words(83, 61)]
    texts = [" ".join(tokens) for tokens in (*chain, *variants, *boundary_cases)]
    texts += [
        "Hello  World",
        "hello world",
        "hello there",
        *[generate_prose(30, 70)] * 40,
    ]
    rng.shuffle(texts)
    actual = [
        row["class_id"]
        for row in collect_sorted_by_id(
            find_duplicate_clusters(documents(spark, texts))
        )
    ]
    assert actual == brute_force_clusters(texts)


def test_oversized_lsh_buckets_keep_matches_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_duplicates, "REACH", 6)
    rng, template = random.Random(1), words(150, 0)
    dissimilar = [mutate_tokens(template, 6, rng) for _ in range(25)]
    texts = [
        *dissimilar,
        *(mutate_tokens(tokens, rng.randint(1, 4), rng) for tokens in dissimilar),
    ]
    texts += [mutate_tokens(template, rng.randint(1, 4), rng) for _ in range(60)]
    texts += [tokens[10:] for tokens in dissimilar[:3]]
    texts += [tokens + tokens[:20] for tokens in dissimilar[3:6]]
    texts = [" ".join(tokens) for tokens in texts]
    # One register per band puts nearly all documents into a few large LSH buckets.
    coarse_config = near_duplicates.SimilarityConfig(bands=7, registers_per_band=1)
    actual = [
        row["class_id"]
        for row in collect_sorted_by_id(
            find_duplicate_clusters(documents(spark, texts), coarse_config)
        )
    ]
    assert actual == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_sorted_by_id(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in rows] == [0, 3, 4, 5, 6, 7, 8]
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_identical_rows_count_as_one_document(spark):
    texts = [generate_prose(100, 1)] * 3000 + [
        generate_prose(100, 1) + "more",
        generate_prose(100, 2),
    ]
    docs = documents(spark, texts, doc_id=[5] * 3000 + [6, 7])
    assert [
        row["class_id"] for row in collect_sorted_by_id(find_duplicate_clusters(docs))
    ] == [5, 5, 7]


def test_prefix_filter_excludes_documents_sharing_only_boilerplate(spark):
    template = generate_prose(100, 0)
    texts = [
        template + " ".join(f"own{doc_id}-{n}" for n in range(15))
        for doc_id in range(59)
    ]
    texts.append(texts[0].rpartition(" ")[0])
    docs = documents(spark, texts).selectExpr("doc_id", "doc_id AS class_id", "text")
    assert [
        row["doc_id"] for row in collect_sorted_by_id(contenders(docs, 5, 0.8))
    ] == [0, 59]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_by_id(find_duplicate_clusters(documents(spark, []))) == []
