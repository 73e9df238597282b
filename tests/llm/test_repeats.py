"""Tests for suffix-array deduplication against brute-force substring counting."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnel_analytics.llm import repeats, suffix_runs
from funnel_analytics.llm.multikey_quicksort import multikey_quicksort
from funnel_analytics.llm.suffix_buckets import (
    Splitters,
    read_runs,
    find_duplicate_suffixes,
    run_rows,
)
from funnel_analytics.llm.suffix_runs import SuffixSpans, iter_suffix_runs
from funnel_analytics.llm.texts import TextBatch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    generate_prose,
)


def brute_force_repeat_masks(texts: list[bytes], min_length: int) -> list[list[bool]]:
    """Return a mask per text marking bytes in repeated substrings of at least `min_length`."""
    starts = [range(len(text) - min_length + 1) for text in texts]
    counts = Counter(
        text[p : p + min_length]
        for text, positions in zip(texts, starts)
        for p in positions
    )
    masks = [[False] * len(text) for text in texts]
    for text, positions, mask in zip(texts, starts, masks):
        for p in positions:
            if counts[text[p : p + min_length]] > 1:
                mask[p : p + min_length] = [True] * min_length
    return masks


def collect_runs(texts: list[bytes], min_length: int) -> list[suffix_runs.SuffixRuns]:
    batch = TextBatch.of(texts)
    ids = np.arange(len(texts))
    spans = SuffixSpans(
        ids, ids.astype(np.int32), 0 * ids, np.maximum(batch.sizes - min_length + 1, 0)
    )
    return list(iter_suffix_runs(spans, batch.data, batch.offsets[:-1], min_length))


def assert_matches_brute_force(spark, texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    rows = collect_sorted_by_id(
        repeats.find_duplicate_spans(documents(spark, texts), min_length)
    )
    for row, text, mask in zip(
        rows, encoded, brute_force_repeat_masks(encoded, min_length), strict=True
    ):
        expected_spans = (
            np.flatnonzero(np.diff([False, *mask, False])).reshape(-1, 2).tolist()
        )
        assert [
            [span["start"], span["stop"]] for span in row["spans"]
        ] == expected_spans
        assert row["kept"] == bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        assert row["n_bytes"] == len(text)


BYTE_CHUNKS = st.sampled_from([b"\x00", b"a", b"\xff", b"aaaaaaa"])
SHORT_BYTE_STRINGS = st.lists(BYTE_CHUNKS, max_size=25).map(b"".join)


@given(st.lists(SHORT_BYTE_STRINGS, max_size=30))
@settings(deadline=None)
def test_multikey_quicksort_sorts_strings_and_computes_lcp_array(strings):
    batch = TextBatch.of(strings)
    order, lcp = multikey_quicksort(batch.data, batch.offsets[:-1], batch.sizes)
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected
    adjacent_pairs = zip([b"", *expected], expected)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


@given(
    st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=6),
    st.integers(1, 24),
    st.integers(5, 60),
)
@settings(deadline=None)
def test_finds_all_duplicates_regardless_of_bucket_boundaries(texts, min_length, step):
    masks = [[False] * len(text) for text in texts]
    for runs in collect_runs(texts, min_length):
        splitters = Splitters.of([runs.singly()], step, min_length)
        rows, bucket_ids = splitters.deal(run_rows(runs))
        for bucket_id in np.unique(bucket_ids):
            bucket = splitters.with_boundaries(
                rows.filter(bucket_ids == bucket_id), bucket_id
            )
            spans = find_duplicate_suffixes(read_runs(bucket, min_length))
            for doc_id, start, stop in zip(
                spans.doc, spans.start, spans.stop + min_length - 1
            ):
                masks[doc_id][start:stop] = [True] * (stop - start)
    assert masks == brute_force_repeat_masks(texts, min_length)


def test_passage_shared_by_all_texts_does_not_skew_buckets():
    (runs,) = collect_runs([generate_prose(60, 0).encode()[:200]] * 300, 200)
    _, bucket_ids = Splitters.of([runs.singly()], 30, 200).deal(run_rows(runs))
    assert np.bincount(bucket_ids).tolist() == [30] * 10


def test_duplicate_spans_have_exact_byte_offsets(spark):
    passage = generate_prose(400, 0, list("abcdefgh"))
    rng = random.Random(0)
    texts = [
        *(f"{n}{passage[300:499]}{n}" for n in range(2)),
        *(f"{n}{passage[600:800]}{n}" for n in range(2)),
        *(
            f"{generate_prose(40, n)}{passage[: rng.randint(190, 260)]}{generate_prose(40, -n)}"
            for n in range(1, 40)
        ),
        passage[1000:1150],
        passage[1150:1300],
        passage[1000:1300],
        f"{passage[1500:1750]} between {passage[1500:1750]}",
        *["ab" * 100 + "a", "cd" * 101, "z" * 200, "y" * 201],
        *[
            generate_prose(30_000, 99),
            generate_prose(30_000, 99)[70_000:140_000],
            generate_prose(80, 98),
            generate_prose(80, 98),
        ],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_subdivided_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_BUCKET", 300)
    monkeypatch.setattr(repeats, "MAX_SPLITTERS", 12)
    rng = random.Random(1)
    assert_matches_brute_force(
        spark, ["".join(rng.choices("aab", k=100)) for _ in range(100)], 22
    )


def test_span_removal_preserves_columns_utf8_characters_and_unaffected_rows(spark):
    passage = generate_prose(60, 5)
    # The characters on either side differ, but share the UTF-8 byte adjacent to the passage.
    docs = documents(
        spark, [f"one ä{passage}é two", f"six Ĥ{passage}è ten"], doc_id=[20, 21]
    )
    docs = edge_case_documents(spark).unionByName(docs, allowMissingColumns=True)
    deduplicated_df = repeats.remove_duplicate_spans(docs)
    rows = collect_sorted_by_id(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    expected = [*EDGE_CASE_TEXTS[:7], "one äé two", "six Ĥè ten", generate_prose(60, 2)]
    assert [row["text"] for row in rows] == expected
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert (
        collect_sorted_by_id(repeats.find_duplicate_spans(documents(spark, []))) == []
    )
    with pytest.raises(ValueError, match="min_length"):
        repeats.find_duplicate_spans(documents(spark, []), 0)
