"""Tests for TextBatch tokenization and hashing against Python's built-in string functions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import NON_SPACE, TextBatch

TEXTS = st.lists(st.none() | st.text("aAb é\n\x00-", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_respect_text_boundaries_and_hash_without_collisions(texts):
    tokens = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).split(
        NON_SPACE
    )
    expected = [(text or "").encode().split() for text in texts]
    token_strings = tokens.strings().to_pylist()
    assert token_strings == [word for words in expected for word in words]
    assert tokens.counts.tolist() == list(map(len, expected))
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(token_strings, hashes)))
        == len(set(token_strings))
        == len(set(hashes))
    )


@given(st.text())
@settings(deadline=None)
def test_words_are_alphanumeric_runs_with_ascii_only_lowercasing(text):
    expected = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    assert TextBatch.of([text]).words().strings().to_pylist() == expected


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(TextBatch.of(variants).words().hashes().tolist())) == 100


def test_bounded_slices_cover_input_and_isolate_oversized_items():
    slices = arrays.iter_bounded_slices(
        np.array([1, 1, 1, 9, 2, 2, 2]), max_total=5, max_count=2
    )
    assert [(s.start, s.stop) for s in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_merges_adjacent_and_nested_spans():
    starts, stops = arrays.merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), stops.tolist()) == ([0, 9], [7, 10])
