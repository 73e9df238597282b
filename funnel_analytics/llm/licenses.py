"""Detect license notices and SPDX tags in a single Aho-Corasick pass over each full text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    LicenseTerms,
    evaluate,
    get_restriction,
)
from funnel_analytics.llm.texts import TextBatch, TokenBatch, map_texts

# Maps each notice phrase, normalized to lowercase words, to its license label.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = BASE_NOTICES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 2 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG_TERMS = LicenseTerms(frozenset({"malformed-spdx"}), UNKNOWN_RESTRICTION)

_TAG_SEPARATOR_PATTERN = re.compile(rb"[ \t]*:?")
_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_SCHEMA = """n_words long,
    findings array<struct<word long, phrase string, labels array<string>, restriction double>>"""


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return `(doc_id, n_words, findings, labels, restriction)` for every row, without a shuffle.

    A finding is a match of a phrase on consecutive words, ignoring case and punctuation. Matches may
    overlap, and `word` is the zero-based index of the first matched word. All findings apply to the
    text, so `restriction` is their maximum, or 0 if there are none (e.g. for null or empty text).
    Duplicate rows and rows with null ids are preserved. Other columns are ignored.
    """
    scanned = docs.select(
        "doc_id",
        map_texts(_LicenseScanner(notices), "text", _SCAN_SCHEMA).alias("scan"),
    )
    findings = F.col("scan.findings")
    restriction = F.coalesce(F.array_max(findings["restriction"]), F.lit(0.0))
    return scanned.select(
        "doc_id",
        "scan.*",
        get_distinct_labels(findings).alias("labels"),
        restriction.alias("restriction"),
    )


def get_distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return F.sort_array(F.array_distinct(F.flatten(findings["labels"])))


class _LicenseScanner:
    """Runs the automaton once per batch, over all of its words joined by single spaces."""

    def __init__(self, notices: Mapping[str, str]) -> None:
        self._terms = {
            phrase: LicenseTerms(frozenset({label}), get_restriction(label))
            for phrase, label in notices.items()
        }
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            words = TextBatch.of([phrase]).words()
            if not len(words):
                raise ValueError(f"the notice {phrase!r} has no words")
            self._automaton.add_word(_join_padded_words(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def __call__(self, texts: TextBatch) -> pa.Array:
        words = texts.words()
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for first_word, last_word, phrase in sorted(self._places(words)):
            text_index = words.owner_at(last_word)
            if first_word < words.offsets[text_index]:
                continue
            remaining_text = memoryview(
                words.data[words.stops[last_word] : texts.offsets[text_index + 1]]
            )
            terms = (
                _parse_spdx_tag(remaining_text)
                if phrase == SPDX_TAG
                else self._terms[phrase]
            )
            word_index = first_word - words.offsets[text_index]
            findings[text_index].append(
                (word_index, phrase, sorted(terms.licenses), terms.restriction)
            )
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        return arrays.struct_array(n_words=words.counts, findings=findings_array)

    def _places(self, words: TokenBatch) -> Iterator[tuple[int, int, str]]:
        """Yield `(first word index, last word index, phrase)` per match, even across text boundaries."""
        separator_offsets = np.cumsum(words.stops - words.starts + 1)
        for end, (phrase, n_words) in self._automaton.iter(_join_padded_words(words)):
            last_word = int(np.searchsorted(separator_offsets, end))
            yield last_word - n_words + 1, last_word, phrase


def _parse_spdx_tag(after_tag: memoryview) -> LicenseTerms:
    return (
        evaluate(after_tag, _TAG_SEPARATOR_PATTERN.match(after_tag).end())
        or MALFORMED_TAG_TERMS
    )


def _join_padded_words(words: TokenBatch) -> str:
    """Join the words with spaces and pad both ends, decoding one character per byte."""
    word_list = arrays.list_array(words.strings(), np.array([len(words)]))
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    return f" {joined.decode('latin-1')} "
