"""Prefix-filtered similarity join between documents and the word windows of benchmark items.

A window is a set of short shingles, each at a fixed offset. One mismatched word changes at most as
many shingles as a shingle has words, so a match must preserve at least one in any larger subset.
Indexing only the subset that is rarest in the corpus finds every match with few false candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import TextBatch, TokenBatch, shingle_hashes

SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Windows:
    """Distinct windows of benchmark items: window `w` is `words[starts[w]:starts[w] + lengths[w]]`."""

    words: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.ListArray


class ShingledWindows:
    """Windows with all their shingles, before prefix filtering by corpus frequency."""

    def __init__(self, item_ids: pa.Array, texts: TextBatch, window_words: int) -> None:
        words = texts.words()
        self.windows = _distinct_windows(item_ids, words, window_words)
        self.widths = np.minimum(self.windows.lengths, SHINGLE_WORDS)
        self.sizes = self.windows.lengths - self.widths + 1
        positions = arrays.concat_ranges(self.windows.starts, self.sizes)
        shingle_widths = self.widths.repeat(self.sizes)
        self.hashes = np.zeros(len(positions), np.uint64)
        for width in np.unique(self.widths):
            self.hashes[shingle_widths == width] = shingle_hashes(
                words.hashes(), width
            )[positions[shingle_widths == width]]
        self.vocabulary = ShingleSet(self.hashes, self.widths)


class ShingleSet(arrays.HashSet):
    """A hash set of shingles of one or more widths, for lookup in tokenized texts."""

    def __init__(self, hashes: np.ndarray, widths: np.ndarray) -> None:
        super().__init__(hashes)
        self._widths = np.unique(widths).tolist()

    def occurrences(self, words: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and shingle id of each occurrence in `words`."""
        hashes = words.hashes()
        hits = [(np.zeros(0, np.int64),) * 2]
        for width in self._widths:
            positions, shingle_ids = self.find(shingle_hashes(hashes, width))
            within_text = (
                positions + width <= words.offsets[words.owner_at(positions) + 1]
            )
            hits.append((positions[within_text], shingle_ids[within_text]))
        return tuple(map(np.concatenate, zip(*hits)))


class WindowIndex:
    """An inverted index from the rarest shingles of each window to that window."""

    def __init__(
        self, shingled: ShingledWindows, frequencies: np.ndarray, mismatches: int
    ) -> None:
        self.windows = shingled.windows
        self._allowed = np.minimum(mismatches, (shingled.sizes - 1) // shingled.widths)
        window_ids = arrays.sizes_to_group_ids(shingled.sizes)
        offsets = arrays.concat_ranges(0, shingled.sizes)
        shingle_ids = shingled.vocabulary.find(shingled.hashes)[1]
        by_rarity = np.lexsort((shingle_ids, frequencies[shingle_ids], window_ids))
        prefix = by_rarity[offsets <= (self._allowed * shingled.widths)[window_ids]]
        prefix = prefix[np.argsort(shingled.hashes[prefix], kind="stable")]

        self._tokens = ShingleSet(shingled.hashes[prefix], shingled.widths)
        self._postings = np.append(
            arrays.find_run_starts(shingled.hashes[prefix]), len(prefix)
        )
        self._window = window_ids[prefix]
        self._offset = offsets[prefix]

    def matches(self, words: TokenBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window ids of matches in `words`, in batches."""
        hit_positions, shingle_ids = self._tokens.occurrences(words)
        sizes = self._postings[shingle_ids + 1] - self._postings[shingle_ids]
        for batch_slice in arrays.iter_bounded_slices(sizes, _CANDIDATE_BATCH_SIZE):
            postings = arrays.concat_ranges(
                self._postings[shingle_ids[batch_slice]], sizes[batch_slice]
            )
            positions = hit_positions[batch_slice].repeat(sizes[batch_slice])
            window_ids = self._window[postings]
            text_ids = words.owner_at(positions)
            lengths = self.windows.lengths[window_ids]
            starts = positions - self._offset[postings]
            # The whole window, aligned on the matched shingle, must fit within the text.
            max_start = words.counts[text_ids] - lengths
            start_in_text = starts - words.offsets[text_ids]
            in_bounds = (start_in_text >= 0) & (start_in_text <= max_start)
            yield self._verified(words, starts[in_bounds], window_ids[in_bounds])

    def _verified(
        self, words: TokenBatch, starts: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.windows.lengths[window_ids]
        expected = self.windows.words.take(
            arrays.concat_ranges(self.windows.starts[window_ids], lengths)
        )
        differs = pc.not_equal(
            words.strings(arrays.concat_ranges(starts, lengths)), expected
        )
        mismatch_counts = arrays.sum_by_group(
            np.asarray(differs, bool), arrays.sizes_to_offsets(lengths)
        )
        is_match = mismatch_counts <= self._allowed[window_ids]
        return starts[is_match], window_ids[is_match]


def _distinct_windows(
    item_ids: pa.Array, words: TokenBatch, window_words: int
) -> Windows:
    lengths = np.minimum(words.counts, window_words)
    window_counts = (words.counts - lengths + 1) * (lengths > 0)
    item_indices = arrays.sizes_to_group_ids(window_counts)
    starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
    lengths = lengths[item_indices]
    word_codes = arrays.factorize(words.strings())
    window_codes = lengths
    for offset in range(window_words):
        codes_at_offset = word_codes[starts + np.minimum(offset, lengths - 1)]
        window_codes = arrays.factorize(window_codes * len(words) + codes_at_offset)
    is_first = arrays.is_first_occurrence(window_codes)
    grouped_item_ids = item_ids.take(
        item_indices[np.argsort(window_codes, kind="stable")]
    )
    item_ids_per_window = arrays.list_array(grouped_item_ids, np.bincount(window_codes))
    return Windows(
        words.strings(), starts[is_first], lengths[is_first], item_ids_per_window
    )
