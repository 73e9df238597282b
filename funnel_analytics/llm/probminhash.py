"""Weighted word shingles, their probability Jaccard similarity, and sketches that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions". It equals the plain Jaccard index when no shingle repeats. The sketch
is the interleaved Poisson-process variant in Ertl, "ProbMinHash".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import (
    NON_SPACE,
    MAX_BATCH_ROWS,
    TextBatch,
    shingle_hashes,
)

# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

_ROW_BITS = np.uint64((MAX_BATCH_ROWS - 1).bit_length())
_SHINGLES_PER_BATCH = 2048
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of each text, with weights normalized to sum to 1 per text.

    `unit` is the weight of a shingle that occurs once in the text, which is the minimum weight.
    """

    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    unit: np.ndarray

    @staticmethod
    def of(texts: TextBatch, shingle_words: int) -> ShingleBags:
        """Build weighted shingles from whitespace-separated words, lowercasing ASCII letters.

        A text with fewer than `shingle_words` words, or none, yields a single shingle. A shingle
        that occurs `n` times has weight `1 + ln n`, so a heavily repeated line does not dominate.
        """
        chunks = (
            _count_shingles(texts[rows], shingle_words) for rows in texts.slices()
        )
        shingles, counts, sizes = map(np.concatenate, zip(*chunks))
        weights = 1 + np.log(counts)
        totals = arrays.sum_by_group(weights, arrays.sizes_to_offsets(sizes))
        return ShingleBags(
            shingles, weights / np.repeat(totals, sizes), sizes, 1 / totals
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's shingles."""
        return arrays.sizes_to_offsets(self.sizes)

    def similarity(self, i: int, j: int) -> float:
        """Return the probability Jaccard index of texts `i` and `j`."""
        left, right = (
            slice(*self.offsets[text_id : text_id + 2]) for text_id in (i, j)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.shingles[left],
            self.shingles[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][left_idx]
        y = self.weights[right][right_idx]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        x_cumulative = 1 - x.sum() + x.cumsum()
        y_remaining = 1 - y.cumsum()
        return float((1 / (x_cumulative / x + y_remaining / y)).sum())

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit hash of each bag as two 64-bit halves."""
        first_half = arrays.mix64(
            self.shingles ^ arrays.mix64(self.weights.view(np.uint64))
        )
        halves = first_half, arrays.mix64(first_half + self.shingles)
        return tuple(
            arrays.sum_by_group(half, self.offsets).view(np.int64) for half in halves
        )


def sketch(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, with one shingle per text and register.

    Two texts match in a register with probability equal to their similarity.

    Each shingle drives a Poisson process whose rate is its weight, seeded only by the shingle.
    Each arrival is assigned to a random register, which keeps the earliest one. A process stops
    once its arrival time exceeds the maximum time stored in its text's registers.
    """
    min_times = np.full((len(bags.sizes), n_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    text_ids = arrays.sizes_to_group_ids(bags.sizes)
    elapsed, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_ids = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
        bits = arrays.mix64(shingles + draw_ids[:, None] * arrays.GOLDEN_GAMMA)
        wait_times = -np.log(((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32)
        times = elapsed + wait_times.cumsum(0) / weights
        slots = text_ids * n_registers + (
            (bits & _LOW_32_MASK).view(np.int64) * n_registers >> 32
        )
        np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times.ravel()[slots])
        signatures.ravel()[slots.ravel()[min_idx]] = shingles[min_idx % len(shingles)]

        active = np.flatnonzero(times[-1] < min_times.max(1)[text_ids])
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = times[-1][active]
        n_draws += len(draw_ids)
    return signatures


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per text and band, seeded by the band index so keys differ across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for registers in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = arrays.mix64(keys + registers)
    return keys.view(np.int64)


def can_reach_threshold(shared_x, shared_y, threshold: float):
    """Check whether two bags sharing at most these weight fractions can reach the threshold.

    The upper bound comes from merging all shared shingles into one, which can only increase the
    similarity. Accepts NumPy arrays or Spark columns.
    """
    product = shared_x * shared_y
    return (product > 0) & (
        product >= (threshold - ROUNDING_TOLERANCE) * (shared_x + shared_y - product)
    )


def find_spanning_edges(
    bags: ShingleBags, cluster_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar pairs that connects all directly or transitively similar texts.

    Texts with the same value in `cluster_ids` are already connected and are not compared.
    """
    shared_weights = _compute_shared_weights(bags)
    cluster_ids = cluster_ids.copy()
    is_candidate = np.triu(
        can_reach_threshold(shared_weights, shared_weights.T, threshold), 1
    )
    for i in np.flatnonzero(is_candidate.any(1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            is_disconnected = cluster_ids[j] != cluster_ids[i]
            if (
                is_disconnected
                and bags.similarity(i, j) >= threshold - ROUNDING_TOLERANCE
            ):
                cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                yield i, j


def _compute_shared_weights(bags: ShingleBags) -> np.ndarray:
    """Return a matrix whose `[i, j]` entry is text `i`'s weight on shingles shared with text `j`."""
    codes = arrays.factorize(bags.shingles)
    text_ids = arrays.sizes_to_group_ids(bags.sizes)
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    entries = entries[np.argsort(codes[entries])]
    batch_ids, column_ids = np.divmod(
        is_shared.cumsum()[codes[entries]] - 1, _SHINGLES_PER_BATCH
    )

    shared_weights = np.zeros((len(bags.sizes),) * 2)
    batch_starts = arrays.find_run_starts(batch_ids)
    for batch, columns in zip(
        np.split(entries, batch_starts)[1:], np.split(column_ids, batch_starts)[1:]
    ):
        batch_text_ids, rows = np.unique(text_ids[batch], return_inverse=True)
        weights = np.zeros((len(batch_text_ids), columns[-1] + 1))
        weights[rows, columns] = bags.weights[batch]
        shared_weights[np.ix_(batch_text_ids, batch_text_ids)] += (
            weights @ np.sign(weights).T
        )
    return shared_weights


def _count_shingles(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = texts.lower().split(NON_SPACE)
    padding = np.maximum(shingle_words - words.counts, 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = words.counts + padding - shingle_words + 1
    starts = arrays.concat_ranges(
        arrays.sizes_to_offsets(words.counts + padding)[:-1], counts
    )
    # Pack the text index into the high bits so a single sort groups each text's duplicate shingles.
    keys = arrays.sizes_to_group_ids(counts).view(np.uint64) << (
        np.uint64(64) - _ROW_BITS
    )
    keys |= shingle_hashes(hashes, shingle_words)[starts] >> _ROW_BITS
    keys.sort()
    run_starts = arrays.find_run_starts(keys)
    sizes = np.diff(np.searchsorted(run_starts, arrays.sizes_to_offsets(counts)))
    return (
        arrays.mix64(keys[run_starts] << _ROW_BITS),
        np.diff(run_starts, append=len(keys)),
        sizes,
    )
