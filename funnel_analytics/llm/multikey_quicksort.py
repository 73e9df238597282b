"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized in NumPy across all unsorted ranges."""

from __future__ import annotations

import numpy as np

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import sliding_uint64

# A sort key packs up to seven string bytes followed by the number of valid bytes, so that a string
# sorts before a longer one that continues with zero bytes.
_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (8 - n)) for n in range(8)], np.uint64
)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:start + length]`.

    Returns the sort order and the longest common prefix (LCP) array, which holds the number of
    leading bytes that each sorted string shares with its predecessor.
    """
    byte_windows = sliding_uint64(np.append(data, np.uint8(0)))

    def get_sort_keys(string_indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        n_valid = np.minimum(lengths[string_indices] - depths, _KEY_BYTES)
        key_bytes = (
            byte_windows[starts[string_indices] + depths].byteswap()
            & _HIGH_BYTE_MASKS[n_valid]
        )
        return key_bytes | n_valid.astype(np.uint64)

    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    range_starts, range_sizes, range_depths = np.array([[0], [len(starts)], [0]])
    while (active := range_sizes > 1).any():
        range_starts = range_starts[active]
        range_sizes = range_sizes[active]
        range_depths = range_depths[active]
        positions, depths = arrays.concat_ranges(range_starts, range_sizes), np.repeat(
            range_depths, range_sizes
        )
        boundary_lcp = lcp[range_starts]
        lcp[positions] = depths
        lcp[range_starts] = boundary_lcp

        keys = get_sort_keys(order[positions], depths)
        range_pivots = keys[
            arrays.sizes_to_offsets(range_sizes)[:-1] + rng.integers(range_sizes)
        ]
        pivots = np.repeat(range_pivots, range_sizes)
        partition_ids = (
            3 * arrays.sizes_to_group_ids(range_sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        # The < and > partitions are split again at this depth; the = partition advances to the next key.
        partition_sizes = np.bincount(
            partition_ids, minlength=3 * len(range_sizes)
        ).reshape(-1, 3)
        range_starts = (
            range_starts[:, None] + partition_sizes.cumsum(1) - partition_sizes
        ).ravel()
        partition_sizes[range_pivots & np.uint64(0xFF) < _KEY_BYTES, 1] = 0
        range_sizes = partition_sizes.ravel()
        range_depths = (range_depths[:, None] + [0, _KEY_BYTES, 0]).ravel()

    depths = lcp[1:]
    depths += _common_prefix_lengths(
        get_sort_keys(order[:-1], depths), get_sort_keys(order[1:], depths)
    )
    return order, lcp


def _common_prefix_lengths(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    diff_bits = left_keys ^ right_keys
    n_equal = sum(
        (diff_bits & mask == 0).astype(np.int64) for mask in _HIGH_BYTE_MASKS[1:]
    )
    n_valid = np.minimum(left_keys & np.uint64(0xFF), right_keys & np.uint64(0xFF))
    return np.minimum(n_equal, n_valid.astype(np.int64))
