"""Exact top-k search by inner product over sparse vectors, with a block-max inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from funnel_analytics.llm import arrays

BLOCK_SIZE = 128
_TERMS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class SparseVectors:
    """Concatenated sparse vectors.

    Vector `i` has `sizes[i]` consecutive entries, with ascending `terms` and positive `weights`.
    """

    terms: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, rows: np.ndarray | slice) -> SparseVectors:
        entries = arrays.concat_ranges(
            arrays.sizes_to_offsets(self.sizes)[:-1][rows], self.sizes[rows]
        )
        return SparseVectors(
            self.terms[entries], self.weights[entries], self.sizes[rows]
        )


class BlockMaxIndex:
    """Inverted index partitioned into blocks of vectors, with each term's max weight per block.

    The maxima give an upper bound on the score of any vector in a block. A query scans blocks in
    descending order of that bound and terminates at the first block that cannot reach its k-th
    best score (based on Ding and Suel, 2011).
    """

    def __init__(self, vectors: SparseVectors, n_terms: int) -> None:
        # Cluster vectors into blocks by their highest-weight term to keep the upper bounds tight.
        vector_ids = arrays.sizes_to_group_ids(vectors.sizes)
        top_entries = np.lexsort((-vectors.weights, vector_ids))[
            arrays.find_run_starts(vector_ids)
        ]
        order = vector_ids[
            top_entries[np.argsort(vectors.terms[top_entries], kind="stable")]
        ]
        self._n_blocks = -(-len(order) // BLOCK_SIZE)
        padded = np.pad(order, (0, -len(order) % BLOCK_SIZE), constant_values=-1)
        self._members = padded.reshape(self._n_blocks, BLOCK_SIZE)

        sorted_vectors = vectors[order]
        block_ids, slots = np.divmod(
            arrays.sizes_to_group_ids(sorted_vectors.sizes), BLOCK_SIZE
        )
        posting_keys = sorted_vectors.terms * self._n_blocks + block_ids
        n_keys = n_terms * self._n_blocks
        posting_order = np.argsort(posting_keys, kind="stable")
        self._seats = slots[posting_order]
        self._weights = sorted_vectors.weights[posting_order]
        self._starts = arrays.sizes_to_offsets(
            np.bincount(posting_keys, minlength=n_keys)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.ravel(), posting_keys, sorted_vectors.weights)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by inner product for each query.

        Ties are broken by lowest index. If fewer than `k` vectors share a term with the query, the
        row is padded with index -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        for rows in arrays.iter_bounded_slices(queries.sizes + 1, _TERMS_PER_BATCH):
            self._improve(queries[rows], top_ids[rows], top_scores[rows])
        return top_ids, top_scores

    def _improve(
        self, queries: SparseVectors, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        upper_bounds = arrays.sum_by_group(
            term_bounds, arrays.sizes_to_offsets(queries.sizes)
        ) * (1 + 1e-9)
        active = np.arange(len(queries))
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, block_ids[active]] > top_scores[active, -1]
            ]
            if not len(active):
                break
            scores = self._products(queries[active], block_ids[active])
            candidate_ids = np.hstack(
                [top_ids[active], self._members[block_ids[active]]]
            )
            scores = np.hstack([top_scores[active], scores])
            top_k = np.lexsort((candidate_ids, -scores))[:, : top_ids.shape[1]]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k, 1)
            top_scores[active] = np.take_along_axis(scores, top_k, 1)

    def _products(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's inner product with every vector in its corresponding block."""
        query_ids = arrays.sizes_to_group_ids(queries.sizes)
        posting_keys = queries.terms * self._n_blocks + block_ids[query_ids]
        n_postings = self._starts[posting_keys + 1] - self._starts[posting_keys]
        postings = arrays.concat_ranges(self._starts[posting_keys], n_postings)
        slots = query_ids.repeat(n_postings) * BLOCK_SIZE + self._seats[postings]
        term_scores = queries.weights.repeat(n_postings) * self._weights[postings]
        return np.bincount(slots, term_scores, len(queries) * BLOCK_SIZE).reshape(
            -1, BLOCK_SIZE
        )
