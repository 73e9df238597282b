"""Sample sort for suffix runs: range partitioning, and duplicate detection within each range."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from funnel_analytics.llm import arrays
from funnel_analytics.llm.multikey_quicksort import multikey_quicksort
from funnel_analytics.llm.suffix_runs import (
    SUFFIX_SPANS_SCHEMA,
    SuffixSpans,
    SuffixRuns,
    choose_token_length,
)
from funnel_analytics.llm.texts import TextBatch

RUNS_SCHEMA = f"{SUFFIX_SPANS_SCHEMA}, lead long, content binary"

_SUFFIX_BATCH_SIZE = 1 << 15
_RUN_ARROW_TYPES = {
    "doc": "int64",
    "variant": "int32",
    "span": "int64",
    "lead": "int64",
    "content": "binary",
}
_EMPTY_RUNS_BATCH = pa.RecordBatch.from_pylist([], pa.schema(_RUN_ARROW_TYPES))


def run_rows(runs: SuffixRuns) -> pa.RecordBatch:
    """Serialize suffix runs to a record batch matching `RUNS_SCHEMA`."""
    content = runs.contents().cast(pa.binary())
    return pa.record_batch(
        runs.places.columns() | {"lead": runs.lead, "content": content}
    )


def read_runs(batch: pa.RecordBatch, length: int) -> SuffixRuns:
    """Deserialize suffix runs from a record batch produced by `run_rows`."""
    contents = TextBatch.of(batch["content"])
    lead = batch["lead"].to_numpy()
    return SuffixRuns(
        SuffixSpans.of(batch), contents.data, contents.offsets[:-1], lead, length
    )


@dataclass(frozen=True)
class Splitters:
    """Sorted corpus suffixes used as range partition boundaries. Range `i` ends with splitter `i`.

    Suffixes sort by leading token, distance to that token, content and position. Including position
    avoids skew by spreading a suffix that most documents share across many ranges.
    """

    rows: pa.RecordBatch
    keys: np.ndarray
    length: int

    @staticmethod
    def of(sample: Iterable[SuffixRuns], step: int, length: int) -> Splitters:
        """Sort a sample of single-suffix runs and select one in every `step` as a splitter."""
        batch = pa.concat_batches([_EMPTY_RUNS_BATCH, *map(run_rows, sample)])
        keys, order = np.unique(
            _build_sort_keys(read_runs(batch, length)), return_index=True
        )
        selected = slice(step - 1, None, step)
        return Splitters(batch.take(order[selected]), keys[selected].copy(), length)

    def deal(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the runs and their range ids, splitting any run that crosses a range boundary."""
        runs = read_runs(batch, self.length)
        tokens = _as_byte_strings(runs.tokens())
        splitter_tokens = self.keys.astype(f"S{choose_token_length(self.length)}")
        min_range_ids = np.searchsorted(splitter_tokens, tokens, "left")
        is_unambiguous = min_range_ids == np.searchsorted(
            splitter_tokens, tokens, "right"
        )
        run_batches = [batch.filter(is_unambiguous)]
        range_id_batches = [min_range_ids[is_unambiguous]]

        tied_runs = runs[~is_unambiguous]
        for chunk in arrays.iter_bounded_slices(tied_runs.counts, _SUFFIX_BATCH_SIZE):
            suffixes = tied_runs[chunk].singly()
            run_ids = arrays.sizes_to_group_ids(tied_runs.counts[chunk])
            range_ids = np.searchsorted(self.keys, _build_sort_keys(suffixes))
            starts = arrays.find_run_starts(run_ids * (len(self.keys) + 1) + range_ids)
            counts = np.diff(starts, append=len(suffixes))
            run_batches.append(run_rows(suffixes[starts].part(0, counts)))
            range_id_batches.append(range_ids[starts])
        return pa.concat_batches(run_batches), np.concatenate(range_id_batches)

    def with_boundaries(self, batch: pa.RecordBatch, range_id: int) -> pa.RecordBatch:
        """Append the range's lower and upper splitters to its runs, unless already present.

        Equal suffixes can only be separated by a splitter equal to them. Comparing against the
        splitters therefore finds every cross-boundary match without reading adjacent ranges.
        """
        boundary_rows = self.rows[max(range_id - 1, 0) : range_id + 1]
        spans = SuffixSpans.of(batch)
        bounds = SuffixSpans.of(boundary_rows)[:, None]
        is_same_text = (spans.doc == bounds.doc) & (spans.variant == bounds.variant)
        is_present = (
            is_same_text & (spans.start <= bounds.start) & (bounds.start < spans.stop)
        ).any(1)
        return pa.concat_batches(
            [batch.cast(boundary_rows.schema), boundary_rows.filter(~is_present)]
        )


def find_duplicate_suffixes(runs: SuffixRuns) -> SuffixSpans:
    """Return the span from the first to the last duplicate suffix of each run that has any.

    The text after each anchor is sorted forwards and the text before it backwards. Two suffixes
    that start `lead` bytes before their anchors are equal if and only if their longest common
    prefix (LCP) is at least `length - lead` in the forward order and `lead` in the backward order.
    """
    anchors = runs.first + runs.lead
    min_lead = runs.lead - runs.counts + 1
    order, forward_lcp = multikey_quicksort(runs.data, anchors, runs.length - min_lead)
    runs = runs[order]
    anchors = anchors[order]
    min_lead = min_lead[order]
    order, backward_lcp = multikey_quicksort(
        runs.data[::-1], len(runs.data) - anchors, runs.lead
    )
    backward_rank = np.argsort(order)

    first = np.full(len(runs), -1)
    last = np.full(len(runs), -1)
    for lead in range(min_lead.min(), runs.lead.max() + 1):
        run_ids = np.flatnonzero((min_lead <= lead) & (lead <= runs.lead))
        forward_groups = np.cumsum(forward_lcp < runs.length - lead)[run_ids]
        backward_groups = np.cumsum(backward_lcp < lead)[backward_rank[run_ids]]
        group_ids = arrays.factorize(forward_groups * (len(runs) + 1) + backward_groups)
        duplicate_ids = run_ids[np.bincount(group_ids)[group_ids] > 1]
        first[duplicate_ids] = runs.lead[duplicate_ids] - lead
        last[duplicate_ids] = np.maximum(last[duplicate_ids], first[duplicate_ids])
    return runs.places.part(first, last - first + 1)[first >= 0]


def _build_sort_keys(suffixes: SuffixRuns) -> np.ndarray:
    def to_big_endian(values: np.ndarray) -> np.ndarray:
        return values.astype(">i8").view(np.uint8).reshape(-1, 8)

    position_parts = [
        to_big_endian(suffixes.places.doc),
        to_big_endian(suffixes.places.start),
    ]
    key_parts = [
        suffixes.tokens(),
        to_big_endian(suffixes.lead),
        suffixes.first_suffixes(),
        *position_parts,
    ]
    return _as_byte_strings(np.hstack(key_parts))


def _as_byte_strings(byte_matrix: np.ndarray) -> np.ndarray:
    return byte_matrix.view(f"S{byte_matrix.shape[1]}").ravel()
