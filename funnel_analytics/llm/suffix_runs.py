"""Compact encoding of a corpus's suffixes, each truncated to the minimum repeat length.

Materializing these suffixes would take `length` times the size of the corpus. Instead, each gets an
anchor (its minimizer): the position where the hash of the following bytes is smallest. The bytes
starting there are its leading token. Equal suffixes have the same token at the same offset.
Adjacent suffixes usually share an anchor, so a whole run can be shuffled as one short excerpt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import TextBatch, TokenBatch, sliding_uint64

SUFFIX_SPANS_SCHEMA = "doc long, variant int, span long"

_SUFFIX_BATCH_SIZE = 1 << 16
_COMBINE_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class SuffixSpans:
    """The document and suffix positions (`start <= p < stop`) of each run."""

    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @staticmethod
    def of(rows: pa.Table | pa.RecordBatch) -> SuffixSpans:
        """Build spans from the `SUFFIX_SPANS_SCHEMA` columns of `rows`."""
        start, stop = unpack_spans(rows["span"].to_numpy())
        return SuffixSpans(
            rows["doc"].to_numpy(), rows["variant"].to_numpy(), start, stop
        )

    def __len__(self) -> int:
        return len(self.doc)

    def __getitem__(self, rows: np.ndarray | slice) -> SuffixSpans:
        return SuffixSpans(*(getattr(self, field.name)[rows] for field in fields(self)))

    def columns(self) -> dict[str, np.ndarray]:
        """Return the spans as `SUFFIX_SPANS_SCHEMA` columns."""
        return {
            "doc": self.doc,
            "variant": self.variant,
            "span": self.start << 32 | self.stop,
        }

    def part(self, offset: np.ndarray, count: np.ndarray) -> SuffixSpans:
        """Slice each span to `count` suffixes, starting at `offset`."""
        return SuffixSpans(
            self.doc, self.variant, self.start + offset, self.start + offset + count
        )

    def joined(self) -> SuffixSpans:
        """Merge consecutive spans that are contiguous within the same document and variant."""
        is_boundary = np.ones(len(self) + 1, bool)
        is_boundary[1:-1] = (self.doc[1:] != self.doc[:-1]) | (
            self.variant[1:] != self.variant[:-1]
        )
        is_boundary[1:-1] |= self.start[1:] != self.stop[:-1]
        first_spans = self[is_boundary[:-1]]
        return SuffixSpans(
            first_spans.doc,
            first_spans.variant,
            first_spans.start,
            self.stop[is_boundary[1:]],
        )


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of suffixes sharing an anchor. Each starts at `data[first]`, `lead` bytes before it."""

    places: SuffixSpans
    data: np.ndarray
    first: np.ndarray
    lead: np.ndarray
    length: int

    def __len__(self) -> int:
        return len(self.first)

    def __getitem__(self, rows: np.ndarray | slice) -> SuffixRuns:
        return SuffixRuns(
            self.places[rows], self.data, self.first[rows], self.lead[rows], self.length
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of suffixes in each run."""
        return self.places.stop - self.places.start

    def part(self, offset: np.ndarray, count: np.ndarray) -> SuffixRuns:
        """Slice each run to `count` suffixes, starting at `offset`."""
        spans = self.places.part(offset, count)
        return SuffixRuns(
            spans, self.data, self.first + offset, self.lead - offset, self.length
        )

    def singly(self) -> SuffixRuns:
        """Explode the runs into one run per suffix."""
        return self[arrays.sizes_to_group_ids(self.counts)].part(
            arrays.concat_ranges(0, self.counts), 1
        )

    def tokens(self) -> np.ndarray:
        """Return the leading token of each run as a row of bytes."""
        return self._bytes_at(self.first + self.lead, choose_token_length(self.length))

    def token_hashes(self) -> np.ndarray:
        """Hash the leading token of each run."""
        anchors = self.first + self.lead
        stops = anchors + choose_token_length(self.length)
        return (
            TokenBatch(self.data, anchors, stops, np.array([0, len(self)]))
            .hashes()
            .view(np.int64)
        )

    def first_suffixes(self) -> np.ndarray:
        """Return the first suffix of each run as a row of bytes."""
        return self._bytes_at(self.first, self.length)

    def contents(self) -> pa.Array:
        """Return, for each run, the excerpt that covers all its suffixes."""
        return _extract_excerpts(
            self.data, self.first, self.counts + self.length - 1
        ).to_arrow()

    def _bytes_at(self, starts: np.ndarray, width: int) -> np.ndarray:
        if not len(starts):
            return np.empty((0, width), np.uint8)
        return sliding_window_view(self.data, width)[starts]


def choose_token_length(length: int) -> int:
    """Return a token length that makes chance matches rare while keeping runs long."""
    return max(3 * length // 8, 1)


def unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `span` column into start and stop positions."""
    return spans >> 32, spans & 0xFFFFFFFF


def iter_suffix_runs(
    spans: SuffixSpans, data: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[SuffixRuns]:
    """Group the suffixes in `spans`, which begin at `data[starts]`, into batches of runs."""
    counts = spans.stop - spans.start
    n_chunks = -(-counts // _SUFFIX_BATCH_SIZE)
    rows = arrays.sizes_to_group_ids(n_chunks)
    offsets = _SUFFIX_BATCH_SIZE * arrays.concat_ranges(0, n_chunks)
    counts = np.minimum(counts[rows] - offsets, _SUFFIX_BATCH_SIZE)
    spans = spans[rows].part(offsets, counts)
    starts = starts[rows] + offsets
    sizes = counts + length - 1
    for batch_slice in arrays.iter_bounded_slices(sizes, _SUFFIX_BATCH_SIZE):
        yield _build_runs(
            _extract_excerpts(data, starts[batch_slice], sizes[batch_slice]),
            spans[batch_slice],
            length,
        )


def combine_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, SuffixSpans]]:
    """Map-side combine: yield one row per `key`, and the spans of all rows with a duplicate key.

    A task therefore shuffles a passage only once per 16 MB buffer, however often it repeats.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COMBINE_BUFFER_BYTES:
            yield _combine_batches(buffer, key)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _combine_batches(buffer, key)


def _combine_batches(
    batches: list[pa.RecordBatch], key: str
) -> tuple[pa.RecordBatch, SuffixSpans]:
    rows = pa.concat_batches(batches)
    codes = arrays.factorize(rows[key])
    is_duplicate = np.bincount(codes)[codes] > 1
    return (
        rows.filter(arrays.is_first_occurrence(codes)),
        SuffixSpans.of(rows)[is_duplicate].joined(),
    )


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> TextBatch:
    view = memoryview(data)
    concatenated = b"".join(
        [
            view[start:stop]
            for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    return TextBatch(
        np.frombuffer(concatenated, np.uint8), arrays.sizes_to_offsets(sizes)
    )


def _build_runs(excerpts: TextBatch, spans: SuffixSpans, length: int) -> SuffixRuns:
    anchors = _find_anchors(excerpts.data, length)
    starts = arrays.find_run_starts(anchors)
    stops = np.append(starts[1:], len(anchors))
    anchors = anchors[starts]
    # Anchors were computed over the concatenated excerpts, so drop suffixes that cross a boundary.
    excerpt_ids = excerpts.owner_at(anchors)
    excerpt_starts = excerpts.offsets[excerpt_ids]
    starts = np.maximum(starts, excerpt_starts)
    counts = np.minimum(stops, excerpts.offsets[excerpt_ids + 1] - length + 1) - starts
    run_spans = spans[excerpt_ids].part(starts - excerpt_starts, counts)
    return SuffixRuns(run_spans, excerpts.data, starts, anchors - starts, length)[
        counts > 0
    ]


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each suffix's leftmost minimum-hash position among those where a full token fits."""
    token_length = choose_token_length(length)
    unused_bits = np.uint64(8 * max(8 - token_length, 0))
    min_keys = arrays.mix64(
        sliding_uint64(data)[: len(data) - token_length + 1] << unused_bits
    )
    min_keys <<= np.uint64(32)
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    covered = 1
    window_size = length - token_length + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & np.uint64(0xFFFFFFFF)).view(np.int64)
