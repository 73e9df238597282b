"""Text columns as flat byte arrays, for vectorized tokenization and hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays

# Intermediate arrays are several times larger than the text; small batches keep them in CPU cache.
MAX_BATCH_BYTES = 1 << 18
MAX_BATCH_ROWS = 1 << 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Masks of the bytes allowed in a token. All non-ASCII characters are treated as letters.
NON_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
NON_NEWLINE = _build_byte_mask(rb"[^\n]")


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | list) -> TextBatch:
        """Wrap a string or binary column, treating nulls as empty texts."""
        if not isinstance(column, pa.Array):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return TextBatch(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def slices(self, max_rows: int = MAX_BATCH_ROWS) -> Iterator[slice]:
        """Yield row slices bounded by `MAX_BATCH_BYTES` and `max_rows`, never splitting a text."""
        return arrays.iter_bounded_slices(self.sizes, MAX_BATCH_BYTES, max_rows)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def split(self, byte_mask: bytes) -> TokenBatch:
        """Tokenize each text into maximal runs of the bytes allowed by `byte_mask`."""
        in_token = np.frombuffer(self.data.tobytes().translate(byte_mask), bool)
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        stops = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        return TokenBatch(
            self.data, starts, stops, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> TokenBatch:
        """Tokenize into normalized words for matching: alphanumeric runs, ASCII-lowercased."""
        return self.lower().split(ALPHANUMERIC)


@dataclass(frozen=True)
class TokenBatch:
    """Tokenized texts: token `j` is `data[starts[j]:stops[j]]`; text `i` starts at token `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def owner_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the tokens at `indices`."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def take(self, indices: np.ndarray) -> TokenBatch:
        """Select the tokens at `indices`, which must be ascending, keeping them grouped by text."""
        offsets = np.searchsorted(indices, self.offsets)
        return TokenBatch(self.data, self.starts[indices], self.stops[indices], offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the tokens at `indices` (all by default) as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        indices = np.arange(len(self)) if indices is None else indices
        return TextBatch(self.data, boundaries).to_arrow().take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each token."""
        blocks = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        sums = arrays.mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_tokens = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, n_tail_blocks)
        byte_offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
        tail_blocks = blocks[self.starts[token_indices] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[token_indices] - byte_offsets, 8)
        ]
        tail_blocks = arrays.mix64(
            tail_blocks + byte_offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        sums[long_tokens] += arrays.sum_by_group(
            tail_blocks, arrays.sizes_to_offsets(n_tail_blocks)
        )
        return sums + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-token shingle that fits within one text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def shingle_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-token shingle, including those that cross a text boundary."""
    count = max(len(token_hashes) - width + 1, 0)
    hashes = token_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += token_hashes[offset : offset + count]
    return arrays.mix64(hashes)


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def map_texts(
    func: Callable[[TextBatch], pa.Array],
    text: Column | str,
    return_type: str,
    max_rows: int = MAX_BATCH_ROWS,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in small batches of whole texts."""

    def apply_in_batches(column: pa.Array) -> pa.Array:
        texts = TextBatch.of(column)
        return pa.concat_arrays([func(texts[rows]) for rows in texts.slices(max_rows)])

    # Marked nondeterministic so the optimizer does not re-evaluate it in each filter on its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        utf8_bytes(text)
    )


def count_over_texts(
    docs: DataFrame, find_ids: Callable[[TextBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `find_ids` returns each id in `range(size)` across the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            texts = TextBatch.of(batch.column(0))
            for rows in texts.slices():
                np.add.at(counts, find_ids(texts[rows]), 1)
        yield to_partial_counts(counts)

    return sum_partial_counts(
        docs.select(utf8_bytes("text")).mapInArrow(
            count_partition, PARTIAL_COUNTS_SCHEMA
        ),
        size,
    )


PARTIAL_COUNTS_SCHEMA = "number long, n long"


def to_partial_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Convert one task's nonzero counts to `PARTIAL_COUNTS_SCHEMA` rows."""
    nonzero_ids = np.flatnonzero(counts)
    return pa.record_batch({"number": nonzero_ids, "n": counts[nonzero_ids]})


def sum_partial_counts(partial_counts: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task counts in Spark and collect the totals into an array of length `size`."""
    totals = partial_counts.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["number"].to_numpy()] = totals["n"].to_numpy()
    return counts
