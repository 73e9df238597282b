"""Exact substring deduplication using a distributed suffix array.

1. Suffixes are grouped into runs (see `suffix_runs`). A suffix with a unique leading token cannot
   have a duplicate, so a shuffle of token hashes prunes those before any text is shuffled.
2. Splitters sampled from all suffixes partition the remaining runs into ranges of similar size.
3. Each range is sorted with multikey quicksort, together with its boundary splitters. Suffixes
   that compare equal byte for byte are the duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.frames import row_key
from funnel_analytics.llm.suffix_buckets import (
    RUNS_SCHEMA,
    Splitters,
    read_runs,
    find_duplicate_suffixes,
    run_rows,
)
from funnel_analytics.llm.suffix_runs import (
    SUFFIX_SPANS_SCHEMA,
    SuffixSpans,
    combine_by_key,
    iter_suffix_runs,
    unpack_spans,
)
from funnel_analytics.llm.texts import TextBatch

SUFFIXES_PER_BUCKET = 8 << 20
# Limits the data collected and broadcast. Larger ranges are subpartitioned by token hash.
MAX_SPLITTERS = 50_000
_SAMPLES_PER_SPLITTER = 16

_KEY_COLUMNS = ["doc", "variant"]
_SPANS_SCHEMA = "array<struct<start long, stop long>>"


def find_duplicate_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return `(doc_id, n_bytes, spans, kept)` per row: the duplicate spans and the remaining bytes.

    A byte is a duplicate if it lies in a substring of `min_length` bytes that also occurs at another
    position, in the same text or a different one. All occurrences are marked, and matches never
    cross document boundaries. `spans` are the maximal runs of such bytes, zero-based and half-open.

    Null text is treated as empty, identical rows count as duplicates of each other, and other
    columns are ignored. `docs` is scanned four times, so pass a materialized table.
    """
    spans_df = _with_duplicate_spans(docs.select("doc_id", "text"), min_length)
    n_bytes = F.coalesce(F.length("bytes"), F.lit(0)).cast("long").alias("n_bytes")
    remaining_bytes = _text_outside_spans(F.col("spans")).cast("binary").alias("kept")
    return spans_df.select("rest.doc_id", n_bytes, "spans", remaining_bytes)


def remove_duplicate_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, preserving all other columns.

    A multibyte character that is only partly duplicated is kept whole. Rows left with only
    whitespace are dropped. Rows without duplicates, including null and empty texts, are unchanged.
    """

    def align_to_char_boundaries(span: Column) -> Column:
        start = _nearest_char_boundary(span["start"], 1)
        stop = _nearest_char_boundary(span["stop"], -1)
        return F.struct(start.alias("start"), F.greatest(start, stop).alias("stop"))

    has_no_spans = F.size("spans") == 0
    spans_df = _with_duplicate_spans(docs, min_length).withColumn(
        "spans", F.transform("spans", align_to_char_boundaries)
    )
    text = F.when(has_no_spans, F.col("bytes").cast("string")).otherwise(
        _text_outside_spans(F.col("spans"))
    )
    # The explode stops the optimizer from evaluating the text expression again in the filter.
    deduped_df = spans_df.withColumn("text", F.explode(F.array(text)))
    columns = (
        name if name == "text" else F.col("rest")[name].alias(name)
        for name in docs.columns
    )
    return deduped_df.filter(has_no_spans | F.col("text").rlike(r"\S")).select(*columns)


def _with_duplicate_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return each row's text as `bytes`, its other columns as `rest`, and its duplicate `spans`."""
    if length < 1:
        raise ValueError("min_length must be at least 1")
    other_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    passthrough = F.struct(*other_cols).alias("rest")
    texts = docs.select(
        *row_key(), F.col("text").cast("binary").alias("bytes"), passthrough
    )

    # Both joins use the same columns of `texts`, so Spark can reuse a single shuffle.
    candidates = texts.join(
        _collect_spans_per_document(_find_recurring_token_spans(texts, length)),
        _KEY_COLUMNS,
    )
    duplicates = _find_duplicate_suffix_spans(
        candidates, *_sample_splitters(texts, length)
    )
    spans = _collect_spans_per_document(duplicates).select(
        *_KEY_COLUMNS, _covered_byte_spans(length).alias("spans")
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return texts.join(spans, _KEY_COLUMNS, "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def _collect_spans_per_document(spans_df: DataFrame) -> DataFrame:
    return spans_df.groupBy(*_KEY_COLUMNS).agg(F.collect_set("span").alias("places"))


def _find_recurring_token_spans(texts: DataFrame, length: int) -> DataFrame:
    def hash_run_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = TextBatch.of(batch["bytes"])
            stop = np.maximum(contents.sizes - length + 1, 0)
            full_spans = SuffixSpans(
                batch["doc"].to_numpy(), batch["variant"].to_numpy(), 0 * stop, stop
            )
            for runs in iter_suffix_runs(
                full_spans, contents.data, contents.offsets[:-1], length
            ):
                yield pa.record_batch(
                    runs.places.columns() | {"token": runs.token_hashes()}
                )

    def combine_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, recurring in combine_by_key(hash_run_tokens(batches), "token"):
            yield rows.append_column("recurs", np.zeros(len(rows), bool))
            recurring_cols = {
                "token": _round_robin_shuffle_keys(recurring),
                "recurs": np.ones(len(recurring), bool),
            }
            yield pa.record_batch(recurring.columns() | recurring_cols)

    schema = f"{SUFFIX_SPANS_SCHEMA}, token long, recurs boolean"
    tokens = texts.select(*_KEY_COLUMNS, "bytes").mapInArrow(combine_by_token, schema)
    occurrences = F.count("*").over(Window.partitionBy("token"))
    return tokens.withColumn("occurrences", occurrences).filter(
        "recurs OR occurrences > 1"
    )


def _sample_splitters(texts: DataFrame, length: int) -> tuple[Splitters, int]:
    """Return splitters sampled from evenly spaced suffixes, and the number of buckets per range."""
    n_suffixes = F.greatest(F.length("bytes") - length + 1, F.lit(0)).cast("long")
    total_suffixes = texts.agg(F.sum(n_suffixes)).first()[0] or 0
    n_buckets = (
        total_suffixes // SUFFIXES_PER_BUCKET
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    n_ranges = min(n_buckets, MAX_SPLITTERS)
    step = F.lit(total_suffixes // (n_ranges * _SAMPLES_PER_SPLITTER) + 1).cast("long")

    offset = F.pmod(F.xxhash64(*_KEY_COLUMNS), step)
    start = F.col("start")
    sample = (
        texts.filter(offset < n_suffixes)
        .withColumn("start", F.explode(F.sequence(offset, n_suffixes - 1, step)))
        .select(
            *_KEY_COLUMNS,
            start,
            F.substring("bytes", start + 1, length).alias("suffix"),
        )
        .distinct()
        .toArrow()
    )
    doc, variant, starts = (
        sample[name].to_numpy() for name in [*_KEY_COLUMNS, "start"]
    )
    suffixes = TextBatch.of(sample["suffix"].combine_chunks())
    spans = SuffixSpans(doc, variant, starts, starts + 1)
    runs = iter_suffix_runs(spans, suffixes.data, suffixes.offsets[:-1], length)
    return Splitters.of(runs, _SAMPLES_PER_SPLITTER, length), math.ceil(
        n_buckets / n_ranges
    )


def _find_duplicate_suffix_spans(
    candidates: DataFrame, splitters: Splitters, buckets_per_range: int
) -> DataFrame:
    """Return the spans of duplicate suffixes within the candidate spans in the `places` column."""
    length = splitters.length
    n_buckets = (len(splitters.keys) + 1) * buckets_per_range

    def iter_candidate_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = TextBatch.of(batch["bytes"])
            row_ids, start, stop = _merge_spans(batch["places"], 0)
            doc, variant = (batch[name].to_numpy()[row_ids] for name in _KEY_COLUMNS)
            spans = SuffixSpans(doc, variant, start, stop)
            byte_offsets = contents.offsets[row_ids] + start
            yield from map(
                run_rows, iter_suffix_runs(spans, contents.data, byte_offsets, length)
            )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct, duplicates in combine_by_key(
            iter_candidate_runs(batches), "content"
        ):
            rows, range_ids = splitters.deal(distinct)
            sub_buckets = read_runs(rows, length).token_hashes() % buckets_per_range
            yield rows.append_column(
                "bucket", range_ids * buckets_per_range + sub_buckets
            )
            # Runs already known to be exact duplicates pass through a bucket with null content.
            duplicate_cols = {
                "lead": np.zeros(len(duplicates), np.int64),
                "content": pa.nulls(len(duplicates), pa.binary()),
                "bucket": _round_robin_shuffle_keys(duplicates) % n_buckets,
            }
            yield pa.record_batch(duplicates.columns() | duplicate_cols)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        (rows,) = bucket.drop_columns("bucket").combine_chunks().to_batches()
        duplicate_spans = [SuffixSpans.of(rows.filter(rows["content"].is_null()))]
        unresolved = rows.drop_null()
        if len(unresolved):
            with_splitters = splitters.with_boundaries(
                unresolved, bucket["bucket"][0].as_py() // buckets_per_range
            )
            duplicate_spans.append(
                find_duplicate_suffixes(read_runs(with_splitters, length))
            )
        return pa.concat_tables(pa.table(spans.columns()) for spans in duplicate_spans)

    bucketed_df = candidates.mapInArrow(assign_buckets, f"{RUNS_SCHEMA}, bucket long")
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, SUFFIX_SPANS_SCHEMA
    )


def _round_robin_shuffle_keys(spans: SuffixSpans) -> np.ndarray:
    """Return hash keys that spread rows evenly across partitions when no co-location is needed."""
    combined = spans.doc.view(np.uint64) * arrays.GOLDEN_GAMMA + spans.start.view(
        np.uint64
    )
    return arrays.mix64(combined).view(np.int64)


def _covered_byte_spans(length: int) -> Column:
    """Return the maximal byte spans covered by the suffixes in each document's `places` column."""

    def merge(span_lists: pa.Array) -> pa.Array:
        row_ids, start, stop = _merge_spans(span_lists, length - 1)
        spans = arrays.struct_array(start=start, stop=stop)
        return arrays.list_array(spans, np.bincount(row_ids, minlength=len(span_lists)))

    return F.arrow_udf(merge, _SPANS_SCHEMA)("places")


def _merge_spans(
    span_lists: pa.Array, extra: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each span by `extra`, merge spans per row, and return row indices, starts and stops."""
    row = arrays.sizes_to_group_ids(span_lists.value_lengths().to_numpy()) << 32
    start, stop = unpack_spans(span_lists.flatten().to_numpy())
    (row, start), (_, stop) = map(
        unpack_spans, arrays.merge_spans(row + start, row + stop + extra)
    )
    return row, start, stop


def _text_outside_spans(spans: Column) -> Column:
    """Return `bytes` with the spans removed, as a string that is not validated as UTF-8."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.length("bytes").cast("long"))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring("bytes", start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(gaps, "")


def _nearest_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""

    def is_continuation(steps: int) -> Column:
        byte = F.substring("bytes", position + direction * steps + 1, 1)
        return byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

    steps = (
        F.when(~is_continuation(0), 0)
        .when(~is_continuation(1), 1)
        .when(~is_continuation(2), 2)
        .otherwise(3)
    )
    return position + direction * steps
