"""Detect benchmark passages in a corpus to keep evaluation data out of the training set."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.frames import row_key, unique_column_name
from funnel_analytics.llm.texts import (
    TextBatch,
    map_texts,
    count_over_texts,
    utf8_bytes,
)
from funnel_analytics.llm.window_index import ShingledWindows, WindowIndex
from funnel_analytics.sources.scratch import materialize

_OVERLAP_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


@dataclass(frozen=True)
class MatchConfig:
    """Matching rules and contamination threshold.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if shorter.
    It matches if at most `mismatches` words differ; very short windows allow fewer. A document is
    contaminated if at least one in `words_per_hit` of its words is covered by a match.

    Each task holds an index of about `index_bytes` of benchmark text. A benchmark within that size
    needs two corpus scans and no shuffle; a larger one is split into multiple shards.
    """

    window_words: int = 13
    mismatches: int = 0
    words_per_hit: int = 20
    index_bytes: int = 16 << 20


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, n_words, hit_words, item_ids, contaminated)` for every input row.

    `hit_words` holds zero-based word positions, and `item_ids` the distinct ids of matching items
    as sorted strings. Null and empty texts have zero words in both inputs. An item with a null id
    still matches but is not listed. Duplicate rows are preserved, and other columns are ignored.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, matching, "overlap"
    )
    contaminated = _is_contaminated(F.col("overlap"), matching).alias("contaminated")
    return overlap_df.select("doc_id", "overlap.*", contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, keeping all columns."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(docs, benchmark, matching, overlap_col)
    return overlap_df.filter(~_is_contaminated(F.col(overlap_col), matching)).drop(
        overlap_col
    )


def _is_contaminated(overlap: Column, matching: MatchConfig) -> Column:
    n_hits = F.size(overlap["hit_words"]).cast("long")
    return (n_hits > 0) & (matching.words_per_hit * n_hits >= overlap["n_words"])


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, name: str
) -> DataFrame:
    """Add the overlap struct as column `name`.

    The first index shard is probed inline; the few matches from other shards are left-joined in.
    """
    indexes = _build_indexes(docs, benchmark, matching)
    overlap_df = docs.withColumn(name, _probe_index(next(indexes)))
    join_key = F.struct(*row_key())
    extra_col = unique_column_name(overlap_df, "more")
    hit_dfs = [
        materialize(
            docs.select(join_key.alias("key"), _probe_index(index).alias("overlap"))
            .select("key", "overlap.*")
            .filter(F.size("hit_words") > 0),
            "benchmark-hits",
        )
        for index in indexes
    ]
    if not hit_dfs:
        return overlap_df

    array_fields = ("hit_words", "item_ids")
    agg_exprs = (F.flatten(F.collect_set(field)).alias(field) for field in array_fields)
    extra_hits_df = reduce(DataFrame.union, hit_dfs).groupBy("key").agg(*agg_exprs)
    merged_overlap = F.col(name)
    for field in array_fields:
        combined = F.array_union(
            F.col(name)[field], F.coalesce(F.col(extra_col)[field], F.array())
        )
        merged_overlap = merged_overlap.withField(field, F.sort_array(combined))
    nested_hits_df = extra_hits_df.select(F.struct("*").alias(extra_col))
    joined_df = overlap_df.join(
        nested_hits_df, join_key == F.col(extra_col)["key"], "left"
    )
    return joined_df.withColumn(name, merged_overlap).drop(extra_col)


def _build_indexes(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> Iterator[WindowIndex]:
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    # Deduplicate to avoid skew: identical rows hash to one shard regardless of the shard count.
    items = items.distinct()
    n_shards = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // matching.index_bytes + 1
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        yield _index(
            docs, items.filter(in_shard & (F.length("text") > 0)).toArrow(), matching
        )


def _index(docs: DataFrame, items: pa.Table, matching: MatchConfig) -> WindowIndex:
    item_ids, texts = (column.combine_chunks() for column in items.columns)
    windows = ShingledWindows(item_ids, TextBatch.of(texts), matching.window_words)
    shingles = windows.vocabulary
    shingle_counts = count_over_texts(
        docs, lambda batch: shingles.occurrences(batch.words())[1], len(shingles)
    )
    return WindowIndex(windows, shingle_counts, matching.mismatches)


def _probe_index(index: WindowIndex) -> Column:
    def compute_overlap(texts: TextBatch) -> pa.Array:
        words = texts.words()
        hit_mask = np.zeros(len(words), bool)
        item_ids: list[set[str]] = [set() for _ in range(len(texts))]
        for starts, window_ids in index.matches(words):
            hit_mask[
                arrays.concat_ranges(starts, index.windows.lengths[window_ids])
            ] = True
            text_ids = words.owner_at(starts)
            for text_id in np.unique(text_ids):
                matched_items = index.windows.item_ids.take(
                    np.unique(window_ids[text_ids == text_id])
                )
                item_ids[text_id].update(
                    matched_items.flatten().drop_null().unique().to_pylist()
                )
        positions = np.flatnonzero(hit_mask)
        positions -= words.offsets[words.owner_at(positions)]
        return arrays.struct_array(
            n_words=words.counts,
            hit_words=arrays.list_array(
                positions, arrays.sum_by_group(hit_mask, words.offsets)
            ),
            item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        )

    return map_texts(compute_overlap, "text", _OVERLAP_SCHEMA)
