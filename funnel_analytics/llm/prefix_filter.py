"""Lossless prefix filter that prunes texts with no match in another cluster, without a pair join.

Under any fixed shingle order, all shingles two texts share lie at or after their first shared one.
The weight and number of shingles remaining at that position bound their similarity. Rare shingles
sort first, so a text that shares only boilerplate with others has no shared shingle in its prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.probminhash import (
    ROUNDING_TOLERANCE,
    ShingleBags,
    can_reach_threshold,
)
from funnel_analytics.llm.texts import TextBatch, map_texts, count_over_texts
from funnel_analytics.operators.joins import salted_lookup_join, salt_bitmask

# Shingle frequencies come from a fixed-size table. Errors reduce pruning but never drop a match.
_FREQUENCY_BITS = 20
_PREFIX_ENTRY_SCHEMA = (
    "shingle long, remaining double, n_remaining long, unit double, surplus double"
)


def contenders(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return the ids of `(doc_id, class_id, text)` rows that may match a text in another cluster.

    Pruning is most effective when similar texts are adjacent in the input.
    """
    entries = _build_prefix_entries(texts, shingle_words, threshold)
    shingle_stats = entries.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("contested"),
        *(
            F.max(name).alias(f"most_{name}")
            for name in ("remaining", "unit", "surplus")
        ),
        salt_bitmask("doc_id"),
    )
    joined = salted_lookup_join(
        entries, shingle_stats.filter("contested"), "shingle", "inner", "doc_id"
    )
    # Bound the other text's shared weight: one unit per shingle, plus all weight added by repeats.
    other_bound = F.expr(
        "least(n_remaining * most_unit + most_surplus, most_remaining)"
    )
    return (
        joined.filter(can_reach_threshold(F.col("remaining"), other_bound, threshold))
        .select("doc_id")
        .distinct()
    )


def _build_prefix_entries(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each text's shingles, rarest first, while the remaining weight meets the threshold."""

    def get_duplicate_shingle_buckets(batch: TextBatch) -> np.ndarray:
        shingles = np.sort(ShingleBags.of(batch, shingle_words).shingles)
        return _get_frequency_buckets(shingles[1:][shingles[1:] == shingles[:-1]])

    frequency = count_over_texts(
        texts, get_duplicate_shingle_buckets, 1 << _FREQUENCY_BITS
    ).astype(np.float32)

    def compute_prefixes(batch: TextBatch) -> pa.Array:
        bags = ShingleBags.of(batch, shingle_words)
        text_ids = arrays.sizes_to_group_ids(bags.sizes)
        order = np.lexsort(
            (bags.shingles, frequency[_get_frequency_buckets(bags.shingles)], text_ids)
        )
        weights = bags.weights[order]
        remaining = text_ids + 1 - (weights.cumsum() - weights) + ROUNDING_TOLERANCE
        in_prefix = remaining >= threshold - ROUNDING_TOLERANCE
        entries = arrays.struct_array(
            shingle=bags.shingles[order].view(np.int64),
            remaining=remaining,
            n_remaining=bags.sizes[text_ids] - arrays.concat_ranges(0, bags.sizes),
            unit=bags.unit[text_ids],
            surplus=(1 - bags.sizes * bags.unit)[text_ids],
        )
        return arrays.list_array(
            entries.filter(in_prefix), arrays.sum_by_group(in_prefix, bags.offsets)
        )

    prefix = map_texts(
        compute_prefixes, "text", f"array<struct<{_PREFIX_ENTRY_SCHEMA}>>"
    )
    return texts.withColumn("prefix", prefix).select(
        "doc_id", "class_id", F.inline("prefix")
    )


def _get_frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FREQUENCY_BITS)).view(np.int64)
