"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Texts with identical shingles are deduplicated first. The minimum id in each LSH bucket is its
leader, and buckets with the same leader are merged into a cell, so a text is shuffled once per cell
rather than once per band or pair. Cells are verified in blocks of bounded size, with the leader
replicated to every block. This fully resolves small cells and handles large groups of near-identical
texts in linear time.

In a multi-block cell, similar members may land in different blocks. An exact prefix filter keeps
only the texts that could still match. Each of their blocks is then compared with a few others, which
is enough for members with many matches. Only unresolved members are compared with more blocks, and
eventually with all of them. Tasks return a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.frames import unique_column_name
from funnel_analytics.llm.prefix_filter import contenders
from funnel_analytics.llm.probminhash import (
    ShingleBags,
    compute_band_keys,
    sketch,
    find_spanning_edges,
)
from funnel_analytics.llm.texts import TextBatch, map_texts, utf8_bytes
from funnel_analytics.operators.graph import connected_components
from funnel_analytics.operators.joins import salted_lookup_join, salt_bitmask
from funnel_analytics.sources.scratch import materialize

# Approximate block size limits, in bytes of text and number of texts; whichever is reached first applies.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 400

# Number of blocks each block is compared with in the first cross-block pass, and the growth factor per pass.
REACH = 16

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The default banding misses 6 in 100,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    registers_per_band: int = 6


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, class_id)` for every id, where `class_id` is the cluster's minimum `doc_id`.

    A cluster is a connected component of the pairs that meet the similarity threshold. Null, empty
    and blank texts form a single cluster. Rows with a null id are dropped. Rows that share an id are
    treated as one document and get the minimum `class_id` of their texts. Other columns are ignored.
    """
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    min_doc_id = F.min("doc_id").alias("doc_id")
    distinct_sketches = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        min_doc_id, F.first("bands").alias("bands")
    )
    components = _find_components(_cells(distinct_sketches), texts, config)

    representatives = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        min_doc_id, salt_bitmask("doc_id")
    )
    clusters = _with_cluster_id(representatives, components).drop("doc_id")
    members = salted_lookup_join(
        sketches.drop("bands"), clusters, _DIGEST_COLUMNS, "inner", "doc_id"
    )
    return members.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each cluster from `find_duplicate_clusters`.

    Ties on `doc_id` go to the text that sorts first. All columns are preserved, and rows with a null
    id are dropped.
    """
    leaders = (
        find_duplicate_clusters(docs, config)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "turn")
    window = Window.partitionBy("doc_id").orderBy("text")
    leader_docs = docs.alias("docs").join(
        leaders.alias("leaders"),
        F.col("docs.doc_id") == F.col("leaders.doc_id"),
        "left_semi",
    )
    return (
        leader_docs.withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: TextBatch) -> pa.Array:
        bags = ShingleBags.of(batch, config.shingle_words)
        n_bands = config.bands
        band_keys = compute_band_keys(
            sketch(bags, n_bands * config.registers_per_band), n_bands
        )
        band_lists = arrays.list_array(band_keys.ravel(), np.full(len(batch), n_bands))
        return arrays.struct_array(
            **dict(zip(_DIGEST_COLUMNS, bags.digests())), bands=band_lists
        )

    sketch_struct = map_texts(
        sketch_batch, "text", "digest_high long, digest_low long, bands array<long>"
    )
    return texts.select("doc_id", sketch_struct.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _cells(sketches: DataFrame) -> DataFrame:
    """Return `(leader, doc_id)` for all members, including leaders, of buckets with multiple texts."""
    entries = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.count("*").alias("size"),
        salt_bitmask("doc_id"),
    )
    members = salted_lookup_join(
        entries, buckets.filter("size > 1"), "bucket", "inner", "doc_id"
    )
    return members.select("leader", "doc_id")


def _find_components(
    cells: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for each text that is connected to one with a smaller id."""
    # The collected set is bounded because a text is in at most one cell per band.
    leaders = cells.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    load = F.greatest(F.length("text"), F.lit(BLOCK_BYTES // BLOCK_TEXTS))
    candidates = texts.join(leaders, "doc_id").distinct().withColumn("load", load)
    candidates = materialize(candidates, "duplicate-candidates")

    members = _members(candidates).withColumn("class_id", F.col("doc_id"))
    n_blocks = F.least(
        _compute_num_blocks(F.sum("load")), F.count("*").cast("int") - 1
    ).alias("n_blocks")
    block_counts = (
        members.groupBy("leader")
        .agg(n_blocks, salt_bitmask("doc_id"))
        .filter("n_blocks > 0")
    )
    members = salted_lookup_join(members, block_counts, "leader", "inner", "doc_id")
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("n_blocks")))
    blocks = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        assigned_block
    )
    components = connected_components(
        _verify_candidates(members, blocks, candidates, config)
    )
    if block_counts.filter("n_blocks > 1").isEmpty():
        return components
    return _merge_components_across_blocks(
        _get_oversized_bucket_texts(members, candidates), components, config
    )


def _get_oversized_bucket_texts(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Materialize the texts in multi-block cells, partitioned by their block in their largest cell."""
    partition_key = F.struct("n_blocks", "leader", _assign_block(F.col("n_blocks")))
    oversized = members.filter("n_blocks > 1").groupBy("doc_id")
    oversized = oversized.agg(
        F.collect_set("leader").alias("leaders"), F.max(partition_key).alias("home")
    )
    texts = candidates.drop("leaders").join(oversized, "doc_id")
    return materialize(
        texts.repartition("home").sortWithinPartitions("home"), "crowded-cells"
    )


def _merge_components_across_blocks(
    texts: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge components by comparing texts that share a cell and pass the prefix filter."""
    candidate_ids = contenders(
        _with_cluster_id(texts, components), config.shingle_words, config.threshold
    )
    candidates = materialize(
        texts.drop("text", "home").join(candidate_ids, "doc_id"), "contenders"
    )
    for pass_number in count(1):
        members = _members(_with_cluster_id(candidates, components))
        layout = materialize(
            _plan_block_layout(members, REACH**pass_number), "cell-layout"
        )
        (max_stride,) = layout.agg(F.max("stride")).first()
        if max_stride:
            with_layout = salted_lookup_join(
                members, layout, "leader", "inner", "doc_id"
            )
            new_edges = _verify_candidates(
                with_layout, _assign_block_pairs(), texts, config
            )
            components = connected_components(
                components.toDF("a", "b").union(new_edges)
            )
        if max_stride in (None, 1):
            return components


def _plan_block_layout(members: DataFrame, fanout: int) -> DataFrame:
    """Compute the block layout for each cell that has members outside its main (largest) cluster.

    `n_main` and `n_stray` count the blocks for members inside and outside the main cluster. Blocks
    are compared if their indices differ by a multiple of `stride`, so a stride of 1 skips none.
    """
    cluster_loads = members.groupBy("leader", "class_id").agg(
        F.sum("load").alias("load"), salt_bitmask("doc_id")
    )
    layout = cluster_loads.groupBy("leader").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("main_class"),
        _compute_num_blocks(F.max("load")).alias("n_main"),
        _compute_num_blocks(F.sum("load") - F.max("load")).alias("n_stray"),
        F.bit_or("_salts").alias("_salts"),
    )
    stride = F.ceil((F.col("n_main") + F.col("n_stray")) / fanout).cast("int")
    return layout.filter("n_stray > 0").withColumn("stride", stride)


def _assign_block_pairs() -> Column:
    """Return the block pairs a member is replicated to. Main cluster blocks are numbered last."""
    n_main = F.col("n_main")
    n_other = F.col("n_stray")
    stride = F.col("stride")
    outside_main = F.col("class_id") != F.col("main_class")
    block = F.when(outside_main, _assign_block(n_other)).otherwise(
        n_other + _assign_block(n_main)
    )
    last_block = F.when(outside_main, n_other + n_main).otherwise(n_other) - 1
    paired_blocks = F.when(
        block % stride <= last_block, F.sequence(block % stride, last_block, stride)
    )
    return F.transform(paired_blocks, lambda other: F.sort_array(F.array(block, other)))


def _verify_candidates(
    members: DataFrame, blocks: Column, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges `(a, b)` between the clusters of similar texts that share one of `blocks`."""

    def find_edges(block: pa.Table) -> pa.Table:
        bags = ShingleBags.of(
            TextBatch.of(block["text"].combine_chunks()), config.shingle_words
        )
        cluster_ids = block["class_id"].combine_chunks()
        edges = find_spanning_edges(
            bags, arrays.factorize(cluster_ids), config.threshold
        )
        a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"a": cluster_ids.take(a), "b": cluster_ids.take(b)})

    id_type = members.schema["doc_id"].dataType.simpleString()
    return (
        members.select("doc_id", "class_id", "leader", blocks.alias("blocks"))
        .join(texts.select("doc_id", "text"), "doc_id")
        .select("leader", F.explode("blocks").alias("block"), "class_id", "text")
        .groupBy("leader", "block")
        .applyInArrow(find_edges, f"a {id_type}, b {id_type}")
    )


def _members(texts: DataFrame) -> DataFrame:
    return texts.withColumn("leader", F.explode("leaders")).drop("leaders")


def _with_cluster_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _compute_num_blocks(load: Column) -> Column:
    return F.ceil(load / BLOCK_BYTES).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.hash("doc_id", "leader"), n_blocks)
