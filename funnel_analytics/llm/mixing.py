"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remaining
0.3 is a fixed-size sample, measured in words. Each document has an inclusion probability
proportional to its sampling weight and is ranked by the ratio of its random odds to its inclusion
odds. The lowest ranks are selected until the word quota is met.

Sources are never fully sorted or collected. Each source's cutoff rank is found by successively
refining histograms, so the plan has one row per source and can normally be applied without a
shuffle. Only target allocation runs in a single task, over that one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.llm.frames import unique_column_name, uniform
from funnel_analytics.sources.scratch import materialize

# Plans with more sources than this use a salted join instead of a broadcast join.
MAX_BROADCAST_SOURCES = 200_000
_NUM_SALTS = 256

# Histogram buckets per unit of log rank. A bucket at the finer level holds about 1/65,536 of a source.
_RESOLUTIONS = (16, 16 * 1024)
_ALWAYS_SAMPLED_LOG_RANK = -1000.0


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def weight_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up source weights by name. Unlisted and null sources get `default`."""
    cases = (
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def weight_round_robin(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.lit([float(weight) for weight in weights]), position % len(weights))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `budget` times the total word count is allocated to sources in proportion to `weight`. Targets
    are capped at `max_copies` times the source size, and the excess is redistributed by weight.
    A document's sampling weight is its size raised to `size_exponent`: 0 samples uniformly within a
    source, and 1 samples with probability proportional to size.
    """

    weight: Column
    budget: float = 1.0
    max_copies: int = 3
    size_exponent: float = 0.5
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(doc_id, source, size, source_size, target, copies)` for every row.

    Each source's word count is within half a document of its target. Null is treated as a regular
    source, and documents with no words get no copies. Random draws are derived from both id and
    text, so ids may be null or non-unique. Duplicate rows tie in rank; if the cutoff falls among
    them, only as many as fit are selected. Other columns are ignored. Results are deterministic
    regardless of partitioning.
    """
    keys_df = _materialize_sampling_keys(docs, config)
    key = F.col("ticket")
    with_plan = _SamplingPlan.fit(keys_df, config).apply(keys_df, key, "plan", config)
    copies = _compute_copies(F.col("plan"), key, config).alias("copies")
    return with_plan.select(
        "doc_id", "source", "ticket.size", "plan.source_size", "plan.target", copies
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, replicating each row as specified by `allocate_copies`.

    Copies are numbered from 1 in a `copy` column, prefixed with an underscore if that name is taken.
    """
    plan_col, key_col, copy_col = (
        unique_column_name(docs, name) for name in ("plan", "ticket", "copy")
    )
    plan = _SamplingPlan.fit(_materialize_sampling_keys(docs, config), config)
    with_plan = plan.apply(
        docs.withColumn(key_col, _build_sampling_key(config)),
        F.col(key_col),
        plan_col,
        config,
    )
    all_copy_numbers = F.lit(list(range(1, config.max_copies + 1)))
    copy_numbers = F.slice(
        all_copy_numbers, 1, _compute_copies(F.col(plan_col), F.col(key_col), config)
    )
    return with_plan.withColumn(copy_col, F.explode(copy_numbers)).drop(
        plan_col, key_col
    )


@dataclass(frozen=True)
class _SamplingPlan:
    """Sampling parameters with one row per source. `few` is true if they can be broadcast."""

    sources: DataFrame
    few: bool

    @staticmethod
    def fit(keys_df: DataFrame, config: MixConfig) -> _SamplingPlan:
        size = F.col("ticket.size")
        # Sum as decimal so the result does not depend on row order.
        mass = F.sum(
            (size * _compute_sampling_weight(size, config)).cast("decimal(28,6)")
        ).cast("double")
        totals = keys_df.groupBy("source").agg(
            F.sum(size).alias("source_size"), mass.alias("mass")
        )
        can_broadcast = totals.count() <= MAX_BROADCAST_SOURCES
        quotas = materialize(_compute_quotas(totals, config), "mix-quotas")

        rank = _compute_log_rank(F.col("plan"), F.col("ticket"), config)
        cutoffs = quotas.withColumn("missing", F.col("remainder"))
        in_bucket = F.lit(True)
        for bucket in (
            *(F.floor(rank * resolution) for resolution in _RESOLUTIONS),
            rank,
        ):
            rows = (
                _SamplingPlan(cutoffs, can_broadcast)
                .beside(keys_df.filter(size > 0), "plan")
                .filter(in_bucket)
            )
            cutoffs = _find_cutoff_bucket(rows, bucket, quotas.columns)
            in_bucket = bucket.eqNullSafe(F.col("plan.cell"))
        sources = cutoffs.unionByName(
            quotas.filter("source_size = 0"), allowMissingColumns=True
        )
        return _SamplingPlan(materialize(sources, "mix-plan"), can_broadcast)

    def apply(
        self, rows: DataFrame, key: Column, name: str, config: MixConfig
    ) -> DataFrame:
        """Join the plan like `beside`, with rows tied at the cutoff consuming the remaining quota in order."""
        with_plan = self.beside(rows, name)
        plan = F.col(name)
        if self.sources.filter("n_rows > 1 AND cell IS NOT NULL").isEmpty():
            return with_plan
        at_cutoff = _compute_log_rank(plan, key, config) == plan["cell"]
        is_tied = (at_cutoff & (plan["n_rows"] > 1)).eqNullSafe(True)
        return with_plan.filter(~is_tied).union(
            _subtract_preceding_sizes(with_plan.filter(is_tied), key["size"], name)
        )

    def beside(self, rows: DataFrame, name: str) -> DataFrame:
        """Join each row to its source's plan, added as the struct column `name`."""
        plan_df = self.sources.select(F.struct("*").alias(name))
        same_source = F.col("source").eqNullSafe(F.col(name)["source"])
        if self.few:
            return rows.join(F.broadcast(plan_df), same_source)
        salt_col = unique_column_name(rows, "salt")
        salted_plan = plan_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        same_salt = F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)) == F.col(salt_col)
        return rows.join(salted_plan, same_source & same_salt).drop(salt_col)


def _build_sampling_key(config: MixConfig) -> Column:
    """Build a struct of the per-row sampling inputs: word count and uniform random draw."""
    draw = uniform(F.lit(config.seed), "doc_id", "text")
    return F.struct(word_count().alias("size"), draw.alias("draw"))


def _materialize_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", _build_sampling_key(config).alias("ticket")),
        "mix-tickets",
    )


def _subtract_preceding_sizes(
    tied_df: DataFrame, size: Column, plan_col: str
) -> DataFrame:
    """Reduce each row's `missing` by the sizes of its source's preceding rows, using a sharded prefix sum."""
    shard_col = unique_column_name(tied_df, "shard")
    offset_col = unique_column_name(tied_df, "start")
    # Materialize the shard ids so that a task retry cannot assign rows to different shards.
    shard_id = F.struct("source", F.spark_partition_id().alias("number"))
    tied_df = materialize(tied_df.withColumn(shard_col, shard_id), "mix-ties")
    source_window = Window.partitionBy(F.col(shard_col)["source"]).orderBy(shard_col)
    shard_window = (
        Window.partitionBy(shard_col)
        .orderBy(size)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = tied_df.groupBy(shard_col).agg(F.sum(size).alias(offset_col))
    offsets = totals.withColumn(
        offset_col, F.sum(offset_col).over(source_window) - F.col(offset_col)
    )
    preceding_size = F.col(offset_col) + F.sum(size).over(shard_window) - size
    adjusted_plan = F.col(plan_col).withField(
        "missing", F.col(plan_col)["missing"] - preceding_size
    )
    return (
        tied_df.join(offsets, shard_col)
        .withColumn(plan_col, adjusted_plan)
        .drop(shard_col, offset_col)
    )


def _compute_quotas(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, split into whole copies and a remainder of words to sample.

    Uses water-filling: sources reach their caps in order of cap / weight. Each source yields a
    candidate level (words per unit of weight) by assuming that only the preceding sources are
    capped. The maximum candidate is the correct level.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * config.max_copies
    cap_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_window = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    remaining_words = F.sum(size).over(full_window) * config.budget - sum_preceding(cap)
    remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return (
        totals.withColumn(
            "weight", F.greatest(config.weight.cast("double"), F.lit(0.0))
        )
        .withColumn(
            "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn("target", F.least(cap.cast("double"), level * weight))
        .withColumn("whole", F.floor(F.col("target") / F.greatest(size, F.lit(1))))
        .withColumn("remainder", F.col("target") - F.col("whole") * size)
        .drop("weight", "level")
    )


def _find_cutoff_bucket(
    rows: DataFrame, bucket: Column, quota_cols: list[str]
) -> DataFrame:
    """Return each source's cutoff bucket, its size, and the number of words still needed from it."""
    source_cols = (F.col("plan")[name].alias(name) for name in [*quota_cols, "missing"])
    histogram = rows.groupBy(*source_cols, bucket.alias("cell")).agg(
        F.sum("ticket.size").alias("words"), F.count("*").alias("n_rows")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("cell")
    ) - F.col("words")
    with_remaining = histogram.withColumn(
        "missing", F.greatest("missing", F.lit(0.0)) - preceding_words
    )
    return with_remaining.filter("0 <= missing AND missing < words")


def _compute_sampling_weight(size: Column, config: MixConfig) -> Column:
    return F.pow(F.greatest(size, F.lit(1)), config.size_exponent)


def _compute_log_rank(plan: Column, key: Column, config: MixConfig) -> Column:
    """Return log(random odds / inclusion odds), or null if there is no remainder to sample."""
    inclusion_prob = F.try_divide(
        plan["remainder"] * _compute_sampling_weight(key["size"], config), plan["mass"]
    )
    draw = key["draw"]
    odds_ratio = F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)
    return F.when(inclusion_prob >= 1, _ALWAYS_SAMPLED_LOG_RANK).otherwise(
        F.log(odds_ratio)
    )


def _compute_copies(plan: Column, key: Column, config: MixConfig) -> Column:
    rank = _compute_log_rank(plan, key, config)
    cutoff = plan["cell"]
    size = key["size"]
    # Include the document at the cutoff if that brings the source closer to its target.
    is_sampled = F.when(2 * plan["missing"] >= size, rank <= cutoff).otherwise(
        rank < cutoff
    )
    copies = plan["whole"] + F.coalesce(is_sampled.cast("int"), F.lit(0))
    return F.when(size > 0, copies).otherwise(0).cast("int")
