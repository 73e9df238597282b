"""Behavioral segmentation of video visitors for retargeting."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.video.viewing import clicked, deduplicate_events

FEATURES = ["depth", "click_share", "activity"]

_CELLS_PER_FEATURE = 100
_SEEDS = (1, 2, 3)
_TRAINING_PARTITIONS = 4


def visitor_features(feed: DataFrame) -> DataFrame:
    """Compute each visitor's mean watch `depth`, `click_share` and `activity`, all in [0, 1]."""
    view_count = F.count("*")
    # Decimal sums are exact, so the features do not depend on summation order.
    total_viewed = F.sum(F.col("percent_viewed").cast("decimal(18,17)")).cast("double")
    return (
        deduplicate_events(feed, "visitor_key", "percent_viewed", clicked())
        .filter(F.isnotnull("visitor_key") & F.col("percent_viewed").between(0, 1))
        .groupBy("visitor_key")
        .agg(
            (total_viewed / view_count).alias("depth"),
            (F.count_if("clicked") / view_count).alias("click_share"),
            (view_count / (view_count + 5)).alias("activity"),
        )
    )


def segment_viewers(
    root: DataRoot, feed: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Assign each visitor a k-means `segment`, and write each segment's center and size.

    Visitors are first aggregated into the cells of a fine grid, and k-means is fitted to the
    weighted cell means. This makes the cost per iteration independent of the number of visitors.
    """
    visitors = materialize(visitor_features(feed), "visitor-features")
    centers = _fit_centers(
        visitors, _grid_cell_columns(visitors, num_segments), num_segments
    )
    assigned = visitors.withColumn("segment", _nearest_center(centers))
    root.snapshot("models/viewer_segments/centers").replace(
        assigned.groupBy("segment").agg(
            *(F.avg(name).alias(name) for name in FEATURES),
            F.count("*").alias("visitors"),
        )
    )
    return assigned


def _grid_cell_columns(visitors: DataFrame, num_segments: int) -> list[Column]:
    """Return the grouping columns that bin visitors into a grid over the observed feature ranges.

    Up to `num_segments` distinct points get a dedicated cell, so that no segment is left empty
    when the visitors are nearly identical.
    """
    point = F.array(*FEATURES)
    min_max_exprs = (agg_func(name) for name in FEATURES for agg_func in (F.min, F.max))
    bounds = visitors.agg(*min_max_exprs).fillna(0).first()
    bin_cols = [
        F.round((F.col(name) - low) / ((high - low) or 1) * _CELLS_PER_FEATURE)
        for name, low, high in zip(FEATURES, bounds[::2], bounds[1::2])
    ]
    samples = (
        visitors.select(FEATURES)
        .distinct()
        .orderBy(FEATURES)
        .limit(num_segments)
        .collect()
    )
    return [*bin_cols, *(point == F.lit(list(row)) for row in samples)]


def _fit_centers(
    visitors: DataFrame, cell_cols: list[Column], k: int
) -> list[list[float]]:
    """Fit k-means once per seed and return the best centers, sorted for stable segment IDs."""
    means = F.array(*(F.round(F.avg(name), 12) for name in FEATURES))
    # Initialization samples per partition, so reproducibility needs fixed partitioning and order.
    points = (
        visitors.groupBy(cell_cols)
        .agg(means.alias("mean"), F.count("*").alias("weight"))
        .repartition(_TRAINING_PARTITIONS, "mean")
        .sortWithinPartitions("mean")
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )

    def fit_model(seed: int) -> KMeansModel:
        # The block solver fails if initialization finds fewer than k centers.
        params = {"weightCol": "weight", "initSteps": 4, "maxIter": 40, "solver": "row"}
        return KMeans(k=k, seed=seed, **params).fit(points)

    with cached(points):
        if points.count() <= k:
            return sorted(
                point.features.toArray().tolist() for point in points.collect()
            )
        models = run_concurrently(
            points.sparkSession, *(partial(fit_model, seed) for seed in _SEEDS)
        )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return sorted(center.round(12).tolist() for center in best_model.clusterCenters())


def _nearest_center(centers: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(name) - value) ** 2 for name, value in zip(FEATURES, center))
            for center in centers
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
