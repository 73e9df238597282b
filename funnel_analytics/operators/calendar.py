"""Date spine helpers for reports that must include days with no data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.sources.scratch import materialize


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, per: str | None = None
) -> DataFrame:
    """Add a row of nulls for each missing date between the global min and max of `date_col`.

    If `per` is set, each value of that column gets the full date range. Null dates are dropped.
    """
    # Materialize this small aggregate so that each use below does not rescan its large sources.
    daily_df = materialize(daily_df.filter(F.isnotnull(date_col)), "days")
    date_range = daily_df.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("days")
    )
    keys = [] if per is None else [per]
    if keys:
        date_range = (
            daily_df.select(keys).distinct().withColumn("days", date_range.scalar())
        )
    date_spine = date_range.select(*keys, F.explode("days").alias(date_col))
    return date_spine.join(daily_df, [*keys, date_col], "left")
