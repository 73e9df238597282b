"""Least-squares regression of daily bookings on spend, per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.marts.cost import channel_day_bookings
from funnel_analytics.spend.transform import SPEND_KEY


def fit_spend_response(
    bookings: DataFrame, spend: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit daily bookings = intercept + bookings_per_1000 * spend / 1000 + weekend_effect * weekend.

    The second regressor is binary, so the model is two parallel lines with a closed-form solution
    in the weekday and weekend moments. Channels with insufficient data for a fit are omitted.
    """
    x = F.col("spend") / 1000
    y = F.coalesce("bookings", F.lit(0))
    moments = (
        spend.dropna(subset=SPEND_KEY)
        .filter(F.col("spend") >= 0)
        .join(channel_day_bookings(bookings), SPEND_KEY, "left")
        .groupBy("channel", (F.weekday("date") >= 5).alias("weekend"))
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
            F.regr_syy(y, x).alias("syy"),
            (F.min(x) < F.max(x)).alias("spend_varies"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
        )
    )

    def get_stat(is_weekend: bool, stat_col: str) -> Column:
        return F.max(F.when(F.col("weekend") == is_weekend, F.col(stat_col)))

    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    weekday_intercept = get_stat(False, "mean_y") - slope * get_stat(False, "mean_x")
    weekend_intercept = get_stat(True, "mean_y") - slope * get_stat(True, "mean_x")
    scaled_ss_between = (
        (get_stat(True, "mean_y") - get_stat(False, "mean_y")) ** 2
        * get_stat(True, "n")
        * get_stat(False, "n")
    )
    ss_total = F.sum("syy") + scaled_ss_between / F.sum("n")
    ss_residual = F.sum("syy") - slope * F.sum("sxy")
    is_estimable = (
        (F.count("*") == 2) & F.max("spend_varies") & (F.min("min_y") < F.max("max_y"))
    )
    return (
        moments.groupBy("channel")
        .agg(
            F.sum("n").alias("days"),
            weekday_intercept.alias("intercept"),
            slope.alias("bookings_per_1000"),
            (weekend_intercept - weekday_intercept).alias("weekend_effect"),
            (1 - F.try_divide(ss_residual, ss_total)).alias("r_squared"),
            is_estimable.alias("determined"),
        )
        .filter(F.col("determined") & (F.col("days") >= min_days))
        .drop("determined")
    )
