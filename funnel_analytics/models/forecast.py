"""Forecast daily bookings per source and backtest the forecast on a holdout period.

    forecast = weekday factor * (base + slope * planned spend) * recent level

The regression is fitted with weights that decay exponentially over months. The level adjusts it
for the last few weeks' actuals, which captures a changed page mapping or a new campaign. Bookings
are aggregated per day first, so each window below spans only one source's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.marts.dashboards import source_calendar
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.spend.transform import SPEND_KEY

_TREND_HALF_LIFE_DAYS = 56
_LEVEL_HALF_LIFE_DAYS = 10
# Pseudo-counts that shrink a sparse source's weekday factors and level towards one.
_WEEKDAY_PRIOR = 10
_LEVEL_PRIOR = 20


def backtest_forecast(
    root: DataRoot, bookings: DataFrame, spend: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data and save the forecast and its errors.

    The report also includes the error of a naive baseline that predicts the preceding days' mean.
    """
    table = root.snapshot("models/bookings_forecast/days")
    table.replace(forecast_holdout_period(bookings, spend, horizon_days))
    errors = table.read().agg(
        F.sum("actual").alias("bookings"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    root.snapshot("models/bookings_forecast/report").replace(errors)
    return table.read().drop("baseline")


def forecast_holdout_period(
    bookings: DataFrame, spend: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Return `actual`, `forecast` and `baseline` per holdout day for each source with history."""
    source_window = Window.partitionBy("source")
    weekday_window = Window.partitionBy("source", F.weekday("booking_date"))
    train_end_date = F.date_sub(F.max("booking_date").over(source_window), horizon_days)
    # Holdout days have a negative `age` and a null `seen`, which excludes them from training.
    age = F.col("age")
    train_bookings = F.col("seen")
    planned_spend = F.col("planned")

    def decayed_sum(value: Column, half_life: int) -> Column:
        return F.sum(F.when(age >= 0, value * F.pow(0.5, age / half_life))).over(
            source_window
        )

    def weighted_mean(value: Column) -> Column:
        weight = F.col("season") ** 2
        total = decayed_sum(value * weight, _TREND_HALF_LIFE_DAYS)
        return F.try_divide(total, decayed_sum(weight, _TREND_HALF_LIFE_DAYS))

    expected = F.avg(train_bookings).over(source_window) * F.count(train_bookings).over(
        weekday_window
    )
    observed = F.coalesce(F.sum(train_bookings).over(weekday_window), F.lit(0))
    weekday_factor = (observed + _WEEKDAY_PRIOR) / (expected + _WEEKDAY_PRIOR)

    deseasonalized = train_bookings / F.col("season")
    moments = {
        "x": planned_spend,
        "y": deseasonalized,
        "xx": planned_spend * planned_spend,
        "xy": planned_spend * deseasonalized,
    }
    x, y, xx, xy = (F.col(name) for name in moments)
    # A small ridge penalty stabilizes the fit for flat spend; clipping keeps base and slope >= 0.
    slope = F.coalesce(F.try_divide(xy - x * y, xx - x * x * 0.995), F.lit(0.0))
    slope = F.greatest(F.lit(0.0), F.least(slope, F.try_divide(y, x)))
    fitted = F.greatest(F.lit(0.0), F.col("season") * (y + slope * (planned_spend - x)))

    level = (decayed_sum(train_bookings, _LEVEL_HALF_LIFE_DAYS) + _LEVEL_PRIOR) / (
        decayed_sum(F.col("fitted"), _LEVEL_HALF_LIFE_DAYS) + _LEVEL_PRIOR
    )
    return (
        _with_planned_spend(source_calendar(bookings), spend)
        .withColumn("age", F.datediff(train_end_date, "booking_date"))
        .withColumn("seen", F.when(age >= 0, F.col("bookings")))
        .withColumn("season", weekday_factor)
        .withColumns({name: weighted_mean(value) for name, value in moments.items()})
        .withColumn("fitted", fitted)
        .withColumns(
            {
                "forecast": F.round(F.col("fitted") * level, 6),
                "baseline": F.avg(F.when(age < horizon_days, train_bookings)).over(
                    source_window
                ),
                "has_history": F.max(F.col("observed") & (age >= 0)).over(
                    source_window
                ),
            }
        )
        .filter(F.col("has_history") & (age < 0))
        .select(
            "source",
            "booking_date",
            F.col("bookings").alias("actual"),
            "forecast",
            "baseline",
        )
    )


def _with_planned_spend(calendar: DataFrame, spend: DataFrame) -> DataFrame:
    """Add `planned`: the source's own spend if it is paid, otherwise the total across channels.

    Days without a spend record are treated as paused. Unparseable amounts are forward-filled.
    """
    channel_window = Window.partitionBy("channel").orderBy("date")
    filled_amount = F.greatest(
        F.last("spend", ignorenulls=True).over(channel_window), F.lit(0.0)
    )
    channel_spend = spend.dropna(subset=SPEND_KEY).select(
        "channel", "date", filled_amount
    )
    channel_spend = channel_spend.toDF("source", "booking_date", "own")
    daily_totals = channel_spend.groupBy("booking_date").agg(
        F.sum("own").alias("overall")
    )
    is_paid = F.max("own").over(Window.partitionBy("source")) > 0
    planned_spend = F.when(is_paid, F.col("own")).otherwise(F.col("overall"))
    return (
        calendar.join(daily_totals, "booking_date", "left")
        .join(channel_spend, ["source", "booking_date"], "left")
        .withColumn("planned", F.coalesce(planned_spend, F.lit(0.0)))
    )
