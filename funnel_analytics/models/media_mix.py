"""Allocate the advertising budget using a media mix model with adstock and saturation.

    bookings = demand * (base + ceiling * stock / (stock + half_saturation_spend))

`stock` is the adstock: a weighted average of spend to date, with weights that decay by a factor of
`carry_over` per day. `demand` is the day-of-week seasonality, estimated from lead volume. The two
curve parameters are chosen by grid search, and all channels and grid points are fitted by least
squares in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import infer_channel_from_name
from funnel_analytics.functions.times import utc_date
from funnel_analytics.leads.events import lead_day
from funnel_analytics.marts.cost import channel_calendar
from funnel_analytics.operators.ranking import earliest_per_key
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize

_CARRYOVER_GRID = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
# Spend at which a channel reaches half its maximum response, as multiples of its mean daily spend.
_HALF_SATURATION_GRID = [0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0]
_RECENT_DAYS = 28
_MIN_SPEND_DAYS = 30
_BUDGET_STEPS = 200


def plan_media_mix(
    root: DataRoot,
    bookings: DataFrame,
    spend: DataFrame,
    leads: DataFrame,
    daily_budget: float | None = None,
) -> DataFrame:
    """Fit and save each channel's response curve, then allocate the budget across channels.

    A channel with too few spend days to fit a curve gets the `status` 'too_little_history'. It
    keeps its mean daily spend from the last four weeks, which counts against the budget.
    """
    curves_table = root.snapshot("models/media_mix/curves")
    curves_table.replace(fit_response_curves(bookings, spend, leads))
    unfitted_channels = _recent_mean_spend(spend).join(
        curves_table.read(), "channel", "left_anti"
    )
    channels = curves_table.read().unionByName(
        unfitted_channels, allowMissingColumns=True
    )
    return allocate_budget(materialize(channels, "channels"), daily_budget)


def fit_response_curves(
    bookings: DataFrame, spend: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return the best-fitting response curve for each channel with enough spend days.

    The last four weeks are held out from the fit. `held_out_error` is the RMSE on those weeks,
    and `baseline_error` is the RMSE of a baseline that ignores spend.
    """
    param_grid = (
        _with_adstock(_build_daily_channel_features(bookings, spend, leads))
        .withColumn("multiple", F.explode(F.lit(_HALF_SATURATION_GRID)))
        .withColumn("half_saturation_spend", F.col("multiple") * F.col("mean_spend"))
    )
    x = _saturation(F.col("stock"))
    y = F.col("bookings") / F.col("demand")
    is_recent = F.col("recent")

    def mean(value: Column, held_out: bool = False) -> Column:
        return F.avg(F.when(is_recent == held_out, value))

    # Non-negative least squares.
    ols_slope = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) ** 2
    )
    ceiling = F.greatest(
        F.lit(0.0), F.least(ols_slope, F.try_divide(mean(x * y), mean(x * x)))
    )
    base = F.greatest(F.lit(0.0), mean(y) - ceiling * mean(x))

    def rmse(intercept: Column, slope: Column, held_out: bool) -> Column:
        """Compute the root mean square of y - intercept - slope * x from the moments."""
        mx, my, mxx, mxy, myy = (
            mean(value, held_out) for value in (x, y, x * x, x * y, y * y)
        )
        mse = (
            myy
            - 2 * slope * mxy
            + slope**2 * mxx
            + intercept**2
            - 2 * intercept * (my - slope * mx)
        )
        return F.sqrt(F.greatest(mse, F.lit(0.0)))

    fits = param_grid.groupBy("channel", "carry_over", "half_saturation_spend").agg(
        base.alias("base"),
        ceiling.alias("ceiling"),
        rmse(base, ceiling, held_out=False).alias("training_error"),
        rmse(base, ceiling, held_out=True).alias("held_out_error"),
        rmse(mean(y), F.lit(0.0), held_out=True).alias("baseline_error"),
        mean(F.col("spend"), held_out=True).alias("current_daily_spend"),
        F.max("spend").alias("max_daily_spend"),
    )
    order_by = [F.round("training_error", 9), "carry_over", "half_saturation_spend"]
    return earliest_per_key(fits, ["channel"], order_by)


def allocate_budget(curves: DataFrame, daily_budget: float | None = None) -> DataFrame:
    """Allocate `daily_budget` (default: current total spend) across channels to maximize bookings.

    The curves are concave, so greedily assigning each budget increment to the channel with the
    highest marginal gain is optimal. Each channel is capped at its historical maximum daily spend
    to avoid extrapolating its curve, and budget with no marginal gain is left unallocated.
    """
    is_fitted = F.isnotnull("carry_over")
    current_spend = F.col("current_daily_spend")
    budget = F.sum(current_spend) if daily_budget is None else F.lit(daily_budget)
    available_budget = curves.agg(
        F.greatest(
            budget - F.sum(F.when(is_fitted, 0).otherwise(current_spend)), F.lit(0)
        )
    )
    cumulative_spend = F.col("step") * F.col("slice")
    allocations = (
        curves.withColumn("slice", available_budget.scalar() / _BUDGET_STEPS)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(_BUDGET_STEPS))))
        .withColumn(
            "gain",
            _expected_bookings(cumulative_spend)
            - _expected_bookings(cumulative_spend - F.col("slice")),
        )
        .filter((cumulative_spend <= F.col("max_daily_spend")) & (F.col("gain") > 0))
        .orderBy(F.desc("gain"), "channel", "step")
        .limit(_BUDGET_STEPS)
        .groupBy("channel")
        .agg(F.max(cumulative_spend).alias("proposed_daily_spend"))
    )
    return (
        curves.join(allocations, "channel", "left")
        .fillna(0, "proposed_daily_spend")
        .withColumn(
            "proposed_daily_spend",
            F.when(is_fitted, F.col("proposed_daily_spend")).otherwise(current_spend),
        )
        .select(
            "channel",
            F.when(is_fitted, "fitted").otherwise("too_little_history").alias("status"),
            "carry_over",
            "half_saturation_spend",
            "current_daily_spend",
            "proposed_daily_spend",
            _expected_bookings(F.col("current_daily_spend")).alias(
                "current_daily_bookings"
            ),
            _expected_bookings(F.col("proposed_daily_spend")).alias(
                "proposed_daily_bookings"
            ),
            "held_out_error",
            "baseline_error",
        )
    )


def _build_daily_channel_features(
    bookings: DataFrame, spend: DataFrame, leads: DataFrame
) -> DataFrame:
    """Build model features per channel and day, within the date range covered by bookings."""
    # A paid page missing from the channel map would otherwise make its channel look saturated.
    attributed = bookings.withColumn(
        "channel", F.coalesce("channel", infer_channel_from_name())
    )
    booking_date = utc_date("booked_at")
    date_range = bookings.agg(
        F.struct(F.min(booking_date).alias("first"), F.max(booking_date).alias("last"))
    )

    weekday_counts = (
        leads.groupBy(F.weekday(lead_day()).alias("weekday")).count().dropna()
    )
    demand = (F.col("count") + 10) / (weekday_counts.agg(F.avg("count")).scalar() + 10)

    channel_window = Window.partitionBy("channel")
    return (
        channel_calendar(attributed, spend)
        .withColumns(
            {"covered": date_range.scalar(), "spend": F.greatest("spend", F.lit(0.0))}
        )
        .filter(F.col("day").between(F.col("covered.first"), F.col("covered.last")))
        .withColumn("weekday", F.weekday("day"))
        .join(
            weekday_counts.select("weekday", demand.alias("demand")), "weekday", "left"
        )
        .fillna(1, "demand")
        .withColumn(
            "recent",
            F.datediff(F.max("day").over(channel_window), "day") < _RECENT_DAYS,
        )
        .withColumns(
            {
                "mean_spend": F.avg("spend").over(channel_window),
                "spend_days": F.count_if((F.col("spend") > 0) & ~F.col("recent")).over(
                    channel_window
                ),
            }
        )
        .filter(F.col("spend_days") >= _MIN_SPEND_DAYS)
    )


def _with_adstock(daily_features: DataFrame) -> DataFrame:
    """Add the adstock (`stock`) for each day and each `carry_over` value in the grid.

    The array collected per channel is bounded by the number of calendar days.
    """
    carry_over = F.col("carry_over")

    def accumulate_adstock(acc: Column, amount: Column) -> Column:
        decayed_total = (
            F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) * carry_over
        )
        return F.array_append(acc, decayed_total + amount)

    day_struct = F.struct(
        "day",
        *(name for name in daily_features.columns if name not in ("channel", "day")),
    )
    total_weight = (1 - F.pow(carry_over, F.col("nth") + 1)) / (1 - carry_over)
    return (
        daily_features.groupBy("channel")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn("carry_over", F.explode(F.lit(_CARRYOVER_GRID)))
        .withColumn(
            "totals",
            F.aggregate(
                "days.spend", F.array().cast("array<double>"), accumulate_adstock
            ),
        )
        .select("*", F.posexplode(F.arrays_zip("days", "totals")).alias("nth", "each"))
        .withColumn("stock", F.col("each.totals") / total_weight)
        .select("channel", "carry_over", "each.days.*", "stock")
    )


def _recent_mean_spend(spend: DataFrame) -> DataFrame:
    """Compute mean daily spend per channel over the last four weeks of reports.

    Channels with a shorter history are averaged over the days since their first record.
    """
    valid_spend = spend.dropna(subset=["channel", "date"])
    age = F.col("age")
    recent_total = F.sum(
        F.when(age < _RECENT_DAYS, F.greatest("spend", F.lit(0.0))).otherwise(0.0)
    )
    return (
        valid_spend.withColumn(
            "age", F.datediff(valid_spend.agg(F.max("date")).scalar(), "date")
        )
        .groupBy("channel")
        .agg(
            (recent_total / F.least(F.max(age) + 1, F.lit(_RECENT_DAYS))).alias(
                "current_daily_spend"
            )
        )
    )


def _saturation(adstock: Column) -> Column:
    return adstock / (adstock + F.col("half_saturation_spend"))


def _expected_bookings(daily_spend: Column) -> Column:
    return F.col("base") + F.col("ceiling") * _saturation(daily_spend)
