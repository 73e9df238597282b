"""Job that rebuilds the seven standard marts as named Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.marts import cost, volume
from funnel_analytics.session import run_concurrently
from funnel_analytics.sources.catalog import Catalog
from funnel_analytics.sources.data_root import DataRoot

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A mart's build function, input tables (`reads`) and booking count column (`counted`)."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...] = ("bookings",)
    counted: str = "bookings"


STANDARD_MARTS = {
    "daily_calls_booked_by_source": Mart(volume.daily_bookings),
    "cost_per_booking_by_channel": Mart(cost.cost_by_channel, ("bookings", "spend")),
    "bookings_trend_over_time": Mart(volume.bookings_trend),
    "channel_attribution": Mart(cost.cost_by_campaign, ("bookings", "spend")),
    "booking_volume_by_timeslot": Mart(volume.booking_heat_map),
    "meeting_load_per_employee": Mart(volume.meeting_load, counted="total_meetings"),
    "channel_performance_summary": Mart(
        volume.bookings_beside_leads, ("bookings", "leads")
    ),
}


def rebuild_marts(
    root: DataRoot,
    tables: Mapping[str, DataFrame],
    marts: Mapping[str, Mart] = STANDARD_MARTS,
) -> DataFrame:
    """Rebuild and register `marts` from the processed `tables`, returning one status row per mart.

    Each mart is written to a staging location and then swapped in, so no stale files remain.
    A mart that fails keeps its previous contents and does not block the others.
    """
    catalog = Catalog(root)

    def rebuild_mart(name: str, mart: Mart) -> DataFrame:
        table = root.mart(name)
        try:
            table.replace(
                mart.build(*(tables[input_name] for input_name in mart.reads))
            )
            catalog.register_snapshot(name, table)
            totals = table.read().agg(
                F.count("*"), F.coalesce(F.sum(mart.counted), F.lit(0))
            )
            return _build_status_row(name, totals, error=None)
        except Exception as error:
            logger.exception("Could not rebuild mart %s", name)
            null_count = F.lit(None).cast("long")
            return _build_status_row(
                name, root.spark.range(1).select(null_count, null_count), str(error)
            )

    tasks = (partial(rebuild_mart, name, mart) for name, mart in marts.items())
    return reduce(DataFrame.union, run_concurrently(root.spark, *tasks))


def _build_status_row(name: str, totals: DataFrame, error: str | None) -> DataFrame:
    return totals.toDF("row_count", "bookings_total").select(
        F.lit(name).alias("mart"),
        F.lit("success" if error is None else "error").alias("status"),
        F.lit(error).cast("string").alias("error"),
        "*",
    )
