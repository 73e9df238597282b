"""Incremental updates to the bookings trend mart, avoiding a full recompute on each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.functions.times import utc_date
from funnel_analytics.marts.volume import daily_bookings, with_running_total
from funnel_analytics.schemas import DATE, LONG, STRING, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot

_DAILY_KEY = ["booking_date", "source"]
_LEDGER_SCHEMA = struct(
    source_file=STRING, booking_date=DATE, source=STRING, bookings=LONG
)


class TrendMart:
    """Daily booking counts and running totals per source, bootstrapped from the stored `history`.

    Raw files added since then are recorded in a ledger, and the mart is updated from that ledger.
    Each file is therefore counted exactly once, even if it is redelivered or a run is interrupted.
    """

    def __init__(self, root: DataRoot, history: DataFrame) -> None:
        self.root = root
        self.table = root.mart("live_bookings_trend")
        self.ledger = root.batches("state/trend_ledger", _LEDGER_SCHEMA)
        self._history = history
        if not self.table.exists():
            daily_counts = daily_bookings(history).withColumn(
                "added_bookings", F.lit(0).cast("long")
            )
            self.table.replace(with_running_total(daily_counts))

    def add(self, bookings: DataFrame, batch_label: str | None = None) -> None:
        """Add bookings from unprocessed raw files. Late-arriving rows update their booking date's count."""
        entries = bookings.select(
            "source_file",
            utc_date("booked_at").alias("booking_date"),
            get_marketing_source(),
            F.isnotnull("booking_id").cast("long").alias("bookings"),
        )
        with cached(entries):
            # Paths sort by ingestion date, so this range filter lets the scans skip older files.
            min_path, max_path = entries.agg(
                F.min("source_file"), F.max("source_file")
            ).first()
            processed_files = (
                self._history.select("source_file")
                .union(self.ledger.read().select("source_file"))
                .filter(F.col("source_file").between(F.lit(min_path), F.lit(max_path)))
            )
            new_entries = entries.dropDuplicates(["source_file"]).join(
                processed_files, "source_file", "left_anti"
            )
            self.ledger.append(new_entries, batch_label)
        self.table.follow(self.ledger, self._plus)

    def _plus(self, entries: DataFrame) -> DataFrame:
        count_cols = ["bookings", "added_bookings"]
        return with_running_total(
            self.table.read()
            .select(*_DAILY_KEY, *count_cols)
            .union(entries.select(*_DAILY_KEY, "bookings", "bookings"))
            .groupBy(_DAILY_KEY)
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
