"""Jobs that update the stored bookings table without a full rebuild from raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.bookings.transform import with_mapped_channel
from funnel_analytics.functions.times import utc_date
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot

_COLUMNS = schemas.BOOKINGS_SCHEMA.names
_REPORT_COLUMNS = [
    "booking_id",
    "channel",
    "booked_at",
    "status",
    "rescheduled",
    "source_file",
]


def upsert_bookings(
    root: DataRoot, new_rows: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Upsert new rows into the stored table, keeping the latest row per booking.

    The row with the greatest `source_file` is kept, with ties going to the new row, so files can be
    applied in any order. Rows with a null `booking_id` cannot be merged and are quarantined.
    `history` is used as the initial data if the table does not exist yet. Returns one row per
    booking with its `change` type and the number of `versions` before deduplication.
    """
    table = root.processed("bookings")
    quarantine = root.snapshot("processed/bookings_without_id", schemas.BOOKINGS_SCHEMA)
    report = root.snapshot("audit/booking_upserts")
    existing, quarantined = (
        df.select(*_COLUMNS, F.lit(False).alias("is_new"))
        for df in (table.read_or(history), quarantine.read())
    )

    with cached(new_rows.select(*_COLUMNS, F.lit(True).alias("is_new"))) as incoming:
        combined = existing.union(incoming)
        null_id_rows = combined.filter(F.isnull("booking_id")).union(quarantined)
        null_id_rows = latest_per_key(null_id_rows, ["source_file"], ["is_new"])
        merged = latest_per_key(
            combined.filter(F.isnotnull("booking_id")),
            ["booking_id"],
            ["source_file", "is_new"],
            versions=F.count("*"),
            only_new=F.min("is_new"),
        )
        change_type = F.when(F.col("only_new"), "inserted").when(
            F.col("is_new"), "updated"
        )
        with cached(
            merged.withColumn("change", change_type.otherwise("kept"))
        ) as result:
            report.replace(result.select(*_REPORT_COLUMNS, "change", "versions"))
            # Write the quarantine table first so a failure between the writes cannot lose rows.
            quarantine.replace(null_id_rows.select(_COLUMNS))
            table.replace(result.select(_COLUMNS))
    return report.read()


def remap_channels(
    root: DataRoot, channel_map: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Re-attribute the stored bookings using a corrected channel map and return the changed rows.

    Bookings on unmapped pages keep their channel, because it may have come from tracking fields
    that are not stored. `history` is used as the initial data if the table does not exist yet.
    """
    table = root.processed("bookings")
    report = root.snapshot("audit/channel_remaps")
    mapped = with_mapped_channel(table.read_or(history), channel_map)
    changed = F.isnotnull("mapped_channel") & ~F.col("mapped_channel").eqNullSafe(
        F.col("channel")
    )
    report.replace(
        mapped.filter(changed).select(
            "source_file",
            "booking_id",
            utc_date("booked_at").alias("booking_date"),
            F.col("channel").alias("old_channel"),
            F.col("mapped_channel").alias("new_channel"),
        )
    )
    corrected = mapped.withColumn("channel", F.coalesce("mapped_channel", "channel"))
    table.replace(corrected.select(_COLUMNS))
    return report.read()
