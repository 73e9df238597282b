"""Validate time zone names before passing them to Spark, which fails on unknown zones."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.functions.text import quote_identifier

# Fixed-offset IANA names that Spark resolves even though the JVM's zone list omits them.
_FIXED_OFFSET_NAMES = {"EST", "GMT+0", "GMT-0", "HST", "MST"}


def is_zone_name(spark: SparkSession, column: str) -> Column:
    """Check whether the value exactly matches an IANA zone Spark supports; never returns null."""
    jvm_zones = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    jvm_zone_names = set(
        getattr(spark._jvm, "java.lang.String").join(" ", jvm_zones).split()
    )
    valid_names = sorted(
        (jvm_zone_names | _FIXED_OFFSET_NAMES) & zoneinfo.available_timezones()
    )
    in_list = ", ".join(f"'{name}'" for name in valid_names)
    return F.expr(f"coalesce({quote_identifier(column)} IN ({in_list}), false)")
