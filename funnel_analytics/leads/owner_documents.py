"""Parse owners from raw JSON. An invalid document yields no owner and never fails the lead."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import is_object, with_document
from funnel_analytics.functions.paths import is_json_file
from funnel_analytics.leads.owners import OWNER_FIELDS
from funnel_analytics.schemas import HTTP_OK, LEAD_OWNERS_SCHEMA, STRING, struct
from funnel_analytics.sources.tables import empty_dataframe
from funnel_analytics.sources.trees import read_file_tree

logger = logging.getLogger(__name__)


def parse_owner_documents(documents: DataFrame) -> DataFrame:
    """Parse `(lead_id, available_at, http_status, body)` rows into owner versions.

    `lookup` is 'failed', 'unreadable' or 'found'. Invalid versions are kept with null fields so
    that a lookup does not fall back to an older version. Non-owner fields are ignored.
    """
    lookup_status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(F.isnull("json_type"), "unreadable")
        .otherwise("found")
    )
    owner = F.when((lookup_status == "found") & is_object(), F.col("document"))
    return with_document(
        documents, struct(**dict.fromkeys(OWNER_FIELDS, STRING))
    ).select(
        "lead_id",
        *(owner[name].alias(name) for name in OWNER_FIELDS),
        "available_at",
        lookup_status.alias("lookup"),
    )


def read_owner_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `<lead_id>.json` files as documents available since the Unix epoch."""
    files = read_file_tree(spark, folder)
    return files.filter(is_json_file() & ~F.col("source_file").contains("/")).select(
        F.regexp_replace("source_file", r"\.json\z", "").alias("lead_id"),
        F.timestamp_seconds(F.lit(0)).alias("available_at"),
        F.lit(HTTP_OK).alias("http_status"),
        "body",
    )


def try_read_owners(
    spark: SparkSession, read_owners: Callable[[], DataFrame]
) -> DataFrame:
    """Call `read_owners`, falling back to an empty DataFrame if the source cannot be opened."""
    try:
        return read_owners()
    except Exception:
        logger.exception(
            "Could not open the owner source; new leads are stored without owners"
        )
        return empty_dataframe(spark, LEAD_OWNERS_SCHEMA)


def is_readable(owners: DataFrame) -> bool:
    """Check whether a full scan of `owners` succeeds."""
    try:
        owners.write.format("noop").mode("append").save()
    except Exception:
        logger.exception(
            "Could not read the owner source; new leads are stored without owners"
        )
        return False
    return True
