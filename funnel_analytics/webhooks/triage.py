"""Validate and classify webhook requests in a batch or streaming DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import is_object, with_document
from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.functions.signatures import hmac_sha256
from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.functions.times import utc_date
from funnel_analytics.webhooks.providers import Provider

logger = logging.getLogger(__name__)


def triage(
    deliveries: DataFrame,
    provider: Provider,
    signing_key: str,
    require_signature: bool = True,
) -> DataFrame:
    """Assign each request an `outcome` and HTTP `status_code`, in one pass and without a shuffle.

    Outcomes in order of precedence: 'invalid_signature' (401, only if signatures are required),
    'invalid_json' (400), 'ignored' (200, no entity ID) and 'accepted' (200). Whether or not
    signatures are required, `verified` indicates whether the signature is valid and
    `signature_fault` gives the failure reason. `entity_id`, the raw path `source_file`, the decoded
    `body` and the parsed `document` are null unless the request is accepted.
    """
    signature_error = _signature_error(deliveries.sparkSession, provider, signing_key)
    outcome_expr = (
        F.when(~F.col("verified") & F.lit(require_signature), "invalid_signature")
        .when(~is_object(), "invalid_json")
        .when(F.isnull("entity_id"), "ignored")
        .otherwise("accepted")
    )
    classified = (
        with_document(deliveries.withColumn("body", _decode_body()), provider.schema)
        .withColumn("signature_fault", prevent_inlining(signature_error))
        .withColumn("verified", F.isnull("signature_fault"))
        .withColumns(
            {
                "entity_id": null_if_empty(provider.entity_id()),
                "dt": utc_date("received_at"),
            }
        )
        .withColumn("outcome", outcome_expr)
    )
    outcome = F.col("outcome")
    status_code = F.when(outcome == "invalid_signature", 401).when(
        outcome == "invalid_json", 400
    )
    accepted_columns = {
        "entity_id": F.col("entity_id"),
        "source_file": F.format_string(
            provider.raw_path, F.col("dt").cast("string"), "entity_id"
        ),
        "body": F.col("body"),
        "document": F.col("document"),
    }
    return classified.select(
        F.lit(provider.name).alias("provider"),
        "delivery_id",
        "received_at",
        "dt",
        "verified",
        "signature_fault",
        "outcome",
        status_code.otherwise(200).alias("status_code"),
        *(
            F.when(outcome == "accepted", value).alias(name)
            for name, value in accepted_columns.items()
        ),
    )


def accepted(requests: DataFrame) -> DataFrame:
    """Filter triaged requests to those with an 'accepted' outcome."""
    return requests.filter(F.col("outcome") == "accepted")


def _decode_body() -> Column:
    """Decode the body to text, treating null, invalid base64 and invalid UTF-8 as an empty string."""
    encoded = F.regexp_replace("body", r"\s", "")
    raw_bytes = F.when(
        F.length(encoded) % 4 == 0, F.try_to_binary(encoded, F.lit("base64"))
    )
    decoded = F.when(
        F.col("is_base64_encoded"), F.try_validate_utf8(raw_bytes.cast("string"))
    )
    return F.coalesce(decoded.otherwise(F.col("body")), F.lit(""))


def _signature_error(
    spark: SparkSession, provider: Provider, signing_key: str
) -> Column:
    """Return the reason signature verification failed, or null if the signature is valid.

    The signature's age is not checked because stored requests are replayed.
    """
    try:
        key = provider.key_bytes(signing_key)
    except ValueError:
        key = b""
    if not key:
        logger.warning(
            "The %s signing key is empty or malformed; nothing verifies", provider.name
        )
        return F.lit("unusable_key")
    prefix, supplied_digest = provider.signature()
    expected_digest = hmac_sha256(spark, key, F.concat(prefix, "body"))
    return (
        F.when(F.col("body") == "", "empty_body")
        .when(expected_digest == supplied_digest, F.lit(None))
        .when(prefix.isNull() | supplied_digest.isNull(), "no_signature")
        .otherwise("wrong_digest")
    )
