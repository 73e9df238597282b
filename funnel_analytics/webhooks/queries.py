"""Entry points that run the webhook jobs and audits on a directory of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.session import run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.webhooks import audits, landing
from funnel_analytics.webhooks.providers import PROVIDERS, Provider, SigningKeys
from funnel_analytics.webhooks.replay import replay_rejected_requests
from funnel_analytics.webhooks.triage import triage

# Dummy keys used to sign the sample data.
SAMPLE_KEYS = SigningKeys(
    booking="example-booking-key", crm="00112233445566778899aabbccddeeff"
)
# Keys the sample providers used for a few hours: a retired key, and the CRM key without hex decoding.
SAMPLE_ALTERNATE_KEYS = SigningKeys(
    booking="example-retired-key", crm=SAMPLE_KEYS.crm.encode().hex()
)


def load_keys(
    spark: SparkSession,
    config_suffix: str = "secret",
    default: SigningKeys = SAMPLE_KEYS,
) -> SigningKeys:
    """Read signing keys from session config entries that Spark redacts, falling back to `default`."""
    return SigningKeys(
        booking=spark.conf.get(
            f"spark.funnel.booking.{config_suffix}", default.booking
        ),
        crm=spark.conf.get(f"spark.funnel.crm.{config_suffix}", default.crm),
    )


def load_requests(
    spark: SparkSession,
    data_dir: str,
    provider: Provider,
    require_signature: bool = True,
) -> DataFrame:
    """Load, verify and triage one provider's requests."""
    deliveries = load_table(spark, data_dir, f"{provider.name}_deliveries")
    return triage(
        deliveries, provider, load_keys(spark).of(provider), require_signature
    )


def booking_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and land booking requests, returning one row per request with its outcome."""
    request_log = landing.ingest_bookings(
        DataRoot.scratch(spark, "booking-ingest"),
        load_table(spark, data_dir, "booking_deliveries"),
        load_keys(spark).booking,
    )
    return request_log.withColumnRenamed("entity_id", "invitee_id").select(
        "delivery_id",
        "dt",
        "outcome",
        "status_code",
        "invitee_id",
        "source_file",
        "channel",
    )


def crm_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and land CRM requests and enqueue lead messages, returning one row per request."""
    request_log = landing.ingest_crm(
        DataRoot.scratch(spark, "crm-ingest"),
        load_table(spark, data_dir, "crm_deliveries"),
        load_keys(spark).crm,
    )
    return request_log.withColumnRenamed("entity_id", "lead_id").select(
        "delivery_id",
        "dt",
        "outcome",
        "status_code",
        "lead_id",
        "source_file",
        "due_at",
    )


def unsigned_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both providers' requests without enforcing signatures, and report which would verify."""
    root = DataRoot.scratch(spark, "unsigned-ingest")
    booking_log, crm_log = _ingest_all_providers(
        root, data_dir, require_signature=False
    )
    return booking_log.unionByName(crm_log, allowMissingColumns=True).select(
        "provider",
        "delivery_id",
        "outcome",
        "entity_id",
        F.col("verified").alias("would_verify"),
    )


def raw_landing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both webhook jobs, then return the latest body per provider, day and entity."""
    root = DataRoot.scratch(spark, "raw-landing")
    _ingest_all_providers(root, data_dir, require_signature=True)
    booking_df, crm_df = (
        landing.read_raw_layer(root, provider).withColumn(
            "provider", F.lit(provider.name)
        )
        for provider in PROVIDERS
    )
    return booking_df.union(crm_df).select(
        "provider", "dt", "entity_id", "delivery_id", "writes", "body"
    )


def refused_webhook_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both webhook jobs, then replay rejected requests with each provider's alternate key."""
    root = DataRoot.scratch(spark, "replay")
    _ingest_all_providers(root, data_dir, require_signature=True)
    alternate_keys = load_keys(spark, "other.secret", SAMPLE_ALTERNATE_KEYS)

    def replay(provider: Provider) -> DataFrame:
        deliveries = load_table(spark, data_dir, f"{provider.name}_deliveries")
        return replay_rejected_requests(
            root, provider, deliveries, alternate_keys.of(provider)
        )

    booking_df, crm_df = run_concurrently(
        spark, *(partial(replay, provider) for provider in PROVIDERS)
    )
    return booking_df.union(crm_df)


def webhook_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts and maximum delay per provider and day."""
    return audits.audit_redeliveries(
        _triage_all_providers(spark, data_dir, require_signature=True)
    )


def webhook_signature_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signature failures per provider, day and cause, and how many had usable bodies."""
    return audits.audit_signature_failures(
        _triage_all_providers(spark, data_dir, require_signature=False)
    )


def _triage_all_providers(
    spark: SparkSession, data_dir: str, require_signature: bool
) -> DataFrame:
    booking_df, crm_df = (
        load_requests(spark, data_dir, provider, require_signature).drop("document")
        for provider in PROVIDERS
    )
    return booking_df.union(crm_df)


def _ingest_all_providers(
    root: DataRoot, data_dir: str, require_signature: bool
) -> list[DataFrame]:
    booking_df, crm_df = load_tables(
        root.spark, data_dir, "booking_deliveries", "crm_deliveries"
    )
    keys = load_keys(root.spark)
    return run_concurrently(
        root.spark,
        lambda: landing.ingest_bookings(
            root, booking_df, keys.booking, require_signature
        ),
        lambda: landing.ingest_crm(root, crm_df, keys.crm, require_signature),
    )
