"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.transform import flatten_bookings
from funnel_analytics.cli import discover_queries
from funnel_analytics.journeys.touches import find_video_assisted_bookings
from funnel_analytics.operators.joins import salted_join
from funnel_analytics.session import configure
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_tables
from funnel_analytics.video.pull import EventStore
from funnel_analytics.video.recovery import recover_lost_events
from funnel_analytics.video.viewing import sessionize_views
from tests.builders import at, table, view
from tests.comparison import assert_rows, rows_of

QUERIES = discover_queries()


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "booking_anomaly_scores",
        "campaign_leaderboard",
        "channel_attribution_spend_once",
        "cost_per_booking_by_channel",
        "host_double_bookings",
        "lead_to_booking_conversion",
        "marketing_daily_funnel",
        "media_latest_snapshot",
        "video_assisted_bookings",
        "video_pull_loss_audit",
        "video_viewer_sessions",
        "webhook_redelivery_audit",
    ],
)
def test_plan_has_no_cartesian_join_broadcast_or_python_udf(
    large, samples, plan_of, name
):
    plan = plan_of(QUERIES[name](large, str(samples / "sf0.001")))
    assert not re.search("Cartesian|Broadcast|EvalPython|InPandas", plan)


def test_mart_prunes_columns_and_pushes_down_filters(spark, samples, plan_of):
    plan = plan_of(
        QUERIES["meeting_load_per_employee"](spark, str(samples / "sf0.001"))
    )
    assert "PushedFilters: [IsNotNull(employee_email)]" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["booking_id", "booked_at", "employee_email", "employee_name"]


def test_json_body_is_validated_and_parsed_once(spark, samples, plan_of):
    tables = load_tables(
        spark, str(samples / "sf0.001"), "booking_files", "channel_map"
    )
    plan = plan_of(
        flatten_bookings(*tables).where("booked_at IS NOT NULL AND status = 'active'")
    )
    assert len(re.findall(r'concat\(\{"a":\[, body', plan)) == 1
    assert plan.count("from_json(StructField(payload") == 1


def make_single_visitor_views(spark, num_views: int, micros_apart: int) -> DataFrame:
    return spark.range(num_views, numPartitions=8).selectExpr(
        "string(id) AS event_key",
        "string(id % 5) AS media_id",
        "timestamp_micros(0) AS pulled_at",
        f"timestamp_micros(id * {micros_apart}) AS received_at",
        "'crawler' AS visitor_key",
        "'nobody@x.example' AS email",
        "named_struct('clicked', false) AS conversion_data",
    )


def test_hot_email_on_both_sides_does_not_cause_join_explosion(large):
    num_views, micros_per_minute = 200_000, 60_000_000
    feed = make_single_visitor_views(large, num_views, micros_per_minute)
    bookings = feed.selectExpr(
        "event_key AS booking_id",
        "event_key AS source_file",
        "email AS invitee_email",
        "received_at AS booked_at",
        "'paid' AS channel",
    )
    (total_views,) = (
        find_video_assisted_bookings(feed, bookings).agg(F.sum("views")).first()
    )
    assert total_views == sum(min(n, 7 * 24 * 60) + 1 for n in range(num_views))


def test_sessionization_splits_skewed_visitor_across_tasks(large, plan_of):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    sessions = sessionize_views(
        make_single_visitor_views(large, 200_000, micros_apart=1)
    )
    assert [(row.views, row.media) for row in sessions.collect()] == [(200_000, 5)]
    assert "skew=true" in plan_of(sessions)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_below_aqe_skew_threshold(large, how):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    left = large.range(9000).selectExpr("if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id")
    right = large.range(0, 12000).selectExpr("id div 2 AS key", "id AS other")
    joined = salted_join(left, right, "key", how, "id").withColumn(
        "task", F.spark_partition_id()
    )
    result = joined.toArrow()
    assert rows_of(result, "key", "id", "other") == rows_of(
        left.join(right, "key", how)
    )
    assert result["task"].to_pandas().value_counts(normalize=True).max() < 0.1


def shuffled_bytes(plan: str) -> float:
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan
    )
    return sum(float(size) * units[unit] for size, unit in sizes)


def test_pull_and_recovery_each_shuffle_event_payloads_once(large, tmp_path, plan_of):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    count = 2000
    url = "https://school.example/" + "x" * 4000
    views = [
        view(str(n), at(seconds=n), media_id=str(n // 2), embed_url=url)
        for n in range(count)
    ]
    tracked = [(str(n), at(days=1) if n < 10 else None) for n in range(count // 2)]
    feed = table(large, "video_feed", views)
    store = EventStore(
        DataRoot(large, str(tmp_path)), table(large, "tracked_media", tracked)
    )
    original_append = store.events.append
    shuffle_ratios = []

    def spy_append(df: DataFrame, label: str | None, skip_empty: bool) -> bool:
        df.collect()
        shuffle_ratios.append(shuffled_bytes(plan_of(df)) / (count * len(url)))
        return original_append(df, label, skip_empty)

    with patch.object(store.events, "append", spy_append):
        store.land(feed)
        recover_lost_events(store, feed)
    assert_rows(
        store.events.read().groupBy("recovered_for", "embed_url").count(),
        [(None, url, count - 20), ("before_start", url, 20)],
    )
    assert shuffle_ratios == pytest.approx([1, 1], abs=0.2)
