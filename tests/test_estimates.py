"""Tests that compare the approximate queries with exact results."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from funnel_analytics.journeys.identity import estimate_audience_overlap
from funnel_analytics.marts.queries import approx_booking_lead_time
from funnel_analytics.plain_sql import build_statement
from funnel_analytics.video import reach
from funnel_analytics.video.queries import approx_heavy_visitors, approx_unique_viewers
from tests.builders import FACEBOOK, ORGANIC, at, table, view, write_tables
from tests.comparison import assert_matches_sql, assert_rows, connect, rows_of
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, samples, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(samples / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=3).all()
    )


def test_unique_viewers_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact_result = connect(data_dir).sql("""
        SELECT media_id, week, count(DISTINCT visitor_key)
        FROM (SELECT *, date_trunc('week', received_at)::DATE AS week FROM video_feed)
        WHERE visitor_key IS NOT NULL AND received_at IS NOT NULL
        GROUP BY CUBE (media_id, week)
        """)
    expected = {
        (media, week): viewers for media, week, viewers in exact_result.fetchall()
    }
    estimates = rows_of(approx_unique_viewers(spark, data_dir))
    assert len(estimates) == len(expected)
    for level, media, week, viewers in estimates:
        assert ("media" in level, "week" in level) == (
            media is not None,
            week is not None,
        )
        assert abs(viewers - expected[media, week]) <= max(
            0.05 * expected[media, week], 2
        )


def test_overlapping_feeds_count_a_viewer_once(spark, root):
    for visitors in (["a", "b"], ["b", ""]):
        feed = table(
            spark, "video_feed", [view("e", at(), visitor_key=key) for key in visitors]
        )
        sketches = reach.store_viewer_sketches(root, feed)
    assert set(rows_of(reach.estimate_unique_viewers(sketches), "viewers")) == {(3,)}


def test_heavy_visitors_match_exact_query(spark, data_dir):
    exact_sql = """
        SELECT visitor_key, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
        FROM video_feed WHERE visitor_key IS NOT NULL
        GROUP BY visitor_key QUALIFY estimated_rows * 1000 >= total_rows
    """
    assert_matches_sql(approx_heavy_visitors(spark, data_dir), exact_sql, data_dir)


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_feed(spark):
    key = F.when(F.col("id") % 1000 == 0, "crawler").otherwise(
        F.col("id").cast("string")
    )
    feed = spark.range(200_000).select(key.alias("visitor_key"))
    assert_rows(reach.find_heavy_hitters(feed), [("crawler", 200, 200_000)])


def test_lead_time_percentiles_are_within_half_a_percent_rank_error(spark, data_dir):
    exact_result = connect(data_dir).sql(f"""
        SELECT source, date_trunc('month', booking_date)::DATE,
               list_sort(list((epoch_us(meeting_start_time) - epoch_us(booked_at)) // 1000000))
        FROM ({build_statement("current_bookings")})
        WHERE meeting_start_time >= booked_at GROUP BY ALL
        """)
    lead_times = {
        (source, month): values for source, month, values in exact_result.fetchall()
    }
    estimates = rows_of(approx_booking_lead_time(spark, data_dir))
    assert len(estimates) == len(lead_times)
    for source, month, count, *percentiles in estimates:
        sorted_times = lead_times[source, month]
        assert count == len(sorted_times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_times[max(low, 1) - 1]
                <= estimate
                <= sorted_times[min(high, count) - 1]
            )


def test_audience_overlap_is_within_tolerance_beyond_sketch_capacity(spark):
    audiences = {
        FACEBOOK: range(100_000),
        ORGANIC: range(60_000, 200_000),
        "video": range(-3, 2),
    }

    def make_emails(ids: range):
        return spark.range(ids.start, ids.stop).select(
            F.format_string("u%d@x.example", "id")
        )

    bookings = (
        make_emails(audiences[FACEBOOK])
        .select("*", F.lit(FACEBOOK))
        .union(make_emails(audiences[ORGANIC]).select("*", F.lit(None)))
        .union(spark.range(1).select(F.lit(" "), F.lit("only blank emails")))
        .toDF("invitee_email", "channel")
    )
    feed = (
        make_emails(audiences["video"])
        .toDF("email")
        .select(F.upper("email").alias("email"))
    )

    estimates = rows_of(estimate_audience_overlap(bookings, feed))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in estimates:
        ids_a = set(audiences[a])
        ids_b = set(audiences[b])
        tolerance = 0.03 * len(ids_a | ids_b)
        assert abs(union_size - len(ids_a | ids_b)) <= tolerance
        assert abs(intersection_size - len(ids_a & ids_b)) <= tolerance
