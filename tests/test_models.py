"""Tests for the models: parameter recovery, holdout accuracy and absence of data leakage."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnel_analytics.functions.times import utc_date
from funnel_analytics.models import (
    cancellation,
    forecast,
    lead_scoring,
    media_mix,
    name_matching,
)
from funnel_analytics.models.classifier import ModelStore
from funnel_analytics.models.segments import FEATURES, segment_viewers
from funnel_analytics.models.spend_response import fit_spend_response
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.spend.queries import load_spend
from tests.builders import FACEBOOK, TIKTOK, YOUTUBE, at, make_df, table, view
from tests.comparison import assert_rows, rows_of


@pytest.fixture
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def make_daily_tables(spark, daily_rows: list[tuple[str, int, float | None, int]]):
    """Build bookings and spend DataFrames from `(channel, days after START, amount, bookings)`."""
    bookings = [
        {
            "booking_id": f"{channel}{day}-{n}",
            "channel": channel,
            "booked_at": at(days=day),
        }
        for channel, day, _, count in daily_rows
        for n in range(count)
    ]
    spend = [
        (at(days=day).date(), channel, amount) for channel, day, amount, _ in daily_rows
    ]
    return table(spark, "bookings", bookings), make_df(
        spark, "date channel spend", spend
    )


def test_spend_response_matches_numpy_least_squares(spark):
    random = Random(1)
    usable = [
        (FACEBOOK, day, random.uniform(0, 9000), random.randrange(9))
        for day in range(45)
    ]
    unusable = [
        (FACEBOOK, 50, -5.0, 3),
        (FACEBOOK, 51, None, 3),
        *(("too few days", day, 10.0 * day, day % 3) for day in range(29)),
        *(("flat bookings", day, 10.0 * day, 1) for day in range(40)),
        *(
            ("spend tells the weekend", day, 0.1 + (day % 7 >= 5), day % 3)
            for day in range(40)
        ),
        *(
            ("no weekends", day, 10.0 * day, day % 3)
            for day in range(60)
            if day % 7 < 5
        ),
    ]
    design_matrix = np.array(
        [[1, amount / 1000, day % 7 >= 5] for _, day, amount, _ in usable]
    )
    counts = np.array([count for *_, count in usable])
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design_matrix, counts)
    r_squared = 1 - residual_ss / (counts.var() * len(counts))
    fitted = fit_spend_response(*make_daily_tables(spark, usable + unusable))
    assert_rows(fitted, [(FACEBOOK, 45, *coefficients.tolist(), float(r_squared))])


def test_forecast_beats_recent_mean_baseline_without_holdout_leakage(
    spark, root, data_dir
):
    bookings = load_table(spark, data_dir, "bookings")
    spend = load_spend(spark, data_dir)
    backtest = forecast.backtest_forecast(root, bookings, spend)
    report = root.snapshot("models/bookings_forecast/report").read().first()
    assert backtest.count() == 4 * 28
    assert backtest.where("forecast >= 0").count() == 4 * 28
    assert (
        report.bookings >= 1000 and report.forecast_error <= 0.9 * report.baseline_error
    )

    (holdout_start,) = backtest.agg(F.min("booking_date")).first()
    with_doubled_holdout = bookings.union(
        bookings.where(utc_date("booked_at") >= holdout_start)
    )
    rerun = forecast.forecast_holdout_period(with_doubled_holdout, spend)
    assert_rows(
        rerun.select("source", "booking_date", "forecast"),
        rows_of(backtest.drop("actual")),
    )


def test_forecast_follows_planned_spend_and_skips_new_sources(spark):
    paid = [
        (FACEBOOK, day, 100.0 * (1 + day // 9 % 3), 10 * (1 + day // 9 % 3))
        for day in range(150)
    ]
    sparse = [(YOUTUBE, 3, None, 1), (TIKTOK, 149, 5.0, 1)]
    result = forecast.forecast_holdout_period(
        *make_daily_tables(spark, paid + sparse)
    ).toPandas()
    assert set(result.source) == {FACEBOOK, YOUTUBE}
    assert (result.forecast - result.actual).abs().max() < 3


def test_media_mix_recovers_response_curves_and_optimal_allocation(spark, root):
    random, daily_rows, curves = Random(2), [], {}
    for channel, carry_over, max_effect in [(FACEBOOK, 0.5, 200), (YOUTUBE, 0.0, 60)]:
        amounts = [random.choice([0.0, 300.0, 1000.0, 2700.0]) for _ in range(200)]
        half_saturation, adstock = float(np.mean(amounts)), amounts[0]
        curves[channel] = (
            lambda spend, c=max_effect, h=half_saturation: 5 + c * spend / (spend + h)
        )
        for day, amount in enumerate(amounts):
            adstock = carry_over * adstock + (1 - carry_over) * amount
            daily_rows.append((channel, day, amount, round(curves[channel](adstock))))
    daily_rows += [(TIKTOK, day, 100.0, 0) for day in range(200)] + [
        ("one-off", 5, None, 0)
    ]
    daily_rows += [("20 days old", day, 300.0, 1) for day in range(180, 200)]

    bookings, spend = make_daily_tables(spark, daily_rows)
    plan = media_mix.plan_media_mix(
        root, bookings, spend, table(spark, "leads"), daily_budget=2300
    )
    plan = plan.toPandas().set_index("channel")
    best = max(
        range(2001), key=lambda s: curves[FACEBOOK](s) + curves[YOUTUBE](2000 - s)
    )
    assert plan.carry_over[[FACEBOOK, YOUTUBE]].tolist() == [0.5, 0.0]
    assert plan.proposed_daily_spend.to_dict() == pytest.approx(
        {
            FACEBOOK: best,
            YOUTUBE: 2000 - best,
            TIKTOK: 0,
            "one-off": 0,
            "20 days old": 300,
        },
        abs=20,
    )
    assert plan.status[[TIKTOK, "20 days old"]].tolist() == [
        "fitted",
        "too_little_history",
    ]
    assert plan.held_out_error[FACEBOOK] < 0.1 * plan.baseline_error[FACEBOOK]


def test_cancellation_model_predicts_holdout_without_label_leakage(
    spark, root, data_dir
):
    bookings = load_table(spark, data_dir, "bookings")
    cutoff = date(2026, 1, 1)
    scored = cancellation.train_cancellation_model(root, bookings, cutoff)
    scored_pdf = scored.toPandas()
    auc = area_under_roc(scored_pdf.canceled, scored_pdf.cancel_probability)
    assert auc >= 0.72
    assert scored_pdf.cancel_probability.mean() == pytest.approx(
        scored_pdf.canceled.mean(), abs=0.03
    )
    report = ModelStore(root, cancellation.MODEL_NAME).report.read().first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.005)

    unseen = table(
        spark,
        "bookings",
        [{"booking_id": "empty"}, {"booking_id": "b", "channel": "new"}],
    )
    assert all(
        0 < prob < 1 for _, prob in rows_of(cancellation.score_bookings(root, unseen))
    )

    new_status = F.when(
        (utc_date("booked_at") >= cutoff) & F.isnotnull("status"), "canceled"
    )
    relabeled = bookings.withColumn("status", new_status.otherwise(F.col("status")))
    rescored = cancellation.train_cancellation_model(root, relabeled, cutoff)
    assert rows_of(rescored.drop("canceled")) == rows_of(scored.drop("canceled"))


def test_lead_scores_rank_holdout_leads_and_match_persisted_model(
    spark, root, data_dir
):
    leads, owners, bookings = load_tables(
        spark, data_dir, "leads", "lead_owners", "bookings"
    )
    scored = lead_scoring.train_lead_model(
        root, leads, owners, bookings, date(2025, 12, 1)
    )
    scored_pdf = scored.toPandas()
    assert area_under_roc(scored_pdf.converted, scored_pdf.score) >= 0.8
    assert set(rows_of(scored.drop("converted"))) <= set(
        rows_of(lead_scoring.score_leads(root, leads, owners))
    )


def test_name_matching_tolerates_typos_without_false_positives(spark, root):
    random = Random(3)
    name_variants = [
        lambda name: name,
        lambda name: ", ".join(reversed(name.upper().split())),
        lambda name: name.replace("e", "é") + "\ncall after six",
        lambda name: name[:3] + name[4:],
        lambda name: name[:2] + name[3] + name[2] + name[4:],
    ]
    leads = [{"lead_id": "nameless", "processed_at": at()}]
    bookings = []
    expected = []
    for n in range(400):
        name = " ".join(
            initial + "".join(random.choices("aeiklnorstu", k=7)) for initial in "bm"
        )
        email, created_at, converted = (
            f"u{n}@x.example",
            at(hours=7 * n),
            random.random() < 0.6,
        )
        has_email = n % 4 != 0
        lead = {"lead_id": f"l{n}", "display_name": name, "processed_at": created_at}
        leads.append(lead | {"lead_email": email if has_email else ""})
        # For each unconverted lead, a different person with the same name books weeks later.
        bookings.append(
            {
                "booking_id": f"b{n}",
                "invitee_name": random.choice(name_variants)(name),
                "invitee_email": email if converted else f"namesake{n}@x.example",
                "booked_at": at(
                    hours=7 * n + (random.uniform(0, 6) if converted else 400)
                ),
            }
        )
        if converted and not has_email:
            expected.append((f"l{n}", f"b{n}", email))

    def add_case(lead_name: str, *invitees: tuple[str, float], email: str = "") -> None:
        """Add a lead and one booking per `(name, minute offset)`; the last is the true match."""
        lead = {
            "lead_id": lead_name,
            "display_name": lead_name,
            "processed_at": at(days=200),
        }
        leads.append(lead | {"lead_email": email})
        for n, (name, minutes) in enumerate(invitees):
            invitee = {"invitee_name": name, "invitee_email": email}
            booking = {"booking_id": f"{lead_name}{n}", **invitee}
            bookings.append(booking | {"booked_at": at(days=200, minutes=minutes)})

    long_name = "".join(random.choices("aeiklnorstu", k=5000))
    add_case(long_name, (long_name[:99] + long_name[100:], 30))
    add_case("Łukasz Żółć-Weiß", ("Lukasz Zolc Weiss", 30))
    add_case("Ann Lee", ("Ann Lee", -54), ("Ann Lee", 1))
    add_case("Bob Ray\ncall after six", ("Zoe Quill\ncall after six", 30))
    add_case("Maiden Name", ("Married Other", 30), email="renamed@x.example")
    match_indices = {long_name: 0, "Łukasz Żółć-Weiß": 0, "Ann Lee": 1}
    expected += [(name, f"{name}{n}", None) for name, n in match_indices.items()]

    inputs = {"leads": leads, "lead_owners": [], "bookings": bookings}
    tables = [table(spark, name, rows) for name, rows in inputs.items()]
    matches = name_matching.match_leads(root, *tables)
    assert_rows(matches.select("lead_id", "booking_id", "invitee_email"), expected)
    report = ModelStore(root, name_matching.MODEL_NAME).report.read().first()
    assert (report.precision, report.missed_by_blocking) == (1.0, 1)
    assert report.recall == pytest.approx(1 - 1 / report.known_pairs)


def test_segments_are_compact_and_deterministic(spark, root, data_dir):
    feed = load_table(spark, data_dir, "video_feed")
    segmented = segment_viewers(root, feed)
    visitors = segmented.toPandas()
    points = visitors[FEATURES].to_numpy()
    centers = visitors.groupby("segment")[FEATURES].mean()
    distances = ((points[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assert centers.index.tolist() == [0, 1, 2, 3]
    within_cluster_distances = distances[np.arange(len(points)), visitors.segment]
    assert within_cluster_distances.mean() <= 0.4 * points.var(axis=0).sum()
    assert (distances.argmin(axis=1) == visitors.segment).mean() >= 0.99

    stored = root.snapshot("models/viewer_segments/centers").read()
    assert (
        dict(rows_of(stored, "segment", "visitors"))
        == visitors.segment.value_counts().to_dict()
    )
    assert rows_of(segment_viewers(root, feed.repartition(5))) == rows_of(segmented)


@pytest.mark.parametrize(
    "depths",
    [
        [0.5, 0.5, 0.5001, 0.5002, 0.5003],
        [0, 0.9, 0.9001, 0.9002],
        [0.2, 0.2, 0.9],
        [0.0],
    ],
)
def test_few_or_near_identical_visitors_get_one_segment_per_distinct_point(
    spark, root, depths
):
    views = [
        view(str(n), at(), visitor_key=str(n), percent_viewed=depth)
        for n, depth in enumerate([*depths, 1.5, float("nan"), None])
    ]
    assigned = rows_of(
        segment_viewers(root, table(spark, "video_feed", views)), "depth", "segment"
    )
    assert len(assigned) == len(depths)
    assert (
        len(set(assigned))
        == len({segment for _, segment in assigned})
        == len(set(depths))
    )
