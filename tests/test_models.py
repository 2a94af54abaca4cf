"""Test the propensity model on a holdout quarter and uplift on campaigns with known effects."""

from datetime import date
from itertools import product
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from crowdgauge import Inputs
from crowdgauge.columns import SEGMENT
from crowdgauge.operators.behavior import filter_time_range
from crowdgauge.operators.uplift import campaign_uplift
from crowdgauge.plans.propensity import predict_buyers
from crowdgauge.queries import estimates
from crowdgauge.sources.schemas import STREAM_SCHEMAS
from crowdgauge.windows import DAY, to_epoch
from tests.support import (
    PROFILES_SCHEMA,
    assert_matches_sql,
    make_memberships_df,
    collect_sorted_rows,
    run_reference_sql,
    table,
)

CUTOFF = date(2025, 1, 1)
BEHAVIOR_TABLES = ("pageviews", "purchases", "email_activity")


def test_propensity_beats_repeat_rate_baseline_on_holdout_quarter(spark, medium_dir):
    scores = collect_sorted_rows(estimates.purchase_propensity(spark, medium_dir))
    inputs = Inputs(spark, medium_dir)
    member_ids = {
        profile_id
        for (profile_id,) in collect_sorted_rows(inputs["memberships"], "profile_id")
    } - {None}

    def get_buyer_ids(start, end):
        purchases_df = filter_time_range(inputs["purchases"], "time", start, end)
        return member_ids & {
            profile_id
            for (profile_id,) in collect_sorted_rows(purchases_df, "profile_id")
        }

    q3_buyers = get_buyer_ids("2024-07-01", "2024-10-01")
    q4_buyers = get_buyer_ids("2024-10-01", CUTOFF)
    holdout_buyers = get_buyer_ids(CUTOFF, "2025-04-01")
    baseline_rates = {
        True: len(q3_buyers & q4_buyers) / len(q3_buyers),
        False: len(q4_buyers - q3_buyers) / len(member_ids - q3_buyers),
    }

    assert len(scores) == len(member_ids) >= 1000
    assert all(
        bought == (profile_id in q4_buyers) and 0 <= p <= 1
        for profile_id, bought, p in scores
    )
    model_mse = fmean(
        (p - (profile_id in holdout_buyers)) ** 2 for profile_id, _, p in scores
    )
    baseline_mse = fmean(
        (baseline_rates[bought] - (profile_id in holdout_buyers)) ** 2
        for profile_id, bought, _ in scores
    )
    assert model_mse < baseline_mse


def test_propensity_ignores_future_events_and_saved_model_reproduces_scores(
    small, warehouse
):
    def predict_probabilities(sources, **options):
        scores_df = predict_buyers(
            warehouse, small["memberships"], sources, CUTOFF, **options
        )
        return dict(collect_sorted_rows(scores_df, "profile_id", "probability"))

    probabilities = predict_probabilities(small)
    pre_cutoff_sources = {
        name: filter_time_range(small[name], "time", None, CUTOFF)
        for name in BEHAVIOR_TABLES
    }
    assert predict_probabilities(pre_cutoff_sources) == pytest.approx(
        probabilities, abs=1e-9
    )
    assert predict_probabilities(small, refit=False) == pytest.approx(
        probabilities, abs=1e-9
    )

    segment = (
        warehouse.table("expected_buyers").read().orderBy(F.desc("members")).first()
    )
    segment_members_df = small["memberships"].filter(
        (F.col("ps_name") == segment.ps_name)
        & (F.col("segment_id") == segment.segment_id)
    )
    member_ids = {
        profile_id
        for (profile_id,) in collect_sorted_rows(segment_members_df, "profile_id")
    } - {None}
    assert segment.expected_buyers == pytest.approx(
        sum(probabilities[profile_id] for profile_id in member_ids)
    )


def test_propensity_scores_each_member_once_on_edge_case_data(spark, awkward_dir):
    scores = collect_sorted_rows(estimates.purchase_propensity(spark, awkward_dir))
    member_ids = {
        profile_id
        for _, _, profile_id in run_reference_sql("stored_members", awkward_dir)
    }
    assert sorted(profile_id for profile_id, _, _ in scores) == sorted(member_ids)
    assert all(0 <= probability <= 1 for _, _, probability in scores)


def test_propensity_is_zero_without_buyers(warehouse):
    sources = {name: table(STREAM_SCHEMAS[name]) for name in BEHAVIOR_TABLES}
    scores_df = predict_buyers(
        warehouse, make_memberships_df({1: "ab"}), sources, CUTOFF
    )
    assert collect_sorted_rows(scores_df) == [("a", False, 0.0), ("b", False, 0.0)]


def test_uplift_recovers_known_effect_despite_selection_bias_and_seasonality():
    """Gold members get more email and grow faster organically; the email adds 3 views and 10 in revenue."""
    rng = Random(4)
    launch_time = to_epoch("2025-02-01")
    profiles = []
    views = []
    purchases = []
    emails = []
    for i in range(1200):
        profile_id, is_gold = str(i), i % 3 == 0
        profiles.append(
            {
                "profile_id": profile_id,
                "tier": "gold" if is_gold else "basic",
                "score": 10,
            }
        )
        is_recipient = rng.random() < (0.8 if is_gold else 0.2)
        pre_views = rng.randint(0, 4) + 2 * is_recipient
        post_views = (
            pre_views + (6 if is_gold else 1) + 3 * is_recipient + rng.randint(-1, 1)
        )
        views += [(profile_id, launch_time - 2 * DAY)] * pre_views + [
            (profile_id, launch_time + 2 * DAY)
        ] * post_views
        if is_recipient:
            emails.append((profile_id, launch_time, "send", "real"))
            purchases.append(
                {
                    "profile_id": profile_id,
                    "time": launch_time + DAY,
                    "order_value": "10",
                }
            )
        if i % 2:
            emails.append((profile_id, launch_time - 30 * DAY, "send", "idle"))
    rows = {"pageviews": views, "purchases": purchases, "email_activity": emails}
    sources = {name: table(STREAM_SCHEMAS[name], *rows[name]) for name in rows}
    sources["profiles"] = table(PROFILES_SCHEMA, *profiles)
    members_df = make_memberships_df({1: map(str, range(1200)), 2: ["1", "3"]})

    result_df = campaign_uplift(members_df, sources, date(2025, 1, 1), date(2025, 3, 1))
    uplifts = {(row.segment_id, row.campaign): row for row in result_df.collect()}
    real = uplifts[1, "real"]
    placebo = uplifts[1, "idle"]
    no_controls = uplifts[2, "idle"]
    assert (
        real.recipients
        == real.matched_recipients
        == len(purchases)
        == 1200 - real.controls
    )
    assert real.extra_views / real.recipients == pytest.approx(3, abs=0.2)
    assert abs(real.extra_views - 3 * real.recipients) < 3 * real.extra_views_std_error
    assert real.extra_revenue == pytest.approx(10 * real.recipients)
    assert (placebo.extra_views, placebo.extra_revenue) == (0, 0)
    assert (no_controls.matched_recipients, no_controls.extra_views) == (0, None)


def test_uplift_by_subtraction_matches_per_member_reference_sql(spark, data_dir):
    result_df = estimates.campaign_uplift(spark, data_dir).select(
        *SEGMENT,
        "campaign",
        "recipients",
        "matched_recipients",
        "extra_views",
        "extra_revenue",
    )
    assert_matches_sql(result_df, "uplift_person_by_person", data_dir)


def test_uplift_estimate_and_false_positive_rate_with_staggered_sends():
    """One campaign adds three views and 60 have no effect. Controls have much higher variance."""
    rng = Random(5)
    launch_time = to_epoch("2024-10-01")
    views, emails = [], []
    for profile_id in map(str, range(2_000)):
        is_recipient = int(profile_id) < 1_000
        for _ in range(2):
            view_time = launch_time + rng.randrange(-100, 100) * DAY
            views += [(profile_id, view_time)] * rng.randint(
                0, 2 if is_recipient else 8
            )
        if is_recipient:
            send_time = launch_time + rng.randrange(100) * DAY
            views += [(profile_id, send_time + DAY)] * 3
            emails.append((profile_id, send_time, "send", "real"))
    for campaign_index, profile_id in product(range(60), map(str, range(2_000))):
        if rng.random() < 0.5:
            emails.append(
                (
                    profile_id,
                    launch_time + rng.randrange(100) * DAY,
                    "send",
                    f"idle {campaign_index}",
                )
            )
    rows = {"pageviews": views, "purchases": [], "email_activity": emails}
    sources = {name: table(STREAM_SCHEMAS[name], *rows[name]) for name in rows}
    sources["profiles"] = table(PROFILES_SCHEMA)
    members_df = make_memberships_df({1: map(str, range(2_000))})

    result_rows = campaign_uplift(
        members_df, sources, date(2024, 6, 1), date(2025, 3, 1)
    ).collect()
    uplifts = {
        row.campaign: (row.extra_views, row.extra_views_std_error)
        for row in result_rows
    }
    effect, std_error = uplifts.pop("real")
    # The per-profile change in views has variance 10 / 3 for recipients and 136 / 3 for controls.
    assert std_error == pytest.approx((1_000 * 146 / 3) ** 0.5, rel=0.25)
    assert abs(effect - 3_000) < 2.5 * std_error
    assert (
        sum(abs(effect) > 1.96 * std_error for effect, std_error in uplifts.values())
        <= 8
    )
