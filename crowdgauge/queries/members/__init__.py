"""Segment membership queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.columns import IDENTITY_KEYS, PROFILE_ID
from crowdgauge.operators import (
    identity,
    imported_sql,
    membership,
    overlap,
    reach,
    rule_checks,
)
from crowdgauge.operators.audiences import Audiences
from crowdgauge.plans import membership as membership_jobs
from crowdgauge.queries.catalog import tracked_segments
from crowdgauge.queries.defaults import AS_OF, RUN_DATE, create_temp_warehouse
from crowdgauge.sources.inputs import Inputs
from crowdgauge.specs import Metric
from crowdgauge.windows import TimeWindow

ATTRIBUTE_RULES = {
    "prime": "(tier IN ('gold', 'platinum') OR score >= 80) AND age BETWEEN 25 AND 54",
    "not_basic": "NOT (tier = 'bronze' AND score < 50)",
    "unplaced_gardeners": "area IS NULL AND array_contains(interests, 'garden')",
}

RECENT_WINDOW = TimeWindow.lookback("-3M", AS_OF)
BEHAVIOR_FEATURES = (
    Metric("orders", "purchases"),
    Metric("recent_orders", "purchases", window=RECENT_WINDOW),
    Metric("spend", "purchases", "sum", "order_value"),
    Metric("views", "pageviews"),
    Metric("recent_views", "pageviews", window=RECENT_WINDOW),
    Metric("emails", "email_activity"),
    Metric(
        "recent_opens",
        "email_activity",
        where="event_type = 'open'",
        window=RECENT_WINDOW,
    ),
)
BEHAVIOR_RULES = {
    "frequent_buyers": "orders >= 14",
    "no_events": "orders + views + emails = 0",
    "lapsed_big_spenders": "spend >= 200 AND recent_orders = 0",
    "warm_prospects": "recent_views > 0 AND recent_opens > 0 AND orders = 0",
}


def build_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build memberships by evaluating each tracked segment's rule on its parent's profiles."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    return membership_jobs.store_membership(warehouse, tracked_segments(inputs), inputs)


def refresh_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last week's membership table and count retained, added and removed members."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    all_buckets = range(membership_jobs.MEMBER_BUCKETS)
    membership_jobs.member_list(warehouse).replace_buckets(
        inputs["memberships"], all_buckets
    )
    current_df = membership.build_membership(
        Audiences(tracked_segments(inputs)), inputs
    )
    return membership_jobs.refresh_membership(warehouse, current_df, RUN_DATE)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a membership table per segment after each step: overwrite, truncate, two appends."""
    members_df = Inputs(spark, data_dir)["memberships"]
    v4_df = members_df.filter("v5_flag = 0")
    v5_df = members_df.filter("v5_flag != 0")
    writes = [
        ("replace", members_df),
        ("empty", members_df),
        ("append", v4_df),
        ("append", v5_df),
    ]
    return membership_jobs.write_in_steps(
        create_temp_warehouse(spark).table("membership"), writes, members_df
    )


def rule_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile records that match each of three ad hoc attribute rules."""
    profiles_df = Inputs(spark, data_dir)["profiles"]
    return membership.segment_members(
        profiles_df, ATTRIBUTE_RULES, ["ps_id", *IDENTITY_KEYS]
    )


def behavior_rule_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of four ad hoc segments based on counts, spend, recency and inactivity."""
    inputs = Inputs(spark, data_dir)
    profiles_df = inputs["profiles"].select("ps_id", PROFILE_ID).dropna()
    as_of_window = TimeWindow.between(end=AS_OF)
    return membership.behavior_segment_members(
        profiles_df,
        inputs,
        BEHAVIOR_FEATURES,
        BEHAVIOR_RULES,
        as_of_window,
        profiles_df.columns,
    )


def imported_sql_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members selected by each segment's latest SQL from the API."""
    inputs = Inputs(spark, data_dir)
    statements = imported_sql.latest_statements(inputs["api_responses"])
    members_df, rejected_df = imported_sql.imported_sql_members(statements, inputs)
    create_temp_warehouse(spark).table("rejected_sql").replace(rejected_df)
    return members_df


def population_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each v4 segment's reported population with the count recomputed from its rule."""
    inputs = Inputs(spark, data_dir)
    return rule_checks.population_check(inputs["v4_segments"], inputs)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the members retained, added and removed by each rule change."""
    inputs = Inputs(spark, data_dir)
    changed_rules = rule_checks.find_former_rules(
        inputs["v4_segments"], inputs["kpi_history"]
    )
    return rule_checks.rule_change_impact(changed_rules, inputs)


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the membership overlap for each pair of segments with the same parent."""
    return overlap.segment_overlap(Inputs(spark, data_dir)["memberships"])


def duplicate_segment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments with the same parent and near-duplicate membership."""
    return overlap.duplicate_segment_groups(Inputs(spark, data_dir)["memberships"])


def audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each parent's profiles that belong to zero, one or multiple tracked segments."""
    inputs = Inputs(spark, data_dir)
    return reach.audience_coverage(
        inputs["profiles"], inputs["memberships"], inputs["v4_segments"]
    )


def linked_identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's members counted as persons, after linking ids through both identity keys."""
    inputs = Inputs(spark, data_dir)
    identities_df = identity.link_identities([inputs["profiles"], inputs["purchases"]])
    return identity.linked_identity_counts(inputs["memberships"], identities_df)
