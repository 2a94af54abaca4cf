"""Audience coverage, segment lift and KPI rollups by folder, parent and account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID
from crowdgauge.operators.behavior import filter_window, profile_metrics
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.kpis import distinct_members
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.presets import kpi_pageviews, kpi_spend
from crowdgauge.sources.inputs import Sources
from crowdgauge.windows import TimeWindow


def _distinct_profiles(profiles: DataFrame) -> DataFrame:
    return distinct_members(profiles, PROFILE_ID, ["ps_id"])


def _resolve_membership(membership: DataFrame, v4_segments: DataFrame) -> DataFrame:
    """Join membership to the actual parent ids and deduplicate across both segment generations."""
    parents = v4_segments.selectExpr("id AS segment_id", "ps_id")
    members = membership.select("segment_id", PROFILE_ID)
    return skew_aware_join(members, parents, ["segment_id"]).distinct()


def audience_coverage(
    profiles: DataFrame, membership: DataFrame, v4_segments: DataFrame
) -> DataFrame:
    """Return the number and share of each parent's profiles by segment count, including zero."""
    segment_counts = (
        _resolve_membership(membership, v4_segments)
        .groupBy("ps_id", PROFILE_ID)
        .agg(F.count("*").alias("segment_count"))
    )
    histogram = (
        _distinct_profiles(profiles)
        .join(segment_counts, ["ps_id", PROFILE_ID], "left")
        .fillna(0, ["segment_count"])
        .groupBy("ps_id", "segment_count")
        .agg(F.count("*").alias("people"))
    )
    return histogram.selectExpr(
        "*", "people / sum(people) OVER (PARTITION BY ps_id) AS share"
    )


def segment_lift(
    membership: DataFrame,
    v4_segments: DataFrame,
    profiles: DataFrame,
    purchases: DataFrame,
    window: TimeWindow,
) -> DataFrame:
    """Compute each segment's purchase rate relative to that of non-members in the same parent.

    Non-member counts are derived from the parent's totals, so non-members are never enumerated.
    """
    buyers = (
        filter_window(purchases, window)
        .selectExpr(PROFILE_ID, "true AS bought")
        .distinct()
    )
    population = (
        _distinct_profiles(profiles)
        .join(buyers, PROFILE_ID, "left")
        .fillna(False, ["bought"])
    )
    parent_totals = population.groupBy("ps_id").agg(
        F.count("*").alias("people"), F.count_if("bought").alias("buyers")
    )
    return (
        _resolve_membership(membership, v4_segments)
        .join(population, ["ps_id", PROFILE_ID], "left")
        .groupBy("segment_id", "ps_id")
        .agg(
            F.count("bought").alias("members"),
            F.count_if("bought").alias("member_buyers"),
        )
        .join(parent_totals, "ps_id", "left")
        .selectExpr(
            "segment_id",
            "ps_id",
            "members",
            "coalesce(people, 0) - members AS others",
            "member_buyers",
            "coalesce(buyers, 0) - member_buyers AS other_buyers",
        )
        .selectExpr(
            "*",
            "try_divide(try_divide(member_buyers, members), try_divide(other_buyers, others))"
            " AS buy_ratio",
        )
    )


def kpi_rollup(
    membership: DataFrame, sources: Sources, window: TimeWindow
) -> DataFrame:
    """Roll up views and spend by folder, parent and account, counting each profile once per group."""
    group_cols = ["level", "ps_name", "folder_name"]
    levels_sql = """stack(3, 'folder', ps_name, folder_name, 'parent', ps_name, NULL,
                         'account', NULL, NULL) AS (level, ps_name, folder_name)"""
    # An all-null placeholder guarantees an account row even when membership is empty.
    placeholder_df = membership.sparkSession.range(0, 1, 1, 1).select()
    views, spend = kpi_pageviews(), kpi_spend()
    return (
        union_all(
            [membership.select("ps_name", "folder_name", PROFILE_ID), placeholder_df]
        )
        .distinct()
        # Co-locate each profile's folders so the higher levels and the join need no further shuffle.
        .repartition(PROFILE_ID)
        .selectExpr(levels_sql, PROFILE_ID)
        .filter("ps_name IS NOT NULL OR level = 'account'")
        .distinct()
        .join(profile_metrics(sources, [views, spend], window), PROFILE_ID, "left")
        .groupBy(*group_cols)
        .agg(
            F.count(PROFILE_ID).alias("members"),
            F.count(views.name).alias("viewers"),
            F.coalesce(F.sum(views.name), F.lit(0)).alias("views"),
            F.count_if(spend.active_column).alias("buyers"),
            spend.amount.apply("sum({})").to_cents().alias("spend"),
        )
    )
