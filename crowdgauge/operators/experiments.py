"""Analyse A/B tests: pairs of a parent's segments named alike except for an ` A` or ` B` suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.functions.text import experiment_arm, experiment_name
from crowdgauge.operators.behavior import aggregate_source_metrics
from crowdgauge.operators.frames import explode_variants
from crowdgauge.operators.history import daily_rows
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.presets import kpi_spend
from crowdgauge.sources.files import materialize
from crowdgauge.windows import TimeWindow


def _assign_arms(segments: DataFrame) -> DataFrame:
    """Parse `test` and `arm` from the segment name, dropping rows that are not in an A/B test."""
    arm_cols = {
        "test": experiment_name("segment_name"),
        "arm": experiment_arm("segment_name"),
    }
    return segments.withColumns(arm_cols).dropna(subset="arm")


def _pair_arms(
    arms: DataFrame, group_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Join the A and B rows of each test within `group_cols`, suffixing their columns by arm."""
    join_keys = [*group_cols, "test"]
    a, b = (
        arms.filter(F.col("arm") == arm.upper()).selectExpr(
            *join_keys,
            f"segment_id AS segment_{arm}",
            *(f"{name} AS {name}_{arm}" for name in metric_cols),
        )
        for arm in "ab"
    )
    return a.join(b, join_keys).drop("test")


def ab_test_spend(
    membership: DataFrame, purchases: DataFrame, window: TimeWindow
) -> DataFrame:
    """Compute mean spend per member for each test arm, and the standard error of the difference.

    Unlike in the spend KPI, members without purchases are included with a spend of 0.
    """
    arms = materialize(
        _assign_arms(membership).select(*SEGMENT, "test", "arm").distinct()
    )
    spend = F.coalesce("spend", F.when(F.col(PROFILE_ID).isNotNull(), 0.0))
    segment_stats = (
        skew_aware_join(
            membership.select(*SEGMENT, PROFILE_ID), arms, SEGMENT, "left_semi"
        )
        .distinct()
        .join(
            aggregate_source_metrics(purchases, [kpi_spend()], window),
            PROFILE_ID,
            "left",
        )
        .groupBy(*SEGMENT)
        .agg(
            F.count(spend).alias("members"),
            F.avg(spend).alias("mean"),
            F.var_samp(spend).alias("variance"),
        )
    )
    arm_stats = materialize(arms.join(segment_stats, list(SEGMENT)))
    return (
        _pair_arms(arm_stats, ["ps_name"], ["members", "mean", "variance"])
        .filter("segment_a != segment_b")
        .distinct()
        .selectExpr(
            "ps_name",
            "segment_a",
            "segment_b",
            "members_a",
            "members_b",
            "mean_a",
            "mean_b",
            "mean_b - mean_a AS difference",
            "sqrt(try_divide(variance_a, members_a) + try_divide(variance_b, members_b))"
            " AS std_error",
        )
    )


def compare_segments(history: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Return both arms' values and B's `difference` and `lift` over A per date, test and KPI."""
    group_cols = ["event_date", "ps_name"]
    daily = daily_rows(
        history.select(*group_cols, "time", "segment_id", "segment_name", *kpis)
    )
    values_by_kpi = {
        kpi: {f"value_{arm}": F.col(f"{kpi}_{arm}").cast("double") for arm in "ab"}
        for kpi in kpis
    }
    return (
        _pair_arms(_assign_arms(daily), group_cols, kpis)
        .select(
            *group_cols,
            "segment_a",
            "segment_b",
            explode_variants("kpi", values_by_kpi),
        )
        .selectExpr(
            "*",
            "value_b - value_a AS difference",
            "try_divide(value_b - value_a, value_a) AS lift",
        )
    )
