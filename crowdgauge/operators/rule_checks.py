"""Evaluate rules on current profiles to validate catalog populations and measure the impact of edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, PROFILE_ID
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.frames import first_per_key
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import RuleFields


def population_check(
    v4_segments: DataFrame,
    sources: Sources,
    fields: RuleFields = RuleFields(),
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> DataFrame:
    """Compare each segment's `reported` population with the records `counted` by its rule.

    `drift` is the difference relative to the reported population. Invalid rules have a null count.
    """
    audiences = Audiences(
        v4_segments.selectExpr(
            "id AS segment_id", "ps_id", "coalesce(population, 0) AS reported", "rule"
        ),
        fields,
    )
    by_audience = audiences.members(
        sources["profiles"], sources, identity_keys
    ).groupBy("audience_id")
    return (
        audiences.segments.join(by_audience.count(), "audience_id", "left")
        .withColumn(
            "counted", F.expr("IF(audience_id IS NULL, NULL, coalesce(count, 0))")
        )
        .selectExpr(
            "segment_id",
            "ps_id",
            "reported",
            "counted",
            "counted - reported AS difference",
            "try_divide(counted - reported, reported) AS drift",
        )
    )


def find_former_rules(v4_segments: DataFrame, history: DataFrame) -> DataFrame:
    """Return each edited segment with its most recent former rule and when that was last used."""
    historical_rules = history.groupBy(
        "segment_id", F.col("segment_query").alias("former_rule")
    ).agg(F.max("time").alias("last_used"))
    edited_segments = (
        v4_segments.selectExpr("id AS segment_id", "ps_id", "rule")
        .join(historical_rules, "segment_id")
        .filter("rule != former_rule")
    )
    return first_per_key(
        edited_segments, ["segment_id"], [F.desc("last_used"), "former_rule"]
    )


def rule_change_impact(
    edits: DataFrame,
    sources: Sources,
    fields: RuleFields = RuleFields(),
    key: str = PROFILE_ID,
) -> DataFrame:
    """Count the members each segment `kept`, `gained` and `lost` in an applied or proposed edit.

    `edits` has one row per `segment_id`, with its `ps_id`, `rule` and `former_rule`. Its other
    columns are passed through.
    """
    passthrough_cols = [name for name in edits.columns if name not in ("ps_id", "rule")]
    unpivot_sql = "stack(2, true, rule, false, former_rule) AS (is_current, rule)"
    audiences = Audiences(
        edits.selectExpr(*passthrough_cols, "ps_id", unpivot_sql), fields
    )
    members = audiences.members(
        sources["profiles"].dropna(subset=key), sources, [key, "ps_id"]
    )
    impact = (
        audiences.per_segment(
            members, ["segment_id", "is_current"], sources["profiles"]
        )
        .groupBy("segment_id", key)
        .agg(
            F.expr("bool_or(is_current) AS now"),
            F.expr("bool_or(NOT is_current) AS before"),
        )
        .groupBy("segment_id")
        .agg(
            F.expr("count_if(now AND before) AS kept"),
            F.expr("count_if(NOT before) AS gained"),
            F.expr("count_if(NOT now) AS lost"),
        )
    )
    edited_segments = audiences.segments.filter("is_current").select(*passthrough_cols)
    return edited_segments.join(impact, "segment_id", "left").fillna(
        0, ["kept", "gained", "lost"]
    )
