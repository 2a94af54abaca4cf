"""Select the catalog segments to track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT, SEGMENT_ATTRIBUTES
from crowdgauge.functions.text import name_matches
from crowdgauge.operators.frames import first_per_key
from crowdgauge.specs import SegmentFilter


def resolve_parent_id(catalog: DataFrame) -> DataFrame:
    """Return each segment and its rule, with `ps_id` resolved to the parent id used by profiles."""
    parent_id_sql = "IF(v5_flag = 1, root_folder, ps_id) AS ps_id"
    return catalog.selectExpr(parent_id_sql, *SEGMENT_ATTRIBUTES, "rule")


def filter_segments(catalog: DataFrame, selection: SegmentFilter) -> DataFrame:
    """Return one row per named, non-empty segment that has a rule and matches `selection`."""
    filtered = resolve_parent_id(catalog).filter(
        F.col("v5_flag").isin(*selection.generations)
        & (F.col("segment_population") > 0)
        & (F.length("rule") >= selection.min_rule_length)
    )
    for name, pattern in selection.patterns.items():
        filtered = filtered.filter(name_matches(name, pattern))
    tie_break_cols = [name for name in filtered.columns if name not in SEGMENT]
    return first_per_key(filtered, SEGMENT, tie_break_cols)


def segments_in_folder(segments: DataFrame, folder_name: str) -> DataFrame:
    """Return the parent id, segment id and rule of segments that exactly match `folder_name`."""
    return segments.filter(F.col("folder_name") == folder_name).select(
        "ps_id", "segment_id", "rule"
    )


def segment_dimension(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the segment attributes for the KPI table, renaming `rule` to `segment_query`."""
    return segments.select(
        *SEGMENT_ATTRIBUTES, F.col("rule").alias("segment_query"), *extra_cols
    )
