"""Catalog reports: summary counts, data quality issues and changes between scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.rules import read_json_rules
from crowdgauge.operators.folders import is_segment
from crowdgauge.operators.frames import union_all
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.responses import parse_elements, usable_responses
from crowdgauge.specs import RuleFields


def account_summary(catalog: DataFrame) -> DataFrame:
    """Roll up parent, folder and segment counts and populations at three levels.

    The levels are `generation`, `parent` and `folder`. Each parent and segment contributes its
    population once per group. Segments overlap, so their sum counts memberships, not people.
    """
    group_cols = ["level", "v5_flag", "group_parent", "group_folder"]
    levels_sql = """stack(3, 'generation', NULL, NULL, 'parent', ps_id, NULL,
                         'folder', ps_id, folder_id) AS (level, group_parent, group_folder)"""
    entities_sql = """stack(3, 'parent', ps_id, ps_population, 'folder', folder_id, NULL,
                         'segment', segment_id, segment_population) AS (thing, id, population)"""
    return (
        catalog.selectExpr("*", levels_sql)
        .selectExpr(*group_cols, entities_sql)
        .groupBy(*group_cols, "thing", "id")
        .agg(F.max("population").alias("population"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(thing = 'parent') AS parents"),
            F.expr("count_if(thing = 'folder') AS folders"),
            F.expr("count_if(thing = 'segment') AS segments"),
            F.expr("sum(population) FILTER (WHERE thing = 'parent') AS ps_population"),
            F.expr(
                "sum(population) FILTER (WHERE thing = 'segment') AS segment_population"
            ),
        )
        .withColumnsRenamed({"group_parent": "ps_id", "group_folder": "folder_id"})
    )


def catalog_changes(responses: DataFrame) -> DataFrame:
    """Diff each parent's v4 segments between its first and last usable response.

    `change` is `added` or `removed`, with the segment name as the value, or the modified field:
    `name`, `folder` or `rule`.
    """
    response_sql = "struct(fetched_at, response_id, items)"
    snapshots = (
        usable_responses(responses, ["v4_segments"])
        .groupBy("kind", "request_id")
        .agg(
            F.expr(f"min({response_sql}).items AS first"),
            F.expr(f"max({response_sql}).items AS last"),
        )
        .filter("first != last")
        .selectExpr(
            "kind",
            "request_id",
            "stack(2, false, first, true, last) AS (is_new, items)",
        )
    )
    state_sql = "struct(position, name, CAST(folder_id AS string) AS folder, rule)"
    changes_sql = """stack(3,
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'name' END,
            old.name, new.name,
        'folder', old.folder, new.folder,
        'rule', old.rule, new.rule) AS (change, old_value, new_value)"""
    return (
        parse_elements(snapshots)
        .filter("id IS NOT NULL")
        .groupBy("request_id", F.col("id").alias("segment_id"))
        .agg(
            F.expr(f"min({state_sql}) FILTER (WHERE NOT is_new) AS old"),
            F.expr(f"min({state_sql}) FILTER (WHERE is_new) AS new"),
        )
        .selectExpr("*", "old IS NOT NULL AND new IS NOT NULL AS kept", changes_sql)
        .filter(
            "IF(kept, old_value IS DISTINCT FROM new_value, change IN ('added', 'removed'))"
        )
        .drop("old", "new", "kept")
    )


def _find_unreferenced(
    entities: DataFrame, segments: DataFrame, foreign_key: str, issue: str
) -> DataFrame:
    referenced_ids = segments.select(F.col(foreign_key).alias("id")).distinct()
    return entities.join(referenced_ids, "id", "left_anti").select(
        F.lit(issue).alias("issue"), "id", "name"
    )


def catalog_audit(exports: Sources, fields: RuleFields = RuleFields()) -> DataFrame:
    """Report records the catalog build silently drops or overrides, as `issue`, `id`, `name`."""
    segments = exports["v4_segments"]
    folder_ids = exports["v4_folders"].selectExpr("id AS segment_folder_id")
    orphaned_segments = segments.join(folder_ids, "segment_folder_id", "left_anti")
    invalid_segments = read_json_rules(segments, fields).filter("parsed IS NULL")
    mismatch_sql = ", ".join(
        f"IF({name} <=> attributes.{name}, NULL, '{name}_differs')"
        for name in ("name", "population", "rule")
    )
    mismatches = (
        segments.join(exports["v5_entities"].filter(is_segment()), "id")
        .selectExpr(f"explode(array({mismatch_sql})) AS issue", "id", "name")
        .filter("issue IS NOT NULL")
        .distinct()
    )
    return union_all(
        [
            _find_unreferenced(
                exports["v4_parents"], segments, "ps_id", "empty_parent"
            ),
            _find_unreferenced(
                exports["v4_folders"], segments, "segment_folder_id", "empty_folder"
            ),
            orphaned_segments.selectExpr("'no_folder' AS issue", "id", "name"),
            invalid_segments.selectExpr("'invalid_rule' AS issue", "id", "name"),
            mismatches,
        ]
    )
