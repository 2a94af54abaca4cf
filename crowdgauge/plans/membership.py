"""Write and maintain the segment membership tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, PROFILE_ID, SEGMENT, SEGMENT_ATTRIBUTES
from crowdgauge.functions.text import extract_rule_text
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.imported_sql import imported_sql_members, latest_statements
from crowdgauge.operators.membership import (
    build_membership,
    compare_membership,
    membership_turnover,
)
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.tables import BucketedTable, Table, Warehouse, write_table
from crowdgauge.specs import RuleFields

MEMBER_BUCKETS = 64


def store_membership(
    warehouse: Warehouse,
    selected: DataFrame,
    sources: Sources,
    fields: RuleFields = RuleFields(),
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> DataFrame:
    """Overwrite the `membership` table, and overwrite `invalid_rules` with the skipped segments."""
    audiences = Audiences(selected, fields)
    tables = {
        "membership": build_membership(audiences, sources, identity_keys),
        "invalid_rules": audiences.invalid(),
    }
    return warehouse.replace_all(tables)["membership"]


def with_service_sql(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each segment's latest `sql` and replace `rule` with its extracted rule text, if any."""
    joined = selected.join(latest_statements(responses), "segment_id", "left")
    return joined.withColumn(
        "rule", F.coalesce(extract_rule_text(F.col("sql")), "rule")
    )


def store_imported_membership(
    warehouse: Warehouse,
    selected: DataFrame,
    sources: Sources,
    fields: RuleFields = RuleFields(),
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> DataFrame:
    """Like `store_membership`, but evaluate the `sql` from `with_service_sql` instead of rules."""
    statements = selected.select("segment_id", "sql").distinct()
    members, rejected = imported_sql_members(statements, sources, fields, identity_keys)
    enriched = skew_aware_join(
        members, selected.select(*SEGMENT_ATTRIBUTES), ["segment_id"]
    )
    tables = {
        "membership": enriched.select(*identity_keys, *SEGMENT_ATTRIBUTES),
        "invalid_rules": selected.join(rejected.drop("sql"), "segment_id"),
    }
    return warehouse.replace_all(tables)["membership"]


def member_list(warehouse: Warehouse, buckets: int = MEMBER_BUCKETS) -> BucketedTable:
    """Return the table maintained by `refresh_membership`, bucketed by segment."""
    return BucketedTable(
        warehouse.spark, warehouse.path("member_list"), SEGMENT, buckets
    )


def refresh_membership(
    warehouse: Warehouse,
    current: DataFrame,
    run_date: date,
    key: str = PROFILE_ID,
    buckets: int = MEMBER_BUCKETS,
) -> DataFrame:
    """Merge `current` into `member_list` and return each segment's turnover.

    Only buckets containing changed segments are rewritten. Added and removed members are first
    logged to the `run_date` partition of `membership_changes`, so the job can be retried at any
    point without data loss.
    """
    target = member_list(warehouse, buckets)
    changelog = warehouse.dated("membership_changes", "run_date")
    previous = target.read() if target.exists() else current.limit(0)
    diff = materialize(compare_membership(previous, current, key))
    changes = diff.dropna(subset=key).drop("members")
    if run_date in changelog.dates():
        changes = changes.unionByName(
            changelog.read([run_date]).drop("run_date")
        ).distinct()
    changelog.replace_date(run_date, changes)
    changed_buckets = (
        diff.filter("change != 'unchanged'")
        .agg(F.collect_set(target.bucket))
        .first()[0]
    )
    if changed_buckets:
        target.replace_buckets(current, changed_buckets)
    return membership_turnover(diff)


def write_in_steps(
    target: Table, writes: Sequence[tuple[str, DataFrame]], segments: DataFrame
) -> DataFrame:
    """Apply each (mode, DataFrame) write to a membership table and report the counts after it.

    Returns one row per `step` and segment in `segments`, with the row count (`stored_rows`) and
    distinct member count (`members`).
    """
    segment_keys = materialize(segments.select(*SEGMENT).distinct())
    reports = []
    for step, (mode, df) in enumerate(writes, start=1):
        counts = (
            write_table(df, target, mode)
            .groupBy(*SEGMENT)
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct(PROFILE_ID).alias("members"),
            )
        )
        report = segment_keys.join(counts, list(SEGMENT), "left").fillna(
            0, ["stored_rows", "members"]
        )
        # Materialize now, before the next write deletes the files these counts are read from.
        reports.append(
            materialize(report.selectExpr(f"{step} AS step", f"'{mode}' AS mode", "*"))
        )
    return union_all(reports)
