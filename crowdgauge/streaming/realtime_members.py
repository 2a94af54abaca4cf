"""Incrementally update realtime segment membership as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID
from crowdgauge.operators.audiences import Audiences, event_counts
from crowdgauge.sources.files import ScratchDir, materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.tables import Warehouse
from crowdgauge.specs import RuleFields
from crowdgauge.streaming.runner import foreach_batch_writer, run_available_now
from crowdgauge.streaming.sinks import UpsertTable

MEMBER_STATUS_SCHEMA = (
    "segment_id bigint, profile_id string, ps_id bigint, is_member boolean"
)

_BEFORE_ANY_EVENT = -1


def stream_realtime_members(
    warehouse: Warehouse,
    v4_segments: DataFrame,
    profiles: DataFrame,
    streams: Sources,
    fields: RuleFields = RuleFields(),
    name: str = "realtime_members",
) -> DataFrame:
    """Update the table `name` and return its current members: `segment_id`, profile ID and `ps_id`.

    The table is seeded with the profiles that match a rule with zero events. The stream maintains
    per-profile event counts. Each batch re-evaluates only count-based rules, only for profiles
    whose counts changed, and writes only membership changes. Segments and profiles are assumed to
    be static; if they change, restart under a new table name.
    """
    segments = v4_segments.filter("realtime").selectExpr(
        "id AS segment_id", "ps_id", "rule"
    )
    valid_profiles = profiles.dropna(subset=PROFILE_ID)
    member_keys = ["segment_id", PROFILE_ID]
    table = UpsertTable(
        warehouse.spark, warehouse.path(name), MEMBER_STATUS_SCHEMA, member_keys
    )

    def evaluate_membership(updates: DataFrame | None) -> DataFrame:
        per_profile = (
            audiences.verdicts(
                valid_profiles, updates, [PROFILE_ID, "ps_id"], updates is not None
            )
            .groupBy("audience_id", PROFILE_ID, "ps_id")
            .agg(F.bool_or("is_member").alias("is_member"))
        )
        return audiences.per_segment(
            per_profile, ["segment_id", "ps_id"], valid_profiles
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        previous = table.read(before=batch_id).join(batch_df, PROFILE_ID, "left_semi")
        previous = previous.selectExpr(*member_keys, "is_member AS was_member")
        joined = evaluate_membership(batch_df).join(previous, member_keys, "left")
        changes = joined.filter("is_member != coalesce(was_member, false)")
        table.upsert(changes.drop("was_member"), batch_id)
        table.compact(keep="is_member")

    counts = event_counts(
        {field: streams[s] for field, s in fields.counts.items()}, PROFILE_ID
    )
    with ScratchDir(warehouse.spark):
        audiences = Audiences(segments, fields)
        if table.is_new():
            table.upsert(
                evaluate_membership(None).filter("is_member"), _BEFORE_ANY_EVENT
            )
        run_available_now(
            warehouse,
            {name: foreach_batch_writer(counts, process_batch).outputMode("update")},
        )
    return table.read().filter("is_member").drop("is_member")
