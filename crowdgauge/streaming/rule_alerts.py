"""Emit an alert as soon as the service returns different SQL for a segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.frames import first_per_key
from crowdgauge.operators.rule_changes import rule_alerts, rule_texts
from crowdgauge.sources.files import materialize
from crowdgauge.sources.tables import Warehouse
from crowdgauge.streaming.runner import foreach_batch_writer, run_available_now
from crowdgauge.streaming.sinks import BatchLog, UpsertTable

ALERTS_SCHEMA = (
    "response_id bigint, request_id string, fetched_at timestamp, old_query string, "
    "new_query string"
)


def stream_rule_alerts(
    warehouse: Warehouse, responses: DataFrame, name: str = "rule_alerts"
) -> BatchLog:
    """Append an alert to the log `name` whenever the rule text for a request ID changes.

    Responses must arrive in fetch order. The latest rule texts are stored in the table
    `<name>_last_seen`. Each batch reads that table as of the previous batch, so a replay overwrites
    its earlier output with the same alerts.
    """
    rules = rule_texts(responses).dropna(subset="segment_query")
    alerts = BatchLog(warehouse.spark, warehouse.path(name), ALERTS_SCHEMA)
    last_seen = UpsertTable(
        warehouse.spark,
        warehouse.path(f"{name}_last_seen"),
        rules.schema.toDDL(),
        ["request_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rule_history = batch_df = materialize(batch_df)
        if not last_seen.is_new(before=batch_id):
            previous = last_seen.read(before=batch_id).join(
                batch_df, "request_id", "left_semi"
            )
            rule_history = previous.unionByName(batch_df)
        alerts.write(rule_alerts(rule_history), batch_id)
        newest_first = [F.desc("fetched_at"), F.desc("response_id")]
        last_seen.upsert(
            first_per_key(rule_history, ["request_id"], newest_first), batch_id
        )
        last_seen.compact()

    run_available_now(warehouse, {name: foreach_batch_writer(rules, process_batch)})
    return alerts
