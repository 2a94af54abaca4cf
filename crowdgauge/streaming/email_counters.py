"""Maintain per-profile email counters from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID
from crowdgauge.sources.files import materialize
from crowdgauge.sources.tables import Warehouse
from crowdgauge.streaming.runner import foreach_batch_writer, run_available_now
from crowdgauge.streaming.sinks import UpsertTable

COUNTERS = {"send": "email_sends", "open": "email_opens", "click": "email_clicks"}

_DEDUP_SALT_BUCKETS = 64


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the batch where it first appears.

    The first pass is salted by input partition ID, so that a heavily duplicated event does not
    skew the shuffle by sending every copy to one task.
    """
    salted = events.withColumn(
        "lane", F.spark_partition_id() % _DEDUP_SALT_BUCKETS
    ).dropDuplicates()
    return salted.drop("lane").dropDuplicates()


def _aggregate_per_profile(counters: DataFrame) -> DataFrame:
    return counters.groupBy(PROFILE_ID).agg(
        *(F.sum(name).alias(name) for name in COUNTERS.values()),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def stream_email_counters(
    warehouse: Warehouse, emails: DataFrame, name: str = "email_counters"
) -> UpsertTable:
    """Upsert per-profile sends, opens, clicks and first/last event times into the table `name`.

    Duplicates are dropped no matter how late they arrive, so every distinct event stays in the
    state store. Use the RocksDB state store for this job, as `build_session` does.
    """
    events = (
        emails.select(PROFILE_ID, "time", "event_type", "campaign")
        .dropna(subset=[PROFILE_ID, "time"])
        .filter(F.col("event_type").isin(*COUNTERS))
    )
    increments = deduplicate_events(events).selectExpr(
        PROFILE_ID,
        *(
            f"bigint(event_type = '{kind}') AS {counter}"
            for kind, counter in COUNTERS.items()
        ),
        "time AS first_time",
        "time AS last_time",
    )
    schema = increments.schema.toDDL()
    table = UpsertTable(warehouse.spark, warehouse.path(name), schema, [PROFILE_ID])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = _aggregate_per_profile(batch_df)
        if not table.is_new(before=batch_id):
            updates = materialize(updates)
            previous = table.read(before=batch_id).join(
                updates, PROFILE_ID, "left_semi"
            )
            updates = _aggregate_per_profile(previous.unionByName(updates))
        table.upsert(updates, batch_id)
        table.compact()

    run_available_now(
        warehouse, {name: foreach_batch_writer(increments, process_batch)}
    )
    return table
