"""Append KPI runs to the date-partitioned history table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdgauge.plans.history import append_snapshots
from crowdgauge.sources.inputs import empty_frame
from crowdgauge.sources.tables import Warehouse
from crowdgauge.streaming.runner import foreach_batch_writer, run_available_now


def stream_snapshots(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Flag query changes in a stream of runs, append them to the history table and return it.

    Runs must arrive complete and in order; a batch may contain any number of them. The history
    table is the only state: each batch is compared with the preceding date partition.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_snapshots(warehouse.history, batch_df)

    run_available_now(warehouse, {"history": foreach_batch_writer(runs, process_batch)})
    history_schema = f"{runs.schema.toDDL()}, query_change int, date_unixtime double"
    return warehouse.history.read_like(empty_frame(warehouse.spark, history_schema))
