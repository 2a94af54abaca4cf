"""Run streaming queries until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crowdgauge.errors import blame
from crowdgauge.sources.files import ScratchDir
from crowdgauge.sources.tables import Warehouse


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` on each batch, then cleans up its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(
    warehouse: Warehouse, writers: Mapping[str, DataStreamWriter]
) -> list[StreamingQuery]:
    """Run the queries concurrently with the `availableNow` trigger and separate checkpoints."""
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", warehouse.path(f"{name}_checkpoint")
            )
            with blame(f"stream {name}"):
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries
