"""Scratch space for operators that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from crowdgauge.session import spark_settings
from crowdgauge.sources.files import ScratchDir

_SPARK_CONF = {
    # Each pass materializes its result, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows hold entire documents, so batches of thousands of rows can exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory whose materialized tables are deleted on exit.

    Shuffle files are cleaned up after each pass. Tables are stored under `spark.checkpoint.dir`,
    so losing an executor requires recomputing at most one pass.
    """
    with spark_settings(spark, _SPARK_CONF), ScratchDir(spark) as scratch:
        yield scratch
