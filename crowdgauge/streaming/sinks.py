"""Parquet sinks for `foreachBatch` whose write cost scales with batch size, not table size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.operators.frames import first_per_key
from crowdgauge.sources import files
from crowdgauge.sources.inputs import empty_frame

COMPACT_EVERY = 20


class BatchLog:
    """A log partitioned by batch ID. Replays overwrite; reads skip uncommitted batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` to the batch's partition and read it back."""
        batch_path = f"{self._path}/batch={batch_id}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(batch_path)
        return self._spark.read.schema(self._schema).parquet(batch_path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below `before`."""
        markers = files.glob(self._spark, f"{self._path}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the `batch` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = f"{self._schema}, batch bigint"
        if not batch_ids:
            return empty_frame(self._spark, schema)
        reader = self._spark.read.option("basePath", self._path).schema(schema)
        return reader.parquet(
            *(f"{self._path}/batch={batch_id}" for batch_id in batch_ids)
        )


class UpsertTable:
    """A merge-on-read table that resolves each key to its row from the latest batch.

    Each batch writes only changed rows. `compact` periodically merges them into a new base
    snapshot, which bounds the number of directories per read. Data is never updated in place.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._bases = BatchLog(spark, f"{path}/bases", schema)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must have one row per key, and read back the written rows."""
        return self._changes.write(df, batch_id)

    def is_new(self, before: int | None = None) -> bool:
        """Return whether no batch is committed, considering only IDs below `before` if given."""
        return not any(self._pieces(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state as of the start of batch `before`."""
        base_ids, change_ids = self._pieces(before)
        df = self._bases.read(base_ids).unionByName(self._changes.read(change_ids))
        if len(base_ids) + len(change_ids) > 1:
            df = first_per_key(df, self._keys, [F.desc("batch")])
        return df.drop("batch")

    def compact(self, keep: Column | str = "true") -> None:
        """Write a new base snapshot of the rows matching `keep` every `COMPACT_EVERY` batches."""
        _, change_ids = self._pieces(None)
        if len(change_ids) >= COMPACT_EVERY:
            self._bases.write(self.read().filter(keep), change_ids[-1])

    def _pieces(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest base snapshot, if any, and of subsequent changes."""
        base_ids = self._bases.batches(before)[-1:]
        change_ids = self._changes.batches(before)
        return base_ids, [i for i in change_ids if not base_ids or i > base_ids[0]]
