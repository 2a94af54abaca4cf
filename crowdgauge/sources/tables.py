"""Parquet output tables, written so that an interrupted job can be safely rerun."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.functions.text import quote_identifier
from crowdgauge.parallel import run_concurrently
from crowdgauge.sources import files
from crowdgauge.specs import require_identifier

# Names reserved for the daily job, so that user-named tables cannot overwrite its output.
DAILY_TABLES = ("catalog", "membership", "history")


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Dynamically overwrite partitions. Spark stages the files and swaps them in on commit."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def _truncate_partition(like: DataFrame, path: str, column: str, value: object) -> None:
    like.drop(column).limit(0).write.mode("overwrite").parquet(
        f"{path}/{column}={value}"
    )


def _overwrite_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite a single partition with `df`, truncating it if `df` is empty."""
    partition_path = f"{path}/{column}={value}"
    previous_file = files.first_file(df.sparkSession, partition_path)
    _overwrite_partitions(df.withColumn(column, F.lit(value)), path, column)
    # Dynamic overwrite is a no-op on empty input. Check the files first to avoid recomputing `df`.
    if (
        files.first_file(df.sparkSession, partition_path) == previous_file
        and df.isEmpty()
    ):
        _truncate_partition(df, path, column, value)


class Table:
    """A table that is overwritten in full and keeps its existing data if the write fails.

    A static overwrite deletes the old data before computing the new. To use Spark's staged dynamic
    partition overwrite instead, all rows are stored in the single partition `edition=current`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.current = f"{path}/edition=current"

    def exists(self) -> bool:
        return files.exists(self.spark, self.current)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may derive from this table."""
        _overwrite_partition(df, self.path, "edition", "current")
        return self.spark.read.schema(df.schema).parquet(self.current)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the full table."""
        df.write.mode("append").parquet(self.current)
        return self.read()


def write_table(df: DataFrame, target: Table, mode: str = "replace") -> DataFrame:
    """Write `df` to `target` in `replace`, `append` or `empty` (schema-only overwrite) mode."""
    if mode == "append":
        return target.append(df)
    if mode in ("replace", "empty"):
        return target.replace(df if mode == "replace" else df.limit(0))
    raise SettingsError(f"unknown write mode {mode!r}; use replace, append or empty")


class DatePartitionedTable:
    """A table partitioned by date, so that each date can be read or overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, column: str = "event_date"
    ) -> None:
        self.spark = spark
        self.path = path
        self.column = column

    def dates(self) -> list[date]:
        """Return the sorted partition dates, using only the directory names."""
        partition_paths = files.glob(self.spark, f"{self.path}/{self.column}=*")
        return sorted(
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Columns missing from a partition are null."""
        reader = self.spark.read.options(basePath=self.path, mergeSchema="true")
        if dates is None:
            df = reader.parquet(self.path)
        else:
            df = reader.parquet(*(f"{self.path}/{self.column}={day}" for day in dates))
        return df.select(
            self.column, *(name for name in df.columns if name != self.column)
        )

    def read_like(self, template: DataFrame) -> DataFrame:
        """Read the table with the schema of `template`. A missing table is read as empty."""
        if not files.exists(self.spark, self.path):
            return template.limit(0)
        return (
            self.spark.read.schema(template.schema)
            .parquet(self.path)
            .select(*template.columns)
        )

    def replace_date(self, day: date, df: DataFrame) -> DataFrame:
        """Overwrite the partition for `day` with `df` and read it back."""
        _overwrite_partition(df, self.path, self.column, day)
        dated_df = df.withColumn(self.column, F.lit(day))
        reader = self.spark.read.option("basePath", self.path).schema(dated_df.schema)
        return reader.parquet(f"{self.path}/{self.column}={day}").select(
            *dated_df.columns
        )

    def empty_date(self, day: date, like: DataFrame) -> None:
        """Truncate the partition for `day`, leaving it with the schema of `like`."""
        _truncate_partition(like, self.path, self.column, day)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        # Rebalance to write one file per small partition while splitting large ones across tasks.
        _overwrite_partitions(df.hint("rebalance", self.column), self.path, self.column)


class BucketedTable:
    """A table hash-partitioned on key columns, so that updates rewrite only affected buckets."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], num_buckets: int
    ) -> None:
        self.spark = spark
        # Bucket assignment depends on the bucket count, so include the count in the path.
        self.path = f"{path}_{num_buckets}"
        self.bucket: Column = F.pmod(F.xxhash64(*keys), num_buckets)

    def exists(self) -> bool:
        return bool(files.glob(self.spark, f"{self.path}/bucket=*"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("bucket")

    def replace_buckets(self, df: DataFrame, buckets: Collection[int]) -> None:
        """Overwrite only the given buckets from `df`, truncating any that receive no rows."""

        def first_files() -> list[str | None]:
            return [
                files.first_file(self.spark, f"{self.path}/bucket={n}") for n in buckets
            ]

        df = df.withColumn("bucket", self.bucket).filter(
            F.col("bucket").isin(list(buckets))
        )
        old_files = first_files()
        _overwrite_partitions(df.hint("rebalance", "bucket"), self.path, "bucket")
        stale = (
            n
            for n, old, new in zip(buckets, old_files, first_files())
            if old and old == new
        )
        truncate_bucket = partial(_truncate_partition, df, self.path, "bucket")
        run_concurrently(
            self.spark, *(partial(truncate_bucket, bucket) for bucket in stale)
        )


class Warehouse:
    """A directory of output tables that share a name prefix."""

    def __init__(
        self, spark: SparkSession, location: str, prefix: str = "audience"
    ) -> None:
        if not location:
            raise SettingsError("an output location is needed")
        if re.search(r"[*?\[\]{}\\]", str(location)):
            raise SettingsError(
                f"Spark would read the output location {location} as a pattern"
            )
        require_identifier(prefix, "table prefix")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.prefix = prefix

    def path(self, name: str) -> str:
        require_identifier(name, "table name")
        return f"{self.location}/{self.prefix}_{name}"

    @staticmethod
    def require_unreserved(names: Iterable[str]) -> None:
        """Reject table names that are reserved for the daily job."""
        for name in names:
            if name.lower() in DAILY_TABLES:
                raise SettingsError(
                    f"the name {name} is taken by a table of the daily job"
                )

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def dated(self, name: str, column: str = "event_date") -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name), column)

    @property
    def history(self) -> DatePartitionedTable:
        """The history table, with one snapshot per tracked segment and date."""
        return self.dated("history")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back."""
        writes = (partial(self.table(name).replace, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def register(self, database: str, names: Iterable[str]) -> None:
        """Register stored tables as SQL views named `<database>.<prefix>_<name>`."""
        for name in names:
            table = self.table(name)
            data_path = table.current if table.exists() else table.path
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{self.prefix}_{name} AS "
                f"SELECT * FROM parquet.{quote_identifier(data_path)} WITH (mergeSchema = 'true')"
            )
