"""Read input tables by name, from files or from the session catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError, blame
from crowdgauge.sources import files
from crowdgauge.sources.schemas import BATCH_SCHEMAS, OPTIONAL_INPUTS, STREAM_SCHEMAS


class Sources(Protocol):
    """A lookup from table name to DataFrame, such as an `Inputs` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def resolve_table(tables: Sources, name: str) -> DataFrame:
    """Look up a configured table by name, raising `SettingsError` if it does not exist."""
    try:
        return tables[name]
    except KeyError:
        raise SettingsError(f"there is no table named {name}") from None


@dataclass(frozen=True)
class Location:
    """The location of an input: a catalog `table`, or a `path` in any format Spark reads."""

    table: str | None = None
    path: str | None = None
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.table is None) == (self.path is None):
            raise SettingsError("an input needs either a table or a path")


class Inputs:
    """Reads each input from `<folder>/<name>.parquet`, unless overridden in `locations`.

    A name of the form `database.table` is looked up in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, Location] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            with blame(f"input {name}"):
                self._opened[name] = self._read(name)
        return self._opened[name]

    def stream(
        self, name: str, schema: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the input as a stream. Files are read oldest first, with an explicit schema."""
        location = self._locate(name)
        reader = self.spark.readStream.options(**location.options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if location.table:
            return reader.table(location.table)
        schema = location.schema or schema or STREAM_SCHEMAS.get(name)
        if schema is None:
            raise SettingsError(f"input {name} needs a schema to be read as a stream")
        path = location.path
        if files.is_file(self.spark, path):
            # The file stream source requires a directory or glob, so wrap the file name in a glob.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return reader.load(path, location.format, schema)

    def _locate(self, name: str) -> Location:
        if name in self._locations:
            return self._locations[name]
        if "." in name:
            return Location(table=name)
        if self._folder is None:
            raise SettingsError(f"no location is set for input {name}")
        return Location(path=f"{self._folder}/{name}.parquet")

    def _is_absent(self, name: str) -> bool:
        if name in self._locations:
            return False
        return self._folder is None or not files.exists(
            self.spark, self._locate(name).path
        )

    def _read(self, name: str) -> DataFrame:
        if name in OPTIONAL_INPUTS and self._is_absent(name):
            return empty_frame(self.spark, BATCH_SCHEMAS[name])
        location = self._locate(name)
        reader = self.spark.read.options(**location.options)
        if location.table:
            return reader.table(location.table)
        schema = location.schema or BATCH_SCHEMAS.get(name)
        return reader.load(location.path, location.format, schema)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
