"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge.operators.skew import ROWS_PER_TASK_CONF
from crowdgauge.queries.plain_sql import load_plain_sql
from crowdgauge.session import spark_settings

LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_TASK_CONF: 5}

PROFILES_SCHEMA = (
    "profile_id string, alt_id string, ps_id bigint, tier string, area string, score int, "
    "age int, bucket int, interests array<string>"
)
MEMBERSHIPS_SCHEMA = (
    "profile_id string, alt_id string, ps_name string, ps_population bigint, v5_flag int, "
    "folder_name string, segment_id bigint, segment_name string, segment_population bigint"
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame using the active SparkSession."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_memberships_df(
    segments: Mapping[int, Iterable[str | None]], parent: str = "P"
) -> DataFrame:
    """Build a memberships DataFrame for one parent from a mapping of segment ID to profile IDs."""
    rows = [
        (parent, segment_id, profile_id)
        for segment_id, ids in segments.items()
        for profile_id in ids
    ]
    return table("ps_name string, segment_id bigint, profile_id string", *rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with untruncated scan metadata."""
    with spark_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
    return plan.getvalue()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [float if isinstance(value, float) else value for value in row]
    )
    floats = [value for value in row if isinstance(value, float)]
    return non_float_key, [math.inf if math.isnan(value) else value for value in floats]


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            )
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as deterministically sorted tuples, with UTC timestamps."""
    return sorted(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    database = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        database.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return database


def run_reference_sql(name: str, data_dir: str | Path) -> list[tuple]:
    """Run the reference SQL query `name` in DuckDB and return its rows."""
    with open_database(data_dir) as database:
        return database.sql(load_plain_sql(name)).fetchall()


def assert_matches_sql(df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the reference SQL query `name`."""
    with open_database(data_dir) as database:
        expected = database.sql(load_plain_sql(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(df, expected.fetchall())
