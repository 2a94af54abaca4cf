"""Prepare output tables for a dashboard tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from crowdgauge.errors import SettingsError, require_columns
from crowdgauge.functions.dates import TIME_TYPES, epoch_seconds, utc_timestamp
from crowdgauge.functions.numbers import read_amount
from crowdgauge.functions.text import quote_identifier
from crowdgauge.operators.frames import union_all
from crowdgauge.sources.inputs import Sources, resolve_table
from crowdgauge.specs import ColumnTypes, Relation

_EPOCH_SECONDS_RANGE = -62_135_596_800, 253_402_300_799
_TYPE_NAMES = {"string": "text", "double": "float"}


def _cast_reporting_column(field: StructField, target_type: str | None) -> Column:
    column = F.col(quote_identifier(field.name))
    data_type = field.dataType
    if isinstance(data_type, ArrayType | MapType | StructType):
        column = F.to_json(column)
        data_type = StringType()
    if target_type == "timestamp" and isinstance(data_type, NumericType):
        column = F.timestamp_seconds(
            F.when(column.between(*_EPOCH_SECONDS_RANGE), column)
        )
    elif target_type == "timestamp":
        column = utc_timestamp(column, data_type)
    elif target_type in ("double", "bigint") and isinstance(data_type, TIME_TYPES):
        column = epoch_seconds(column, data_type).cast(target_type)
    elif target_type == "double" and isinstance(field.dataType, StringType):
        column = read_amount(field.name)
    elif target_type:
        column = column.try_cast(target_type)
    return column.alias(field.name)


def cast_for_reporting(df: DataFrame, types: ColumnTypes = ColumnTypes()) -> DataFrame:
    """Cast columns to their configured types and serialize nested values as JSON.

    Dates become midnight UTC when cast to a timestamp and epoch seconds when cast to a number.
    Strings cast to double are parsed as amounts. Values that cannot be cast become null.
    """
    return df.select(
        *(
            _cast_reporting_column(field, types.spark_type(field.name))
            for field in df.schema
        )
    )


def describe_columns(
    table_name: str, source: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each published column's `reporting_type` and its row, null and failed-cast counts."""
    non_null_counts = f"array({', '.join(f'count({quote_identifier(column)})' for column in published.columns)})"
    count_dfs = [
        df.selectExpr(
            f"{is_published} AS is_published",
            "count(*) AS rows",
            f"{non_null_counts} filled",
        )
        for df, is_published in ((source, False), (published, True))
    ]
    column_index = F.col("place")
    reporting_types = [_TYPE_NAMES.get(dtype, dtype) for _, dtype in published.dtypes]
    return (
        union_all(count_dfs)
        .selectExpr("is_published", "rows", "posexplode(filled) AS (place, filled)")
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(published.columns), column_index).alias("column_name"),
            F.get(F.lit(reporting_types), column_index).alias("reporting_type"),
        )
        .agg(
            F.expr("sum(IF(is_published, rows, 0)) AS row_count"),
            F.expr("sum(IF(is_published, rows - filled, 0)) AS null_count"),
            F.expr("sum(IF(is_published, -filled, filled)) AS lost_count"),
        )
    )


def join_relations(
    tables: Sources, base_table: str, relations: Sequence[Relation]
) -> DataFrame:
    """Left join `base_table` to each related table in order.

    Each relation must start from the base table or an already joined table. Columns of a related
    table `t` are renamed to `t_<column>` and are null for unmatched rows.
    """
    joined = resolve_table(tables, base_table)
    prefixes = {base_table: ""}
    for relation in relations:
        related = resolve_table(tables, relation.to_table)
        require_columns(
            resolve_table(tables, relation.table), [relation.key], relation.table
        )
        require_columns(related, [relation.to_key], relation.to_table)
        if relation.table not in prefixes:
            raise SettingsError(
                f"no earlier relation leads from {base_table} to {relation.table}"
            )
        if relation.to_table in prefixes:
            raise SettingsError(f"{relation.to_table} would be joined twice")
        prefix = prefixes[relation.to_table] = f"{relation.to_table}_"
        join_key = F.col(quote_identifier(prefixes[relation.table] + relation.key))
        joined = joined.join(
            related.toDF(*(prefix + name for name in related.columns)),
            join_key == F.col(quote_identifier(prefix + relation.to_key)),
            "left",
        )
    return joined
