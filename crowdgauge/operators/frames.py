"""Shared DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops adaptive query execution from coalescing partitions that are
    small in bytes but about to fan out.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles only its local first row for a key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def explode_variants(
    label: str, variants: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Return a generator column that explodes each row into one row per variant.

    Each row has the variant's name in the column `label` and its values in the other columns.
    """

    def to_column(name: str, value: Column | str) -> Column:
        return (F.col(value) if isinstance(value, str) else value).alias(name)

    structs = [
        F.struct(
            F.lit(variant).alias(label),
            *(to_column(*entry) for entry in values.items()),
        )
        for variant, values in variants.items()
    ]
    return F.inline(F.array(*structs))


def fill_missing_dates(
    sparse: DataFrame, groups: DataFrame, date_col: str, dates: Column
) -> DataFrame:
    """Expand each row of `groups` to every date in the array `dates`, zero-filling `sparse`.

    The other columns of `sparse` are summed per group and date. Missing dates are generated after
    the shuffle, and the result is partitioned by group, so a running total needs no extra shuffle.
    """
    keys = groups.columns
    measures = [name for name in sparse.columns if name not in (*keys, date_col)]
    row_dates = F.when(F.col(date_col).isNull(), dates).otherwise(F.array(date_col))
    return (
        union_all([sparse, groups])
        .repartition(shuffle_partitions(sparse), *keys)
        .withColumn(date_col, F.explode(row_dates))
        .groupBy(*keys, date_col)
        .agg({name: "sum" for name in measures})
        .selectExpr(
            *keys,
            date_col,
            *(f"coalesce(`sum({name})`, 0) AS {name}" for name in measures),
        )
    )
