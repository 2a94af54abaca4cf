"""Skew-aware joins and windows that stay parallel when one key holds a large share of the rows.

Adaptive query execution (AQE) never splits a window partition. It splits a skewed join only if both
sides come directly from a shuffle, which a freshly aggregated side does not, and it considers input
size rather than join fan-out. These helpers cover the remaining cases. They affect only
partitioning, never results.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.frames import first_per_key, shuffle_partitions
from crowdgauge.sources.files import materialize

# Session config for the target number of joined rows a task produces for a single key.
ROWS_PER_TASK_CONF = "spark.crowdgauge.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Salt buckets are assigned to tasks by hash, so keep them smaller than a task to balance the load.
_PARTS_PER_TASK = 4

# Rows that share a key compress well, so file size can understate the row count.
_COMPRESSION_MARGIN = 8

# Plan nodes that can emit any number of rows, which Spark's size estimate does not account for.
_UNKNOWN_SIZE_NODE_PATTERN = re.compile(
    r"^[ :+-]*(Generate|\w*Map\w+|\w*UDTF)\b", re.MULTILINE
)


def _estimate_fits_broadcast(df: DataFrame, factor: int = 1) -> bool:
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size)) * factor <= threshold


def is_broadcastable(df: DataFrame, factor: int = 1) -> bool:
    """Return whether file sizes guarantee that `factor` times `df` fits the broadcast threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return _estimate_fits_broadcast(
        df, factor
    ) and not _UNKNOWN_SIZE_NODE_PATTERN.search(plan.toString())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1, weight: str | None = None
) -> dict[int, int]:
    """Map the hash of each key too large for one task to the number of salt buckets it needs.

    A bucket holds a fraction of an average task's rows, subject to a minimum size. This limits hot
    keys to a few per shuffle partition regardless of row count, and a grouped count finds them all.
    If `weight` names a column, rows are weighted by its value.
    """
    if weight is None and is_broadcastable(df, max(fan_out, _COMPRESSION_MARGIN)):
        return {}
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )
    count_expr = (F.sum(weight) if weight else F.count("*")).alias("rows")
    total_rows = df.agg(count_expr).first()[0] or 0
    bucket_size = max(
        1,
        rows_per_task // fan_out,
        total_rows // (_PARTS_PER_TASK * shuffle_partitions(df)),
    )
    if total_rows <= bucket_size:
        return {}
    hot_key_counts = (
        df.groupBy(F.xxhash64(*keys))
        .agg(count_expr)
        .filter(F.col("rows") > bucket_size)
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in hot_key_counts.collect()
    }


def with_salt_counts(
    df: DataFrame, key_hash: Column, hot_keys: dict[int, int]
) -> DataFrame:
    """Add `_parts`, the salt bucket count from `find_hot_keys` for the row's key (default 1)."""
    pairs = F.from_json(
        F.lit(json.dumps(list(hot_keys.items()))), "array<array<bigint>>"
    )
    salt_counts = df.sparkSession.range(1).select(F.explode(pairs).alias("pair"))
    salt_counts = salt_counts.selectExpr("pair[0] AS _hot_key", "pair[1] AS _parts")
    joined = df.join(F.broadcast(salt_counts), key_hash == F.col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna(1, ["_parts"])


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], source_df: DataFrame, fan_out: int
) -> DataFrame:
    """Repartition rows across all tasks before they fan out, however small the input is.

    Partitioning by `keys` avoids a later shuffle on them. If the upstream table `source_df` has a
    hot key, the rows are deduplicated and repartitioned round-robin instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores if is_broadcastable(source_df) else shuffle_partitions(df)
    if find_hot_keys(source_df, keys, fan_out):
        return df.distinct().repartition(num_partitions)
    return df.repartition(num_partitions, *keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    how: str = "inner",
    salt_per_row: bool = True,
    strategy: str | None = None,
    hot_on: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, salting the `hot_keys` and replicating their lookup rows per salt.

    With no hot keys this is a plain join, which can reuse the partitioning of both sides.
    If `salt_per_row` is false, the salt uses only the input partition id, so no extra columns are
    read. `strategy` is a hint selecting one of Spark's shuffle joins. `hot_on` names the columns
    that `hot_keys` was computed on, if they are a subset of the join keys.
    """
    if not hot_keys:
        return df.join(lookup.hint(strategy) if strategy else lookup, list(keys), how)
    # Cast the keys first, because equal values of different types hash differently.
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(schema[key].dataType) for key in hot_on or keys)
    )
    # The partition id spreads exact duplicates and, unlike a random salt, is stable on task retry.
    salt_cols = df.columns if salt_per_row else []
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), "_parts")
    all_salts = F.expr("explode(sequence(0, _parts - 1))")
    salted = (
        with_salt_counts(df, key_hash, hot_keys)
        .withColumn("_salt", row_salt)
        .drop("_parts")
    )
    replicated = (
        with_salt_counts(lookup, key_hash, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_parts")
    )
    # Force a shuffle join: broadcasting `df` would leave all replicas of a key in the same task.
    return salted.join(
        replicated.hint(strategy or "merge"), [*keys, "_salt"], how
    ).drop("_salt")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed keys in `df`.

    Spark broadcasts a small `lookup` automatically; otherwise the hot keys of `df` are salted.
    `fan_out` is the expected number of matches per row of a frequent key; larger values lower the
    hot key threshold. If `distinct` is true, `df` is deduplicated before the join.
    """
    left = df.distinct() if distinct else df
    if _estimate_fits_broadcast(lookup) and not is_broadcastable(lookup):
        # Materialize to get the actual size, or Spark would broadcast on an unreliable estimate.
        lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return left.join(lookup, list(keys), how)
    return salted_join(
        left, lookup, keys, find_hot_keys(df, keys, fan_out), how, fan_out > 1
    )


def with_previous_value(
    df: DataFrame,
    value_col: str,
    output_col: str,
    partition_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate rows and add `output_col`, the lag of `value_col` within each `partition_col`.

    `value_col` and `partition_col` must not contain nulls. If a window partition is too large for
    one task, the rows are range-partitioned into evenly sized blocks. Each block is sorted
    independently, and its last value is carried over to the next block.
    """
    deduped = df.distinct()
    sort_cols = [partition_col, *order_cols]
    if not find_hot_keys(df, [partition_col]):
        full_window = Window.partitionBy(partition_col).orderBy(*order_cols)
        return deduped.withColumn(output_col, F.lag(value_col).over(full_window))
    partitioned = deduped.repartitionByRange(
        _PARTS_PER_TASK * shuffle_partitions(deduped), *sort_cols
    )
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    # Safe to broadcast: one row per block, regardless of input size.
    carryover = first_per_key(
        blocks, ["_block"], [F.desc(name) for name in sort_cols]
    ).selectExpr(
        partition_col,
        "lead(_block) OVER (ORDER BY _block) AS _block",
        f"{value_col} AS _handed_on",
    )
    block_window = Window.partitionBy(partition_col, "_block").orderBy(*order_cols)
    return blocks.join(
        F.broadcast(carryover), [partition_col, "_block"], "left"
    ).select(
        *df.columns,
        F.coalesce(F.lag(value_col).over(block_window), "_handed_on").alias(output_col),
    )
