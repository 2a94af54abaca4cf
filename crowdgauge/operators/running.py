"""Distributed running totals and medians for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column | str],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each entry in `totals`, within each `partition_by` group.

    Rows are range-partitioned into evenly sized blocks. Each block is summed independently and
    offset by the total of the preceding blocks. `order_by` must have no ties. Null values count
    as 0, and null keys form their own group.
    """
    keyed = df.withColumn("_series", F.struct(F.lit(0), *partition_by))
    partitioned = keyed.repartitionByRange(*partition_by, *order_by)
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))

    sum_exprs = (F.sum(value).alias(name) for name, value in totals.items())
    block_window = Window.partitionBy("_series").orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_struct = F.struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in totals)
    )
    # Only a block's first group can start in an earlier block, so there is at most one row per block.
    block_offsets = (
        blocks.groupBy("_series", "_block")
        .agg(*sum_exprs)
        .withColumns(
            {"_before": offset_struct, "_place": F.row_number().over(block_window)}
        )
        .filter("_place > 1")
        .select("_series", "_block", "_before")
    )

    row_window = Window.partitionBy("_series", "_block").orderBy(*order_by)
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.zeroifnull(F.sum(value).over(running_window))
        + F.zeroifnull(F.col("_before")[name])
        for name, value in totals.items()
    }
    joined = blocks.join(F.broadcast(block_offsets), ["_series", "_block"], "left")
    return joined.withColumns(running_totals).drop("_series", "_block", "_before")


def median_per_key(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of `value`, as a double, for each key with a non-null value.

    Unlike Spark's `median`, this avoids collecting all of a key's values in a single task.
    """
    values = df.select(F.struct(*keys), value.cast("double")).toDF("key", "value")
    value_counts = materialize(
        values.filter("value IS NOT NULL").groupBy("key", "value").count()
    )
    group_sizes = materialize(
        value_counts.groupBy("key").agg(F.sum("count").alias("size"))
    )
    cumulative_counts = with_running_totals(
        skew_aware_join(value_counts, group_sizes, ["key"]),
        {"up_to": "count"},
        ["value"],
        ["key"],
    )
    middle_values = cumulative_counts.filter(
        "size BETWEEN 2 * (up_to - count) AND 2 * up_to"
    )
    median = F.expr("min(value) / 2 + max(value) / 2").alias(output_col)
    return middle_values.groupBy("key").agg(median).select("key.*", output_col)
