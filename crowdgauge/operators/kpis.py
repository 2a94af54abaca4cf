"""Aggregate per-profile metrics into three KPIs per segment.

`_uniques` counts the active members, `_total` sums their values and `_average` is the mean of
those values: a mean per active member, not per event or per member. For a segment with no active
members, all three are null rather than zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, KPI_PARTS, PROFILE_ID, SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.operators.behavior import (
    group_metrics_by_source,
    aggregate_source_metrics,
    profile_metrics,
)
from crowdgauge.operators.frames import explode_variants
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric, require_distinct_names
from crowdgauge.windows import ALL_TIME, TimeWindow

# Estimated days or campaigns for a highly active profile; only tunes the salting threshold.
ROWS_PER_SERIES = 100


def require_identity_keys(
    metrics: Sequence[Metric], identity_keys: Sequence[str]
) -> None:
    """Require each metric's join key to be one of the membership table's identity keys."""
    for metric in metrics:
        if metric.key not in identity_keys:
            raise SettingsError(
                f"metric {metric.name}: {metric.key} is not one of the identity keys "
                f"{', '.join(identity_keys)}"
            )


def validate_metrics(
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow = ALL_TIME,
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> None:
    """Resolve every metric against its source without reading data; raise if any is invalid."""
    require_identity_keys(metrics, identity_keys)
    for events, group in group_metrics_by_source(sources, metrics):
        aggregate_source_metrics(events, group, window)


def distinct_members(
    membership: DataFrame, key: str = PROFILE_ID, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Deduplicate the membership table to one row per segment and non-null key."""
    return membership.filter(F.col(key).isNotNull()).select(*segment, key).distinct()


def join_member_metrics(
    membership: DataFrame, per_profile: DataFrame, key: str = PROFILE_ID
) -> DataFrame:
    """Join each profile's single row in `per_profile` to every segment it belongs to.

    Both sides are reduced before the join, so neither a highly active profile nor duplicate
    membership rows cause skew, and a large segment is distributed across all tasks.
    """
    return distinct_members(membership, key).join(per_profile, key)


def join_member_series(
    membership: DataFrame, series: DataFrame, key: str = PROFILE_ID
) -> DataFrame:
    """Like `join_member_metrics`, but for many rows per profile, such as one per day or campaign.

    An id that belongs to many segments would fan out within a single task, so such ids are salted.
    """
    members = membership.filter(F.col(key).isNotNull()).select(*SEGMENT, key)
    return skew_aware_join(
        members, series, [key], fan_out=ROWS_PER_SERIES, distinct=True
    )


def segment_uniques(metric: Metric) -> Column:
    """Count the active members. Members are already deduplicated, so a plain count is exact."""
    count_sql = (
        f"count(`{metric.name}`)"
        if metric.is_count
        else f"count_if({metric.active_sql})"
    )
    return F.expr(f"nullif({count_sql}, 0) AS {metric.name}_uniques")


def segment_total(metric: Metric) -> Column:
    """Sum the members' values, rounded to two decimal places."""
    return metric.amount.apply("sum({})").to_cents().alias(f"{metric.name}_total")


def segment_average(metric: Metric) -> Column:
    """Average the members' non-null values, rounded to two decimal places."""
    mean = metric.amount.apply("sum({})").mean_to_cents(f"count({metric.amount.exact})")
    return mean.alias(f"{metric.name}_average")


def kpi_aggregates(metrics: Sequence[Metric]) -> list[Column]:
    """Return each metric's three KPI columns as aggregate expressions over member rows."""
    aggregators = (segment_uniques, segment_total, segment_average)
    return [aggregator(metric) for metric in metrics for aggregator in aggregators]


def join_kpi_tables(
    dimension: DataFrame, tables: Iterable[DataFrame], segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Left-join each KPI table to `dimension`; unmatched segments get null KPIs."""
    wide = reduce(
        lambda left, table: left.join(table, list(segment), "left"), tables, dimension
    )
    kpi_cols = [name for name in wide.columns if name not in dimension.columns]
    return wide.select(*dimension.columns, *kpi_cols)


def segment_metrics(
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow = ALL_TIME,
    *,
    segment: Sequence[str] = SEGMENT,
    identity_keys: Sequence[str] = IDENTITY_KEYS,
    with_population: bool = False,
) -> DataFrame:
    """Compute the KPIs of all metrics, with one row per segment in `membership`, active or not.

    Costs one scan per source and one membership join per identity key in use, regardless of the
    number of metrics. `with_population` adds the member count, based on the first metric's key.
    """
    require_distinct_names(metrics)
    require_identity_keys(metrics, identity_keys)
    tables = []
    for key in dict.fromkeys(metric.key for metric in metrics):
        group = [metric for metric in metrics if metric.key == key]
        tables.append(
            membership.select(*segment, key)
            .distinct()
            .join(profile_metrics(sources, group, window), key, "left")
            .groupBy(*segment)
            .agg(F.count(key).alias("population"), *kpi_aggregates(group))
        )
    wide = join_kpi_tables(
        tables[0], (table.drop("population") for table in tables[1:]), segment
    )
    population = ["population"] if with_population else []
    return wide.select(
        *segment, *population, *(name for m in metrics for name in m.kpi_columns)
    )


def segment_metrics_by(
    membership: DataFrame,
    events: DataFrame,
    metrics: Sequence[Metric],
    window: TimeWindow,
    by: Mapping[str, Column],
) -> DataFrame:
    """Compute KPIs for one event table, grouped by segment and the `by` expressions, such as day.

    Groups with no active members are omitted.
    """
    per_profile = aggregate_source_metrics(
        events.withColumns(dict(by)), metrics, window, list(by)
    )
    joined = join_member_series(membership, per_profile, metrics[0].key)
    return joined.groupBy(*SEGMENT, *by).agg(*kpi_aggregates(metrics))


def segment_metrics_by_window(
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    windows: Mapping[str, TimeWindow],
    label: str = "window",
) -> DataFrame:
    """Compute KPIs over several named, possibly overlapping windows with a single scan and join.

    Returns one row per window and segment with an active member, with the window name in `label`.
    """
    windowed_metrics, variants = [], {}
    for index, (name, window) in enumerate(windows.items()):
        variants[name] = {}
        for metric in metrics:
            windowed_metric = replace(
                metric, name=f"w{index}_{metric.name}", window=window
            )
            windowed_metrics.append(windowed_metric)
            variants[name].update(
                zip(metric.kpi_columns, windowed_metric.kpi_columns, strict=True)
            )
    kpi_cols = [name for metric in metrics for name in metric.kpi_columns]
    return (
        segment_metrics(membership, sources, windowed_metrics)
        .select(*SEGMENT, explode_variants(label, variants))
        .dropna(how="all", subset=kpi_cols)
        .select(label, *SEGMENT, *kpi_cols)
    )


def unpivot_metrics(names: Iterable[str]) -> Column:
    """Unpivot wide KPI columns into rows of `metric`, `uniques`, `total` and `average`."""
    rows = [
        f"'{name}', " + ", ".join(f"{name}_{part}" for part in KPI_PARTS)
        for name in names
    ]
    return F.expr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (metric, {', '.join(KPI_PARTS)})"
    )


def strip_metric_prefix(kpis: DataFrame, metric: Metric) -> DataFrame:
    """Rename the KPI columns of a single-metric table to `uniques`, `total` and `average`."""
    return kpis.withColumnsRenamed(
        dict(zip(metric.kpi_columns, KPI_PARTS, strict=True))
    )
