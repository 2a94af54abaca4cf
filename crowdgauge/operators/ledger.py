"""Incremental counts and sums over a lookback window that slides daily.

An event enters the window at one run and leaves it at a later one. It is recorded as two signed
ledger entries, `due` on those run dates, so a profile's measures at any run are the sum of the
entries due by then. This allows both single-scan backfills and incremental updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.functions.dates import (
    date_series,
    first_run_after,
    first_run_past_lookback,
)
from crowdgauge.functions.numbers import Amount
from crowdgauge.operators.behavior import (
    group_metrics_by_source,
    event_seconds,
    filter_window,
    aggregate_source_metrics,
)
from crowdgauge.operators.frames import fill_missing_dates, union_all
from crowdgauge.operators.kpis import (
    join_member_metrics,
    join_member_series,
    kpi_aggregates,
    segment_metrics_by,
    join_kpi_tables,
)
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric, require_distinct_names
from crowdgauge.windows import ALL_TIME, DAY, Schedule, TimeWindow

# No run is scheduled after this, so later events (e.g. with millisecond timestamps) are ignored.
MAX_RUN_DATE = date(9000, 1, 1)


def _counter_columns(metric: Metric) -> tuple[str, str, str]:
    """Return the column names counting partial sums with an event, a value and a remainder.

    A count metric has a value whenever it has an event, so its first two names are the same.
    """
    active_col, value_count_col, remainder_count_col = (
        f"{metric.name}__{suffix}" for suffix in ("parts", "valued", "rests")
    )
    return (
        value_count_col if metric.is_count else active_col,
        value_count_col,
        remainder_count_col,
    )


def _measure_expressions(metric: Metric) -> dict[str, str]:
    """Map a metric's ledger columns to SQL over an `aggregate_source_metrics` row and a `sign`."""
    (exact, remainder), stored = metric.amount, Amount.named(metric.name)
    active_col, value_count_col, remainder_count_col = _counter_columns(metric)
    measures = {
        stored.exact: f"IF(sign > 0, {exact}, -{exact})",
        value_count_col: f"IF({exact} IS NULL, 0, sign)",
    }
    if remainder:
        measures[stored.rest] = f"sign * {remainder}"
        measures[remainder_count_col] = f"IF({remainder} != 0, sign, 0)"
        measures[active_col] = f"IF({metric.active_sql}, sign, 0)"
    return measures


def signed_measures(metrics: Sequence[Metric]) -> list[str]:
    """Return the select list turning an `aggregate_source_metrics` row and `sign` into an entry."""
    return [
        f"{sql} AS {name}"
        for metric in metrics
        for name, sql in _measure_expressions(metric).items()
    ]


def measure_columns(metrics: Sequence[Metric]) -> list[str]:
    """Return the names of a ledger entry's additive columns."""
    return [name for metric in metrics for name in _measure_expressions(metric)]


def _net_amount(metric: Metric) -> Amount:
    """Return the net amount of summed entries. Fully retracted remainders add no rounding error."""
    (exact, remainder), (_, value_count_col, remainder_count_col) = Amount.named(
        metric.name
    ), _counter_columns(metric)
    remainder = (
        None if metric.is_count else f"IF({remainder_count_col} > 0, {remainder}, NULL)"
    )
    return Amount(f"IF({value_count_col} > 0, {exact}, NULL)", remainder)


def sum_entries(
    entries: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Sum the ledger entries, grouped by `keys`."""
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in measure_columns(metrics)
    )
    return entries.groupBy(*keys).agg(*sums)


def _with_run_bounds(
    events: DataFrame,
    time_col: str,
    schedule: Schedule,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Filter to events in any run's window, adding the run dates each `enters` and `leaves` it."""
    span = TimeWindow(schedule.window(first_run).start, schedule.window(last_run).end)
    seconds = event_seconds(events, time_col)
    return filter_window(events, span, time_col).withColumns(
        {
            "enters": F.greatest(first_run_after(seconds, schedule), F.lit(first_run)),
            "leaves": F.least(
                first_run_past_lookback(seconds, schedule),
                F.lit(last_run + timedelta(1)),
            ),
        }
    )


def build_ledger_entries(
    sources: Sources,
    metrics: Sequence[Metric],
    schedule: Schedule,
    first_run: date,
    last_run: date = MAX_RUN_DATE,
) -> DataFrame:
    """Build the ledger entries (key, `due` and measures) for `first_run` through `last_run`."""
    if len({metric.key for metric in metrics}) > 1:
        raise SettingsError("metrics that are booked together must share one key")
    entry_dfs = []
    for events, group in group_metrics_by_source(sources, metrics):
        for metric in group:
            if not metric.additive or metric.window:
                raise SettingsError(
                    f"metric {metric.name} is no count or sum over the lookback"
                )
        bounded_events = _with_run_bounds(
            events, group[0].time_col, schedule, first_run, last_run
        )
        entry_dfs.append(
            aggregate_source_metrics(bounded_events, group, by=["enters", "leaves"])
            .selectExpr("*", "stack(2, enters, 1L, leaves, -1L) AS (due, sign)")
            .filter(F.col("due") <= last_run)
            .selectExpr(group[0].key, "due", *signed_measures(group))
        )
    return union_all(entry_dfs)


def kpis_from_balances(
    membership: DataFrame, balances: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Compute KPIs for each segment with an active member, from one ledger balance per profile."""
    columns = [metrics[0].key]
    for metric in metrics:
        is_active = F.expr(
            f"{_counter_columns(metric)[0]} > 0 AS {metric.active_column}"
        )
        if metric.is_count:
            columns.append(F.expr(_net_amount(metric).exact).alias(metric.name))
        else:
            columns += [*_net_amount(metric).columns(metric.name), is_active]
    joined = join_member_metrics(membership, balances.select(*columns), metrics[0].key)
    return joined.groupBy(*SEGMENT).agg(*kpi_aggregates(metrics))


def _active_member_deltas(entries: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Convert profile counters to deltas: +1 when a balance turns positive, -1 when it clears."""
    key = metrics[0].key
    select_exprs = [key, "due AS event_date"]
    for name in measure_columns(metrics):
        balance = f"sum({name}) OVER (PARTITION BY {key} ORDER BY due ROWS UNBOUNDED PRECEDING)"
        delta = f"int({balance} > 0) - int({balance} > {name})"
        select_exprs.append(
            name if name.endswith(Amount.named("")) else f"{delta} AS {name}"
        )
    return sum_entries(entries.repartition(key), [key, "due"], metrics).selectExpr(
        *select_exprs
    )


def kpis_from_measures(metric: Metric) -> list[Column]:
    """Derive the three KPI columns from segment-level measures whose counters count members."""
    total, (active_col, value_count_col, _) = _net_amount(metric), _counter_columns(
        metric
    )
    kpis = (
        F.expr(f"nullif({active_col}, 0)"),
        total.to_cents(),
        total.mean_to_cents(value_count_col),
    )
    return [kpi.alias(name) for kpi, name in zip(kpis, metric.kpi_columns, strict=True)]


def backfill_kpis(
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    first_run: date,
    last_run: date,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Backfill every segment's KPIs for each scheduled run in a date range.

    Counts and sums cost about as much for a year of runs as for one, since a member is only joined
    on dates when their measures change. Non-additive metrics process each event once per run.
    """
    require_distinct_names(metrics)
    if last_run < first_run:
        raise SettingsError(f"the date range {first_run} to {last_run} is empty")
    if any(metric.window for metric in metrics):
        raise SettingsError(
            "a metric with a window of its own cannot follow the schedule"
        )
    run_keys = [*SEGMENT, "event_date"]
    segments = membership.select(*SEGMENT).distinct()
    dates = date_series(first_run, last_run)

    additive = [metric for metric in metrics if metric.additive]
    delta_dfs = [segments.limit(0).withColumn("event_date", F.lit(first_run))]
    for key in dict.fromkeys(metric.key for metric in additive):
        group = [metric for metric in additive if metric.key == key]
        entries = build_ledger_entries(sources, group, schedule, first_run, last_run)
        joined = join_member_series(
            membership, _active_member_deltas(entries, group), key
        )
        delta_dfs.append(sum_entries(joined, run_keys, group))
    running_window = (
        Window.partitionBy(*SEGMENT)
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    additive_kpis = (
        fill_missing_dates(union_all(delta_dfs), segments, "event_date", dates)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in measure_columns(additive)
            }
        )
        .select(
            *run_keys,
            *(kpi for metric in additive for kpi in kpis_from_measures(metric)),
        )
    )

    non_additive = [metric for metric in metrics if not metric.additive]
    by_run_date = {
        "event_date": F.expr("explode(sequence(enters, date_sub(leaves, 1)))")
    }
    non_additive_kpis = [
        segment_metrics_by(
            membership,
            _with_run_bounds(events, group[0].time_col, schedule, first_run, last_run),
            group,
            ALL_TIME,
            by_run_date,
        )
        for events, group in (
            group_metrics_by_source(sources, non_additive) if non_additive else ()
        )
    ]
    return join_kpi_tables(additive_kpis, non_additive_kpis, run_keys).selectExpr(
        "event_date",
        f"unix_date(event_date) * {DAY}L + {schedule.offset} AS time",
        *SEGMENT,
        *(name for metric in metrics for name in metric.kpi_columns),
    )
