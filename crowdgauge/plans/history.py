"""Write snapshots to the history table. Each date partition is fully and independently replaced."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.operators.history import (
    last_run_per_date,
    flag_retained_rows,
    add_snapshot_time,
)
from crowdgauge.operators.kpis import segment_metrics
from crowdgauge.operators.ledger import backfill_kpis
from crowdgauge.operators.rule_changes import flag_against_last_run, flag_rule_change
from crowdgauge.parallel import run_concurrently
from crowdgauge.sources.files import ScratchDir, materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.tables import DatePartitionedTable
from crowdgauge.specs import Metric
from crowdgauge.windows import DateTimeLike, Schedule, TimeWindow, date_range, to_utc


def append_snapshot(
    history: DatePartitionedTable, kpis: DataFrame, as_of: DateTimeLike
) -> DataFrame:
    """Write KPI rows as the snapshot for `as_of` and return the rows stored for that date.

    Rules are compared with the last run of an earlier date, never with a run being overwritten.
    """
    day = to_utc(as_of).date()
    snapshot = add_snapshot_time(kpis, as_of)
    prior_snapshots = (
        history.read([prior]) for prior in reversed(history.dates()) if prior < day
    )
    baseline = next((df for df in prior_snapshots if not df.isEmpty()), None)
    return history.replace_date(day, flag_against_last_run(snapshot, baseline))


def add_run(
    history: DatePartitionedTable,
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow,
    as_of: DateTimeLike,
) -> DataFrame:
    """Write the KPIs for `membership` as the run at `as_of` and return the full history.

    Metrics may differ between dates. Other partitions are left unchanged, so a metric is null on
    dates for which it was not computed.
    """
    snapshot = add_snapshot_time(
        segment_metrics(membership, sources, metrics, window), as_of
    )
    history.replace_date(to_utc(as_of).date(), snapshot)
    return history.read()


def downsample_history(
    history: DatePartitionedTable, as_of: date, full_days: int = 28
) -> DataFrame:
    """Delete duplicates and older rows not retained by `flag_retained_rows`; return the rest.

    Only partitions with deleted rows are rewritten. Retaining a row never depends on a deleted
    row, so an interrupted job can be completed by rerunning it.
    """
    if full_days < 0:
        raise SettingsError("the days kept in full must not be negative")
    df = history.read()
    with ScratchDir(history.spark):
        flagged = materialize(flag_retained_rows(df, as_of - timedelta(full_days)))
        # Safe to collect: one row per calendar day, regardless of the number of segments.
        affected_partitions = (
            flagged.groupBy("event_date")
            .agg(F.count_if("lasts").alias("left"), F.sum("copies").alias("stored"))
            .filter("left < stored")
            .collect()
        )
        is_affected = F.col("event_date").isin(
            [day for day, _, _ in affected_partitions]
        )
        history.replace_dates(
            flagged.filter(is_affected & F.col("lasts")).select(*df.columns)
        )
        dates_to_clear = (
            day for day, num_retained, _ in affected_partitions if not num_retained
        )
        run_concurrently(
            history.spark,
            *(partial(history.empty_date, day, df) for day in dates_to_clear),
        )
    return history.read_like(df)


def _flag_and_store(
    history: DatePartitionedTable, snapshots: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Flag rule changes and write `dates`, reading only the immediately preceding partitions."""
    all_dates = sorted({*history.dates(), *dates})
    prior_dates = [
        prior
        for prior, day in pairwise(all_dates)
        if day in dates and prior not in dates
    ]
    flagged = flag_rule_change(
        snapshots, history.read(prior_dates) if prior_dates else None
    )
    history.replace_dates(flagged)
    return history.read_like(flagged)


def _latest_time_per_date(runs: DataFrame) -> dict[date, int]:
    return dict(runs.groupBy("event_date").agg(F.max("time")).collect())


def append_snapshots(history: DatePartitionedTable, runs: DataFrame) -> DataFrame:
    """Write the latest run for each date in `runs` and return the full history.

    Dates that already have a newer run are skipped, so replaying old runs is safe.
    """
    incoming_times = _latest_time_per_date(runs)
    common_dates = [day for day in history.dates() if day in incoming_times]
    stored_times = (
        _latest_time_per_date(history.read(common_dates)) if common_dates else {}
    )
    stale_dates = [
        day for day, time in stored_times.items() if time > incoming_times[day]
    ]
    snapshots = last_run_per_date(runs.filter(~F.col("event_date").isin(stale_dates)))
    return _flag_and_store(history, snapshots, incoming_times.keys() - stale_dates)


def backfill_history(
    history: DatePartitionedTable,
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    first_run: date,
    last_run: date,
    schedule: Schedule = Schedule(),
    segment_dim: DataFrame | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Backfill snapshots for a date range and return the rows stored for that range.

    If `segment_dim` is given, the rows are complete snapshots of its segments, including names and
    rule change flags. `only_missing` skips existing partitions, which fills gaps and resumes an
    interrupted backfill.
    """
    skipped_dates = set(history.dates()) if only_missing else set()
    dates = [day for day in date_range(first_run, last_run) if day not in skipped_dates]
    in_range = F.col("event_date").between(first_run, last_run)
    if not dates:
        return history.read().filter(in_range)
    if segment_dim is not None:
        # Add placeholder rows with null IDs to preserve segments that have no members.
        membership = membership.unionByName(
            segment_dim.select(*SEGMENT), allowMissingColumns=True
        )
    kpis = backfill_kpis(membership, sources, metrics, dates[0], dates[-1], schedule)
    kpis = kpis.filter(F.col("event_date").isin(dates))
    if segment_dim is not None:
        snapshots = segment_dim.join(kpis, list(SEGMENT))
        return _flag_and_store(history, snapshots, dates).filter(in_range)
    history.replace_dates(kpis)
    return history.read_like(kpis).filter(in_range)
