"""Timestamp KPI snapshots and query the snapshot history.

A *run* is all rows with the same `time`, and `event_date` is the run date. Each run covers its
full lookback window, so metrics can be compared across runs but must never be summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.functions.text import name_matches
from crowdgauge.operators.frames import first_per_key
from crowdgauge.windows import DateTimeLike, to_epoch, to_utc


def add_snapshot_time(kpis: DataFrame, as_of: DateTimeLike) -> DataFrame:
    """Add the run's `event_date` and its `time` in epoch seconds to the KPI rows."""
    return kpis.select(
        F.lit(to_utc(as_of).date()).alias("event_date"),
        "*",
        F.lit(to_epoch(as_of)).cast("bigint").alias("time"),
    )


def _is_latest_run(history: DataFrame) -> Column:
    return F.col("time") == history.select(F.max("time")).scalar()


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the latest run, excluding segments that appear only in earlier runs."""
    return history.filter(_is_latest_run(history)).distinct()


def last_run_per_date(runs: DataFrame) -> DataFrame:
    """Return the distinct rows of each date's last run; a rerun supersedes the entire date."""
    # Safe to broadcast: one row per calendar day, regardless of the number of segments.
    last_runs = F.broadcast(runs.groupBy("event_date").agg(F.max("time").alias("time")))
    return (
        runs.join(last_runs, ["event_date", "time"], "left_semi")
        .select(*runs.columns)
        .distinct()
    )


def latest_rows(history: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per segment, or per combination of segment and `extra_keys`."""
    return first_per_key(history, [*SEGMENT, *extra_keys], [F.desc("time")])


def daily_rows(history: DataFrame) -> DataFrame:
    """Return the latest row per segment and date."""
    return latest_rows(history, ["event_date"])


def latest_kpis(history: DataFrame) -> DataFrame:
    """Return each segment's latest row; `is_current` is false if it is not in the latest run."""
    return latest_rows(history).withColumn("is_current", _is_latest_run(history))


def slice_history(
    history: DataFrame,
    parents: str | None = None,
    folders: Sequence[str] | None = None,
    segments: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the distinct rows that match the given filters.

    `parents` and `segments` are patterns matched against lowercased names, and `folders` lists
    exact names. `start` is inclusive and `end` is exclusive.
    """
    df = history.filter(
        name_matches("ps_name", parents) & name_matches("segment_name", segments)
    )
    if folders is not None:
        df = df.filter(F.col("folder_name").isin(list(folders)))
    if start is not None:
        df = df.filter(F.col("event_date") >= start)
    if end is not None:
        df = df.filter(F.col("event_date") < end)
    return df.distinct()


def history_gaps(history: DataFrame) -> DataFrame:
    """Return the missing date ranges within each segment's history.

    `days_without_run` counts the days with no run at all; on the rest, runs omitted the segment.
    """
    # The unpartitioned window has one row per calendar day, regardless of the number of segments.
    run_dates = (
        history.select("event_date")
        .distinct()
        .selectExpr("event_date", "row_number() OVER (ORDER BY event_date) AS number")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY event_date)"
    return (
        history.select(*SEGMENT, "event_date")
        .distinct()
        .join(F.broadcast(run_dates), "event_date")
        .selectExpr(
            *SEGMENT,
            f"date_add(lag(event_date) {over_clause}, 1) AS gap_start",
            "date_sub(event_date, 1) AS gap_end",
            f"datediff(event_date, lag(event_date) {over_clause}) - 1 AS days",
            f"number - lag(number) {over_clause} - 1 AS runs_missed",
        )
        .filter("days > 0")
        .selectExpr("* EXCEPT (runs_missed)", "days - runs_missed AS days_without_run")
    )


def flag_retained_rows(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Deduplicate the history, adding each row's count (`copies`) and retention flag (`lasts`).

    A row is retained if it is dated on or after `cutoff_date`, is its segment's last of the week,
    or is the first or last of consecutive rows with the same rule.
    """
    segment_window = Window.partitionBy(*SEGMENT).orderBy("time")
    rule = F.col("segment_query")
    week = F.trunc("event_date", "week")
    is_last_in_week = (
        F.lead("time").over(Window.partitionBy(*SEGMENT, week).orderBy("time")).isNull()
    )
    same_as_prev, same_as_next = (
        rule.eqNullSafe(shift(rule).over(segment_window)) for shift in (F.lag, F.lead)
    )
    deduped = (
        history.repartition(*SEGMENT)
        .groupBy(*history.columns)
        .agg(F.count("*").alias("copies"))
    )
    is_recent = F.col("event_date") >= cutoff_date
    return deduped.withColumn(
        "lasts", is_recent | is_last_in_week | ~(same_as_prev & same_as_next)
    )
