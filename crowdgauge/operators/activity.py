"""Segment activity metrics by event date rather than by run date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.functions.dates import date_series, utc_day
from crowdgauge.operators.behavior import event_seconds, filter_window
from crowdgauge.operators.frames import fill_missing_dates, union_all
from crowdgauge.operators.kpis import join_member_series, segment_metrics_by
from crowdgauge.specs import Metric
from crowdgauge.windows import DAY, Schedule, TimeWindow


def daily_activity(
    membership: DataFrame,
    events: DataFrame,
    metrics: Sequence[Metric],
    window: TimeWindow,
) -> DataFrame:
    """Compute KPIs per segment and UTC event `day`. Days without activity are omitted."""
    day = utc_day(event_seconds(events, metrics[0].time_col))
    return segment_metrics_by(membership, events, metrics, window, {"day": day})


def rolling_active_members(
    membership: DataFrame,
    event_tables: Iterable[DataFrame],
    first_day: date,
    last_day: date,
    spans: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Count exact distinct active members per segment and day over trailing windows.

    `spans` gives the window lengths in days. Distinct counts are not additive across days, but
    entries to and exits from the active set are. A member enters when active after a gap longer
    than the span, and exits one span after the last activity before such a gap. The result is the
    running sum of entries minus exits, so a long span costs no more than a short one.
    """
    if not spans or min(spans) < 1:
        raise SettingsError("each span must be at least one day")
    lookback_start = first_day - timedelta(max(spans) - 1)
    window = TimeWindow.between(lookback_start, last_day + timedelta(1))
    active_days = union_all(
        filter_window(table, window).select(
            PROFILE_ID, utc_day(event_seconds(table)).alias("day")
        )
        for table in event_tables
    ).distinct()
    profile_window = f"OVER (PARTITION BY {PROFILE_ID} ORDER BY day)"
    activity_gaps = active_days.selectExpr(
        "*",
        f"datediff(day, lag(day) {profile_window}) AS before",
        f"datediff(lead(day) {profile_window}, day) AS after",
    )
    transitions = (
        join_member_series(membership, activity_gaps)
        .groupBy(*SEGMENT, "day")
        .agg(
            *(
                F.expr(
                    f"count_if({gap_col} IS NULL OR {gap_col} > {span}) AS {transition}_{span}"
                )
                for span in spans
                for transition, gap_col in (
                    ("arrivals", "before"),
                    ("departures", "after"),
                )
            )
        )
    )
    segments = membership.select(*SEGMENT).distinct()
    window_prefix = f"PARTITION BY {', '.join(SEGMENT)} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    active_count_exprs = (
        f"sum(arrivals_{span}) OVER ({window_prefix} CURRENT ROW)"
        f" - coalesce(sum(departures_{span}) OVER ({window_prefix} {span} PRECEDING), 0) AS active_{span}d"
        for span in spans
    )
    return (
        fill_missing_dates(
            transitions, segments, "day", date_series(lookback_start, last_day)
        )
        .selectExpr(*SEGMENT, "day", *active_count_exprs)
        .filter(F.col("day") >= first_day)
    )


def late_row_restatement(
    membership: DataFrame,
    events: DataFrame,
    window: TimeWindow,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return initial and final counts for each segment and day with late-arriving events.

    An event is late if it missed the next morning's run. `settled_at` is the load time of the
    day's last row.
    """
    day = utc_day(event_seconds(events))
    next_run = (F.unix_date(day).cast("bigint") + 1) * DAY + schedule.offset
    per_profile = (
        filter_window(events, window)
        .groupBy(PROFILE_ID, day.alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(event_seconds(events, "loaded_at") < next_run).alias("in_time"),
            F.max("loaded_at").alias("settled_at"),
        )
    )
    return (
        join_member_series(membership, per_profile)
        .groupBy(*SEGMENT, "day")
        .agg(
            F.expr("count_if(in_time > 0) AS first_uniques"),
            F.expr("sum(in_time) AS first_total"),
            F.expr("count(*) AS final_uniques"),
            F.expr("sum(events) AS final_total"),
            F.expr("max(settled_at) AS settled_at"),
        )
        .filter("final_total > first_total")
    )
