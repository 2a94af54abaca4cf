from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crowdgauge import Schedule, SettingsError, TimeWindow
from crowdgauge.functions.dates import first_run_after, first_run_past_lookback
from crowdgauge.operators.behavior import (
    event_seconds,
    filter_lookback,
    filter_time_range,
)
from crowdgauge.windows import Lookback, to_epoch
from tests.support import get_physical_plan, collect_sorted_rows, spark_settings, table


@pytest.mark.parametrize(
    ("period", "align", "start"),
    [
        ("-30d", False, "2025-03-01"),
        ("-2w", False, "2025-03-17"),
        ("-1M", False, "2025-02-28"),
        ("-13M", False, "2024-02-29"),
        ("-20M", False, "2023-07-31"),
        ("-1M", True, "2025-02-01"),
    ],
)
def test_lookback_starts_at_midnight_and_ends_at_the_anchor(period, align, start):
    anchor = "2025-03-31T07:00"
    assert TimeWindow.lookback(period, anchor, align) == TimeWindow.between(
        start, anchor
    )


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(1, 200))
def test_aligned_weekly_lookback_starts_on_monday(day, weeks):
    start = Lookback(weeks, "w").start(day, align=True)
    assert start.weekday() == 0
    assert (day - start).days // 7 == weeks


@given(
    st.dates(date(1990, 1, 1), date(2100, 1, 1)),
    st.integers(1, 200),
    st.sampled_from("dwM"),
)
def test_lookback_start_is_monotonic(day, count, unit):
    lookback = Lookback(count, unit)
    assert lookback.start(day) <= lookback.start(day + timedelta(1)) <= day


@pytest.mark.parametrize(
    "period", ["20M", "-M", "-0d", "-2m", "-1.5d", "-2w ", "", None]
)
def test_malformed_lookback_is_rejected(period):
    with pytest.raises(SettingsError, match="lookback"):
        TimeWindow.lookback(period, "2025-01-01")


def test_reversed_range_and_unparseable_date_are_rejected():
    with pytest.raises(SettingsError, match="start before"):
        TimeWindow.between("2025-01-02", "2025-01-01")
    with pytest.raises(SettingsError, match="ISO"):
        TimeWindow.between("yesterday")


def test_to_epoch_applies_utc_offset():
    assert (
        to_epoch("2025-04-01T09:00+02:00") == to_epoch("2025-04-01T07:00") == 1743490800
    )


@pytest.mark.parametrize(
    ("kind", "convert"),
    [
        ("bigint", to_epoch),
        ("timestamp", lambda timestamp: timestamp.replace(tzinfo=UTC)),
        ("timestamp_ntz", lambda timestamp: timestamp),
        ("date", datetime.date),
    ],
)
def test_time_filter_uses_utc_and_predicate_pushdown_for_all_time_types(
    spark, tmp_path, kind, convert
):
    start = datetime(2024, 1, 10)
    end = datetime(2024, 1, 20)
    timestamps = [start - timedelta(seconds=1), start, end - timedelta(seconds=1), end]
    rows = [(index, convert(timestamp)) for index, timestamp in enumerate(timestamps)]
    table(f"number int, at {kind}", *rows, (9, None)).write.parquet(
        str(tmp_path / "events")
    )
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        events_df = spark.read.parquet(str(tmp_path / "events"))
        filtered_df = filter_time_range(events_df, "at", start, end)
        assert collect_sorted_rows(filtered_df, "number") == [(1,), (2,)]
        assert collect_sorted_rows(
            filter_lookback(events_df, "at", "-10d", end), "number"
        ) == [(1,), (2,)]
        assert filtered_df.select(F.min(event_seconds(filtered_df, "at"))).first()[
            0
        ] == to_epoch(start)
        assert "GreaterThanOrEqual(at," in get_physical_plan(filtered_df)


def test_string_time_column_is_rejected():
    with pytest.raises(SettingsError, match="time column at is string"):
        filter_time_range(table("at string"), "at", "2024-01-01", None)


@pytest.mark.parametrize(
    "schedule", [Schedule("-1M"), Schedule("-20M", 0), Schedule("-2w", 23)]
)
def test_event_entry_and_exit_dates_match_schedule_windows(spark, schedule):
    timestamps_df = spark.range(
        to_epoch("2023-06-01"), to_epoch("2024-07-01"), 5 * 3600
    )
    time_col = F.col("id")
    runs_df = timestamps_df.select(
        time_col,
        first_run_after(time_col, schedule),
        first_run_past_lookback(time_col, schedule),
    )
    for event_time, entry_date, exit_date in runs_df.collect():
        assert (
            schedule.window(entry_date - timedelta(1)).end
            <= event_time
            < schedule.window(entry_date).end
        )
        assert schedule.window(exit_date - timedelta(1)).start <= event_time
        assert event_time < schedule.window(exit_date).start
