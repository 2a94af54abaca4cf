"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from crowdgauge.errors import SettingsError
from crowdgauge.functions.text import quote_identifier
from crowdgauge.windows import DAY, Lookback, Schedule, TimeWindow

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def epoch_seconds(time_col: Column, data_type: DataType) -> Column:
    """Convert any supported time column to epoch seconds, assuming UTC if it has no time zone."""
    if isinstance(data_type, NumericType):
        return time_col
    return F.unix_seconds(utc_timestamp(time_col, data_type))


def utc_timestamp(time_col: Column, data_type: DataType) -> Column:
    """Convert a date (at midnight), timestamp or string to a timestamp, defaulting to UTC."""
    if isinstance(data_type, DateType):
        return F.timestamp_seconds(F.unix_date(time_col).cast("bigint") * DAY)
    if isinstance(data_type, TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, time_col))
    if isinstance(data_type, StringType):
        has_timezone = time_col.rlike(r":[0-9.]+ ?[A-Za-z+-]")
        naive_as_utc = utc_timestamp(
            time_col.try_cast("timestamp_ntz"), TimestampNTZType()
        )
        return F.when(has_timezone, time_col.try_cast("timestamp")).otherwise(
            naive_as_utc
        )
    return time_col.try_cast("timestamp")


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).try_cast("int"))


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise SettingsError(f"unknown grain {grain!r}")
    return date_col if grain == "day" else F.trunc(date_col, grain)


def date_series(start: date, end: date, step_days: int = 1) -> Column:
    """Return an array of dates from `start` to `end`, inclusive."""
    days = F.sequence(
        F.unix_date(F.lit(start)), F.unix_date(F.lit(end)), F.lit(step_days)
    )
    return F.transform(days, F.date_from_unix_date)


def _bound_sql(seconds: int, column: StructField) -> str:
    if isinstance(column.dataType, NumericType):
        return f"{seconds}L"
    if isinstance(column.dataType, TimestampType):
        return f"timestamp_seconds({seconds})"
    if isinstance(column.dataType, TimestampNTZType):
        return f"TIMESTAMP_NTZ '{datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)}'"
    if isinstance(column.dataType, DateType):
        return f"date_from_unix_date({-(-seconds // DAY)})"
    raise SettingsError(
        f"time column {column.name} is {column.dataType.simpleString()}; "
        "epoch seconds, a timestamp or a date is needed"
    )


def window_sql(column: StructField, window: TimeWindow) -> str:
    """Build a SQL predicate that checks whether `column` falls within `window`.

    The bounds are converted to the column's type because casting the column itself would prevent
    predicate pushdown.
    """
    bounds = ((">=", window.start), ("<", window.end))
    predicates = [
        f"{quote_identifier(column.name)} {op} {_bound_sql(seconds, column)}"
        for op, seconds in bounds
        if seconds is not None
    ]
    return " AND ".join(predicates) or "true"


def first_run_after(event_seconds: Column, schedule: Schedule) -> Column:
    """Return the date of the first scheduled run after an event."""
    return F.date_add(utc_day(event_seconds - schedule.offset), 1)


def first_run_past_lookback(event_seconds: Column, schedule: Schedule) -> Column:
    """Return the date of the first scheduled run whose lookback window starts after an event."""
    lookback = Lookback.parse(schedule.lookback)
    next_day = F.date_add(utc_day(event_seconds), 1)
    if not lookback.months:
        return F.date_add(next_day, lookback.days)
    # If add_months clamps to the end of a shorter month, that run still includes the event.
    run_date = F.add_months(next_day, lookback.months)
    return F.date_add(
        run_date, (F.dayofmonth(run_date) < F.dayofmonth(next_day)).cast("int")
    )
