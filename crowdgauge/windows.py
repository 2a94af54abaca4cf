"""Time windows and run schedules. All times are UTC and independent of the system clock."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from crowdgauge.errors import SettingsError

DAY = 86_400
WEEK = 7 * DAY

DateTimeLike = str | date | datetime


def to_utc(moment: DateTimeLike) -> datetime:
    """Convert an ISO string, date (at midnight) or datetime to UTC. Naive input is assumed UTC."""
    if isinstance(moment, str):
        try:
            moment = datetime.fromisoformat(moment)
        except ValueError:
            raise SettingsError(f"{moment!r} is not an ISO date or time") from None
    if isinstance(moment, datetime):
        return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)
    if isinstance(moment, date):
        return datetime.combine(moment, time(), UTC)
    raise SettingsError(f"{moment!r} is not a date or time")


def to_epoch(moment: DateTimeLike) -> int:
    """Convert `moment` to whole seconds since the Unix epoch."""
    return calendar.timegm(to_utc(moment).timetuple())


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise SettingsError(f"the date range {start} to {end} is empty")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


@dataclass(frozen=True)
class Lookback:
    """A lookback period in days (`d`), weeks (`w`) or calendar months (`M`)."""

    count: int
    unit: str

    @classmethod
    def parse(cls, text: str) -> Lookback:
        match = re.fullmatch(r"-([1-9][0-9]*)([dwM])", str(text))
        if not match:
            raise SettingsError(
                f"lookback {text!r} is not written like -30d, -2w or -20M"
            )
        return cls(int(match[1]), match[2])

    @property
    def days(self) -> int:
        return self.count * {"d": 1, "w": 7, "M": 0}[self.unit]

    @property
    def months(self) -> int:
        return self.count if self.unit == "M" else 0

    def start(self, day: date, align: bool = False) -> date:
        """Return the start date of the lookback from `day`, clamped to month end if needed.

        With `align`, weekly lookbacks are truncated to Monday and monthly ones to the first day.
        """
        if self.months:
            year, month = divmod(day.year * 12 + day.month - 1 - self.months, 12)
            days_in_month = calendar.monthrange(year, month + 1)[1]
            return date(year, month + 1, 1 if align else min(day.day, days_in_month))
        days_since_monday = day.weekday() if align and self.unit == "w" else 0
        return day - timedelta(self.days + days_since_monday)


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval `[start, end)` in epoch seconds. None leaves a side unbounded.

    A fully unbounded window applies no filter, so it also keeps rows with a null event time.
    """

    start: int | None = None
    end: int | None = None

    def __post_init__(self) -> None:
        if self.start is not None and self.end is not None and self.start >= self.end:
            raise SettingsError("a time window must start before it ends")

    @classmethod
    def between(
        cls, start: DateTimeLike | None = None, end: DateTimeLike | None = None
    ) -> TimeWindow:
        """Create a window with fixed bounds."""
        return cls(
            *(None if bound is None else to_epoch(bound) for bound in (start, end))
        )

    @classmethod
    def lookback(
        cls, period: str, anchor: DateTimeLike, align: bool = False
    ) -> TimeWindow:
        """Create a window ending at `anchor` and starting at midnight `period` before its date."""
        return cls.between(
            Lookback.parse(period).start(to_utc(anchor).date(), align), anchor
        )


ALL_TIME = TimeWindow()


@dataclass(frozen=True)
class Schedule:
    """A daily schedule at `hour` UTC, where each run covers `lookback` up to its run time."""

    lookback: str = "-20M"
    hour: int = 7

    def __post_init__(self) -> None:
        Lookback.parse(self.lookback)
        if self.hour not in range(24):
            raise SettingsError(
                f"the hour of the run must be 0 to 23, not {self.hour!r}"
            )

    @property
    def offset(self) -> int:
        """The run time in seconds after midnight."""
        return self.hour * 3600

    def instant(self, day: date) -> datetime:
        return datetime.combine(day, time(self.hour), UTC)

    def window(self, day: date) -> TimeWindow:
        return TimeWindow.lookback(self.lookback, self.instant(day))
