"""Default run settings and temporary output storage for the built-in queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import SparkSession

from crowdgauge.sources.files import ScratchDir
from crowdgauge.sources.tables import Warehouse
from crowdgauge.windows import Lookback, Schedule, TimeWindow

SCHEDULE = Schedule(lookback="-20M", hour=7)
RUN_DATE = date(2025, 4, 1)
AS_OF = SCHEDULE.instant(RUN_DATE)
WINDOW = SCHEDULE.window(RUN_DATE)

# First and last full days in the run's lookback window.
FIRST_DAY = Lookback.parse(SCHEDULE.lookback).start(RUN_DATE)
LAST_DAY = RUN_DATE - timedelta(1)

# Effectively open-ended: from the start of tracking to a far-future sentinel date.
OPEN_RANGE = TimeWindow.between("2020-11-01", "2222-02-02")


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared cluster storage that is deleted on application exit."""
    return Warehouse(spark, ScratchDir(spark).discard_at_exit().path)
