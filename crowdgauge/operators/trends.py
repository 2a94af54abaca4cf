"""Dashboard metrics computed from the snapshot history.

Windows over a segment's history run after deduplication, so each partition holds at most one row
per run, regardless of account size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.functions.dates import period_start
from crowdgauge.operators.frames import explode_variants
from crowdgauge.operators.history import daily_rows, latest_rows
from crowdgauge.operators.kpis import unpivot_metrics

GRAINS = ("day", "week")

_PER_SEGMENT = f"PARTITION BY {', '.join(SEGMENT)}"
_PER_SEGMENT_BY_DATE = f"{_PER_SEGMENT} ORDER BY event_date"


def _latest_per_period(history: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Return the latest row per segment and period, with its `grain` and `period_start`."""
    day = F.col("event_date")
    periods = {grain: {"period_start": period_start(day, grain)} for grain in grains}
    per_grain = history.select("*", explode_variants("grain", periods))
    return latest_rows(per_grain, ["grain", "period_start"])


def _daily_versions(history: DataFrame) -> DataFrame:
    """Return each segment's daily `population`, with a `version` that increments on rule changes."""
    return (
        daily_rows(history)
        .selectExpr(
            "*",
            f"lag(segment_query) OVER ({_PER_SEGMENT_BY_DATE}) != segment_query AS edited",
        )
        .selectExpr(
            *SEGMENT,
            "event_date",
            "segment_population AS population",
            f"count_if(edited) OVER ({_PER_SEGMENT_BY_DATE}) AS version",
        )
    )


def population_growth(history: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return each segment's period-end population and its period-over-period change."""
    over_clause = f"OVER ({_PER_SEGMENT}, grain ORDER BY period_start)"
    prev_population = f"lag(segment_population) {over_clause}"
    return _latest_per_period(history, grains).selectExpr(
        "grain",
        *SEGMENT,
        "period_start",
        "segment_population AS population",
        f"lag(period_start) {over_clause} AS previous_period",
        f"segment_population - {prev_population} AS change",
        f"try_divide(segment_population - {prev_population}, {prev_population}) AS growth",
    )


def kpi_trend(
    history: DataFrame, metric_names: Sequence[str], grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return each segment's period-end KPIs, one row per metric."""
    period_ends = _latest_per_period(history, grains)
    return period_ends.select(
        "grain", *SEGMENT, "period_start", unpivot_metrics(metric_names)
    )


def totals_vs_uniques(history: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return the latest total, unique member count and active share per segment and metric."""
    return (
        latest_rows(history)
        .select("*", unpivot_metrics(metric_names))
        .selectExpr(
            *SEGMENT,
            "metric",
            "segment_name",
            "event_date",
            "total",
            "uniques",
            "try_divide(uniques, segment_population) AS active_share",
        )
    )


def rank_segments(
    history: DataFrame, kpis: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` segments by the latest value of each KPI column.

    Each task emits only its local top rows, which keeps the final sort small.
    """
    values = {kpi: {"value": F.col(kpi).cast("double")} for kpi in kpis}
    rank_window = Window.partitionBy("kpi").orderBy(F.desc("value"), *SEGMENT)
    return (
        latest_rows(history)
        .select(*SEGMENT, "segment_name", "event_date", explode_variants("kpi", values))
        .dropna(subset="value")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("kpi", "rank", *SEGMENT, "segment_name", "event_date", "value")
    )


def population_anomalies(
    history: DataFrame, days: int = 7, tolerance: float = 0.5, min_change: int = 5
) -> DataFrame:
    """Find dates when a population deviates from its `baseline`, the median of the prior `days`.

    The deviation must exceed `tolerance` times the baseline and be at least `min_change`.
    `rule_changed` indicates whether the rule was different on any of those days.
    """
    if days < 1 or days % 2 == 0:
        raise SettingsError("the baseline needs an odd number of days")
    baseline_window = (
        f"{_PER_SEGMENT_BY_DATE} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
    )
    recent_populations = f"collect_list(population) OVER ({baseline_window})"
    deviation = F.abs(F.col("population") - F.col("baseline"))
    return (
        _daily_versions(history)
        .selectExpr(
            *SEGMENT,
            "event_date",
            "population",
            f"get(sort_array({recent_populations}), {days // 2}) AS baseline",
            f"version != lag(version, {days}) OVER ({_PER_SEGMENT_BY_DATE}) AS rule_changed",
        )
        .filter("rule_changed IS NOT NULL")
        .filter((deviation > F.col("baseline") * tolerance) & (deviation >= min_change))
    )


def population_forecast(
    history: DataFrame, horizons: Sequence[int] = (7, 28), min_points: int = 7
) -> DataFrame:
    """Forecast each segment's population by linear regression over its latest rule version."""
    current_version = (
        _daily_versions(history)
        .selectExpr(
            "*",
            f"max(version) OVER ({_PER_SEGMENT}) AS last_version",
            f"max(event_date) OVER ({_PER_SEGMENT}) AS last_date",
        )
        .filter("version = last_version")
    )
    day_offset = F.datediff("event_date", "last_date")
    return (
        current_version.groupBy(*SEGMENT, "last_date")
        .agg(
            F.count("*").alias("points"),
            F.regr_intercept("population", day_offset).alias("level"),
            F.regr_slope("population", day_offset).alias("slope"),
        )
        .filter(F.col("points") >= max(min_points, 2))
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .selectExpr(
            *SEGMENT,
            "horizon_days",
            "points",
            "date_add(last_date, horizon_days) AS forecast_date",
            "greatest(level + slope * horizon_days, 0) AS forecast",
        )
    )
