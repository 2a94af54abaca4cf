"""Write KPI tables and daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import IDENTITY_KEYS, SEGMENT
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.kpis import segment_metrics
from crowdgauge.operators.segment_kpis import segment_kpis
from crowdgauge.operators.sketches import daily_summaries
from crowdgauge.sources.files import ScratchDir, materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.sources.tables import Warehouse
from crowdgauge.specs import Metric
from crowdgauge.windows import DateTimeLike, TimeWindow, to_utc


def store_segment_kpis(
    warehouse: Warehouse,
    audiences: Audiences,
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow,
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> DataFrame:
    """Overwrite the wide `segment_kpis` table directly from rules, without a membership table."""
    kpis = segment_kpis(audiences, sources, metrics, window, identity_keys)
    return warehouse.table("segment_kpis").replace(kpis)


def store_metric_tables(
    warehouse: Warehouse,
    membership: DataFrame,
    sources: Sources,
    metrics: Sequence[Metric],
    window: TimeWindow,
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> dict[str, DataFrame]:
    """Overwrite one table per metric, named after it, with the KPIs of its active segments.

    All metrics are computed together, and only the final result is split into tables.
    """
    kpis = segment_metrics(
        membership, sources, metrics, window, identity_keys=identity_keys
    )
    with ScratchDir(warehouse.spark):
        return split_metric_tables(warehouse, materialize(kpis), metrics)


def split_metric_tables(
    warehouse: Warehouse, kpis: DataFrame, metrics: Sequence[Metric]
) -> dict[str, DataFrame]:
    """Write one table per metric from a materialized wide KPI table. See `store_metric_tables`."""
    warehouse.require_unreserved(metric.name for metric in metrics)
    return warehouse.replace_all(
        {
            metric.name: kpis.select(*SEGMENT, *metric.kpi_columns).dropna(
                how="all", subset=metric.kpi_columns
            )
            for metric in metrics
        }
    )


def store_daily_summaries(
    warehouse: Warehouse,
    membership: DataFrame,
    sources: Sources,
    metric: Metric,
    start: DateTimeLike,
    end: DateTimeLike,
) -> DataFrame:
    """Update `<metric>_summaries` up to `end` and return the full table.

    The table is partitioned by month, so recomputation begins on the first day of the month
    containing `start`. Earlier partitions are left unchanged.
    """
    window = TimeWindow.between(to_utc(start).date().replace(day=1), end)
    summaries = daily_summaries(membership, sources[metric.source], metric, window)
    summaries = summaries.withColumn("month", F.trunc("day", "month"))
    table = warehouse.dated(f"{metric.name}_summaries", "month")
    table.replace_dates(summaries)
    return table.read_like(summaries)
