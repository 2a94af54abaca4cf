"""Follow-up jobs that reuse the daily job's settings and its latest membership table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from crowdgauge.config import RunSettings
from crowdgauge.errors import SettingsError
from crowdgauge.operators.kpis import require_identity_keys
from crowdgauge.operators.selection import filter_segments, segment_dimension
from crowdgauge.plans.daily import service_responses
from crowdgauge.plans.history import backfill_history
from crowdgauge.plans.incremental import update_kpis
from crowdgauge.plans.membership import with_service_sql
from crowdgauge.sources.inputs import Inputs
from crowdgauge.sources.tables import Warehouse
from crowdgauge.streaming.window_kpis import Windowing, stream_segment_kpis


def _load_last_run(
    inputs: Inputs, settings: RunSettings
) -> tuple[Warehouse, DataFrame]:
    """Return the output warehouse and its membership table."""
    require_identity_keys(settings.metrics, settings.identity_keys)
    warehouse = Warehouse(inputs.spark, settings.output, settings.prefix)
    if not warehouse.table("membership").exists():
        raise SettingsError(
            f"{settings.output} has no member list yet; run the daily job first"
        )
    return warehouse, warehouse.table("membership").read()


def backfill_snapshots(
    inputs: Inputs,
    settings: RunSettings,
    first_run: date,
    last_run: date,
    hour: int,
    only_missing: bool = False,
) -> DataFrame:
    """Backfill the history using current segments and members, and return the stored range."""
    warehouse, membership = _load_last_run(inputs, settings)
    selected = filter_segments(warehouse.table("catalog").read(), settings.selection)
    if settings.members_from == "sql":
        selected = with_service_sql(selected, service_responses(inputs, settings))
    return backfill_history(
        warehouse.history,
        membership,
        inputs,
        settings.metrics,
        first_run,
        last_run,
        settings.window.schedule(hour),
        segment_dimension(selected),
        only_missing,
    )


def update_running_kpis(
    inputs: Inputs, settings: RunSettings, day: date, hour: int
) -> DataFrame:
    """Incrementally add a run to `running_kpis` from the rows loaded since the previous run."""
    warehouse, membership = _load_last_run(inputs, settings)
    schedule = settings.window.schedule(hour)
    return update_kpis(warehouse, membership, inputs, settings.metrics, day, schedule)


def update_window_kpis(
    inputs: Inputs,
    settings: RunSettings,
    windowing: Windowing,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new files from the metrics' source into KPI table `name` and return the full table."""
    source, *other_sources = {metric.source for metric in settings.metrics}
    if other_sources:
        raise SettingsError("the metrics of one stream must share their source")
    warehouse, membership = _load_last_run(inputs, settings)
    events = inputs.stream(source, files_per_batch=files_per_batch)
    table = stream_segment_kpis(
        warehouse, events, membership, settings.metrics, windowing, name
    )
    return table.read()
