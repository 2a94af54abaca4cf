"""Build the wide KPI table directly from selected segments, profiles and behaviour data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crowdgauge.columns import IDENTITY_KEYS
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.kpis import (
    require_identity_keys,
    segment_metrics,
    join_kpi_tables,
)
from crowdgauge.operators.selection import segment_dimension
from crowdgauge.presets import DEFAULT_METRICS
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric
from crowdgauge.windows import ALL_TIME, TimeWindow


def segment_kpis(
    audiences: Audiences,
    sources: Sources,
    metrics: Sequence[Metric] = DEFAULT_METRICS,
    window: TimeWindow = ALL_TIME,
    identity_keys: Sequence[str] = IDENTITY_KEYS,
) -> DataFrame:
    """Return one row per selected segment with its attributes, its rule and three KPIs per metric.

    Membership is never materialized. Profiles are partitioned by id for the join with their event
    counts. As long as the rules are broadcast, members keep that partitioning through deduplication
    and the join with their metrics. Only per-audience sums are shuffled after that.
    """
    require_identity_keys(metrics, identity_keys)
    metric_keys = list(dict.fromkeys(metric.key for metric in metrics))
    id_cols = list(dict.fromkeys([identity_keys[0], *metric_keys]))
    profiles = sources["profiles"].dropna(how="all", subset=metric_keys)
    per_audience = segment_metrics(
        audiences.members(profiles, sources, id_cols),
        sources,
        metrics,
        window,
        segment=["audience_id"],
        identity_keys=identity_keys,
    )
    dimension = segment_dimension(audiences.segments, "audience_id")
    return join_kpi_tables(dimension, [per_audience], ["audience_id"]).drop(
        "audience_id"
    )
