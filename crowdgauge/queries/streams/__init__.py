"""Queries that run a streaming job over input files and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.presets import DEFAULT_METRICS, kpi_ad_clicks, kpi_pageviews, kpi_spend
from crowdgauge.queries.defaults import create_temp_warehouse
from crowdgauge.sources.inputs import Inputs
from crowdgauge.sources.schemas import run_schema
from crowdgauge.streaming import (
    email_counters,
    realtime_members,
    rule_alerts,
    snapshots,
    window_kpis,
)
from crowdgauge.streaming.window_kpis import Windowing
from crowdgauge.windows import DAY, WEEK


def stream_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page view and ad click KPIs per segment, allowing three days of lateness."""
    inputs = Inputs(spark, data_dir)
    return window_kpis.stream_segment_kpis(
        create_temp_warehouse(spark),
        inputs.stream("pageviews"),
        inputs["memberships"],
        [kpi_pageviews(), kpi_ad_clicks()],
        Windowing(length=DAY, slide=DAY, delay=3 * DAY),
    ).read()


def stream_sliding_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment spend in 4-week windows starting each Monday, allowing 3 days of lateness."""
    inputs = Inputs(spark, data_dir)
    table = window_kpis.stream_segment_kpis(
        create_temp_warehouse(spark),
        inputs.stream("purchases"),
        inputs["memberships"],
        [kpi_spend()],
        Windowing(length=4 * WEEK, slide=WEEK, delay=3 * DAY),
    )
    return table.read().drop("metric")


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI history from a stream of runs, flagging rule changes."""
    schema = run_schema([metric.name for metric in DEFAULT_METRICS])
    runs_df = Inputs(spark, data_dir).stream("kpi_history", schema)
    return snapshots.stream_snapshots(create_temp_warehouse(spark), runs_df)


def stream_profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email counters per profile, deduplicating redelivered events."""
    emails_df = Inputs(spark, data_dir).stream("email_activity")
    return email_counters.stream_email_counters(
        create_temp_warehouse(spark), emails_df
    ).read()


def stream_realtime_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of realtime segments after processing all page views and purchases."""
    inputs = Inputs(spark, data_dir)
    streams = {name: inputs.stream(name) for name in ("pageviews", "purchases")}
    return realtime_members.stream_realtime_members(
        create_temp_warehouse(spark), inputs["v4_segments"], inputs["profiles"], streams
    )


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each API response whose SQL changes its segment's previous rule."""
    responses_df = Inputs(spark, data_dir).stream("api_responses")
    return (
        rule_alerts.stream_rule_alerts(create_temp_warehouse(spark), responses_df)
        .read()
        .drop("batch")
    )
