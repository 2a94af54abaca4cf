"""Queries on the KPI history: snapshot storage, rule change tracking and dashboard metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.columns import SEGMENT
from crowdgauge.config import ReportingModel
from crowdgauge.operators import experiments, history, reporting, rule_changes, trends
from crowdgauge.operators.catalog import build_catalog
from crowdgauge.plans import history as history_jobs
from crowdgauge.plans.reporting import publish_with_schema, refresh_reporting
from crowdgauge.presets import (
    DEFAULT_METRICS,
    kpi_email_clicks,
    kpi_items_purchased,
    kpi_pageviews,
    kpi_spend,
)
from crowdgauge.queries.defaults import AS_OF, RUN_DATE, WINDOW, create_temp_warehouse
from crowdgauge.sources.inputs import Inputs
from crowdgauge.specs import ColumnTypes, Relation

METRIC_NAMES = [metric.name for metric in DEFAULT_METRICS]

DASHBOARD = ReportingModel(
    tables=("history", "catalog"),
    types=ColumnTypes(
        date=("event_date", "run_date"),
        text=("segment_id",),
        float=("segment_population", "segment_id"),
        bigint=("v5_flag",),
    ),
)
SOURCE_TABLES = ReportingModel(
    tables=("profiles", "purchases", "memberships", "v4_segments"),
    types=ColumnTypes(
        date=("time", "event_date"),
        text=("segment_id",),
        float=("order_value", "segment_id"),
        bigint=("v5_flag",),
    ),
)
CURRENT_CATALOG = (
    Relation("kpi_history", "segment_id", "v4_segments", "id"),
    Relation("v4_segments", "segment_folder_id", "v4_folders", "id"),
    Relation("v4_segments", "ps_id", "v4_parents", "id"),
)
RANKED_KPIS = (
    "pageviews_total",
    "pageviews_average",
    "spend_total",
    "spend_average",
    "email_opens_total",
    "email_opens_average",
)
COMPARED_KPIS = (
    "segment_population",
    "pageviews_average",
    "spend_total",
    "spend_average",
    "email_opens_average",
)


def _read_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["kpi_history"]


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from the latest run of each date, with rule changes flagged."""
    return history_jobs.append_snapshots(
        create_temp_warehouse(spark).history, _read_kpi_history(spark, data_dir)
    )


def extend_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a run that keeps spend, adds two metrics and drops eight."""
    inputs = Inputs(spark, data_dir)
    table = create_temp_warehouse(spark).history
    table.replace_dates(inputs["kpi_history"].distinct())
    metrics = [kpi_spend(), kpi_email_clicks(), kpi_items_purchased()]
    df = history_jobs.add_run(
        table, inputs["memberships"], inputs, metrics, WINDOW, AS_OF
    )
    df = df.unionByName(inputs["kpi_history"].limit(0), allowMissingColumns=True)
    kpi_columns = (
        name for metric in [kpi_pageviews(), *metrics] for name in metric.kpi_columns
    )
    return df.select("event_date", "time", *SEGMENT, *kpi_columns)


def thin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample history older than 28 days to end-of-week snapshots and rule changes."""
    runs = _read_kpi_history(spark, data_dir)
    table = create_temp_warehouse(spark).history
    table.replace_dates(runs)
    return (
        history_jobs.downsample_history(table, RUN_DATE, full_days=28)
        if table.dates()
        else runs
    )


def reporting_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns of four published tables, with their types and values lost in casts."""
    return publish_with_schema(
        create_temp_warehouse(spark), Inputs(spark, data_dir), SOURCE_TABLES
    )


def reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and catalog with reporting types, and return the published history."""
    inputs = Inputs(spark, data_dir)
    tables = {"history": inputs["kpi_history"], "catalog": build_catalog(inputs)}
    return refresh_reporting(create_temp_warehouse(spark), tables, DASHBOARD)["history"]


def join_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each history row with its segment's current name, folder and parent."""
    joined = reporting.join_relations(
        Inputs(spark, data_dir), "kpi_history", CURRENT_CATALOG
    )
    return joined.selectExpr(
        "event_date",
        "time",
        "ps_name",
        "segment_id",
        "segment_population",
        "spend_total",
        "v4_segments_name AS current_name",
        "v4_segments_population AS current_population",
        "v4_segments_realtime AS realtime",
        "v4_folders_name AS current_folder",
        "v4_parents_name AS current_parent",
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent snapshot, which is the baseline for the next run."""
    return history.latest_snapshot(_read_kpi_history(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPIs for every segment ever tracked."""
    return history.latest_kpis(_read_kpi_history(spark, data_dir))


def slice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history by parent, folder, segment name and date range, as the dashboard does."""
    return history.slice_history(
        _read_kpi_history(spark, data_dir),
        parents="ml_",
        folders=("RFM Segments", "NBA Offers", "Next Season", "Split Tests"),
        segments=r"buyers|browsers|readers|regulars| [ab]\z",
        start=date(2025, 3, 1),
        end=date(2025, 3, 25),
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each segment's history."""
    return history.history_gaps(_read_kpi_history(spark, data_dir))


def flag_unseen_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments in each run whose rule was not used by any segment in the previous run."""
    return rule_changes.flag_unseen_rule(_read_kpi_history(spark, data_dir))


def rule_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's rule alongside the previous rule for the same segment name."""
    return rule_changes.rule_change_history(_read_kpi_history(spark, data_dir))


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each segment's rule versions, with effective dates and pre/post-change population."""
    return rule_changes.rule_versions(_read_kpi_history(spark, data_dir))


def harmful_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule changes followed by a drop in population or spend, and flag those reverted."""
    return rule_changes.harmful_rule_changes(_read_kpi_history(spark, data_dir))


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's daily and weekly population, with absolute and relative change."""
    return trends.population_growth(_read_kpi_history(spark, data_dir))


def population_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily population anomalies against a recent baseline, flagging any rule change."""
    return trends.population_anomalies(_read_kpi_history(spark, data_dir))


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment population one and four weeks ahead from the trend under its latest rule."""
    return trends.population_forecast(_read_kpi_history(spark, data_dir))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly trends for each segment's nine metrics."""
    return trends.kpi_trend(_read_kpi_history(spark, data_dir), METRIC_NAMES)


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten segments by total and average page views, spend and email opens."""
    return trends.rank_segments(_read_kpi_history(spark, data_dir), RANKED_KPIS)


def totals_vs_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest totals with the number of unique contributing members."""
    return trends.totals_vs_uniques(_read_kpi_history(spark, data_dir), METRIC_NAMES)


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily difference and lift between the two segments of each A/B test."""
    return experiments.compare_segments(
        _read_kpi_history(spark, data_dir), COMPARED_KPIS
    )
