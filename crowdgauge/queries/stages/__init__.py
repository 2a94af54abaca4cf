"""Queries that expose the daily job's intermediate results for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.columns import CATALOG_COLUMNS, PROFILE_ID, SEGMENT
from crowdgauge.operators import behavior, catalog, kpis, rule_changes, selection
from crowdgauge.operators.history import last_run_per_date
from crowdgauge.presets import DEFAULT_METRICS, kpi_ad_clicks
from crowdgauge.queries.catalog import tracked_segments
from crowdgauge.queries.defaults import AS_OF, OPEN_RANGE, SCHEDULE, WINDOW
from crowdgauge.sources import responses
from crowdgauge.sources.inputs import Inputs


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid API responses with their rejection reasons."""
    kinds = [*responses.CATALOG_KINDS, responses.SQL_KIND]
    invalid_df = responses.unusable_responses(
        Inputs(spark, data_dir)["api_responses"], kinds
    )
    return invalid_df.select("response_id", "kind", "request_id", "status", "reason")


def flatten_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all v4 and v5 parents, including the empty ones that the catalog drops."""
    return catalog.flatten_exports(Inputs(spark, data_dir)).parents


def flatten_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent's v4 and v5 folders, including empty ones."""
    return catalog.flatten_exports(Inputs(spark, data_dir)).folders


def flatten_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return v4 and v5 segment records in a common schema, before the join to folders."""
    return catalog.flatten_exports(Inputs(spark, data_dir)).segments


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate catalog rows, including v5 records overridden by a v4 record."""
    joined_df = catalog.join_catalog(*catalog.flatten_exports(Inputs(spark, data_dir)))
    return catalog.clean_catalog(joined_df).select(*CATALOG_COLUMNS, "v5_record")


def resolve_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog segment with the resolved parent id used by the segment filters."""
    return selection.resolve_parent_id(catalog.build_catalog(Inputs(spark, data_dir)))


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked segment's dimension columns and rule, as written to the KPI table."""
    return selection.segment_dimension(tracked_segments(Inputs(spark, data_dir)))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases to the fixed time range since tracking began."""
    purchases_df = Inputs(spark, data_dir)["purchases"].drop("loaded_at")
    return behavior.filter_window(purchases_df, OPEN_RANGE)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter page views to ad clicks within the run's lookback window."""
    pageviews_df = Inputs(spark, data_dir)["pageviews"].drop("loaded_at")
    clicks_df = behavior.filter_behavior(pageviews_df, kpi_ad_clicks().where)
    return behavior.filter_lookback(clicks_df, "time", SCHEDULE.lookback, AS_OF)


def join_member_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's active members with their nine metric values, before aggregation."""
    inputs = Inputs(spark, data_dir)
    metrics_df = behavior.profile_metrics(inputs, DEFAULT_METRICS, WINDOW)
    joined_df = kpis.join_member_metrics(inputs["memberships"], metrics_df)
    return joined_df.select(
        *SEGMENT, PROFILE_ID, *(metric.name for metric in DEFAULT_METRICS)
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the nine metrics from stored memberships, one wide row per segment."""
    inputs = Inputs(spark, data_dir)
    return kpis.segment_metrics(inputs["memberships"], inputs, DEFAULT_METRICS, WINDOW)


def previous_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment ids and rules that the next run compares against to detect changes."""
    return rule_changes.previous_rules(Inputs(spark, data_dir)["kpi_history"])


def flag_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, for each date and segment, whether the rule is new since the previous date."""
    history_df = Inputs(spark, data_dir)["kpi_history"]
    snapshots_df = last_run_per_date(
        history_df.select("event_date", "time", *SEGMENT, "segment_query")
    )
    return rule_changes.flag_rule_change(snapshots_df).drop("date_unixtime")
