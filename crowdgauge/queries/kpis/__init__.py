"""Queries that compute the uniques, total and average of metrics per segment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge import presets
from crowdgauge.columns import KPI_PARTS, PROFILE_ID, SEGMENT
from crowdgauge.config import RunSettings
from crowdgauge.operators import behavior, kpis
from crowdgauge.operators.audiences import Audiences
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.membership import behavior_segment_members
from crowdgauge.plans import daily
from crowdgauge.plans import history as history_jobs
from crowdgauge.plans.incremental import update_kpis
from crowdgauge.plans.metrics import store_metric_tables, store_segment_kpis
from crowdgauge.presets import DEFAULT_METRICS
from crowdgauge.queries.catalog import tracked_segments
from crowdgauge.queries.defaults import (
    AS_OF,
    LAST_DAY,
    OPEN_RANGE,
    RUN_DATE,
    SCHEDULE,
    WINDOW,
    create_temp_warehouse,
)
from crowdgauge.sources.inputs import Inputs
from crowdgauge.specs import Metric
from crowdgauge.windows import ALL_TIME, TimeWindow, date_range

CUSTOM_METRICS = (
    Metric("largest_order", "purchases", "max", "order_value"),
    Metric("priced_orders", "purchases", "count", "order_value"),
    Metric(
        "margin",
        "purchases",
        "sum",
        "read_amount(order_value) - 5L * quantity",
        "quantity > 0",
    ),
    Metric(
        "product_seconds",
        "pageviews",
        "median",
        "seconds_on_page",
        "contains(url, '/p/')",
    ),
)

# A shop without a segment catalog, which defines its own tables, rules and metrics.
SHOP_FEATURES = (
    Metric("orders", "orders", key="c_custkey", time_col="o_orderdate"),
    Metric("events", "events", key="c_custkey", time_col="ts"),
)
SHOP_RULES = {
    101: "c_acctbal > 0",
    102: "c_acctbal >= 7500",
    103: "c_mktsegment IN ('AUTOMOBILE', 'MACHINERY')",
    104: "c_mktsegment = 'BUILDING' AND c_acctbal < 2000",
    105: "orders >= 14",
    106: "events = 0",
}
SHOP_METRICS = (
    Metric(
        "pageviews",
        "events",
        where="event_type = 'view'",
        key="c_custkey",
        time_col="ts",
    ),
    Metric(
        "spend",
        "orders",
        "sum",
        "IF(abs(o_totalprice) < double('inf'), round(o_totalprice, 2), NULL)",
        key="c_custkey",
        time_col="o_orderdate",
    ),
)


def _stored_members_kpis(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[Metric],
    window: TimeWindow = WINDOW,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return kpis.segment_metrics(inputs["memberships"], inputs, metrics, window)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on a copy of the existing history and return today's snapshot."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.history.replace_dates(inputs["kpi_history"])
    return daily.run_snapshot(
        inputs, RunSettings(warehouse.location, warehouse.prefix), AS_OF
    )


def run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from raw API responses and imported SQL to build an initial snapshot."""
    settings = RunSettings(
        create_temp_warehouse(spark).location,
        catalog_from="responses",
        members_from="sql",
    )
    return daily.run_snapshot(Inputs(spark, data_dir), settings, AS_OF)


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one wide row of nine metrics per tracked segment from catalog, profiles and events."""
    inputs = Inputs(spark, data_dir)
    audiences = Audiences(tracked_segments(inputs))
    return store_segment_kpis(
        create_temp_warehouse(spark), audiences, inputs, DEFAULT_METRICS, WINDOW
    )


def metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine per-metric KPI tables from stored memberships and return their union."""
    inputs = Inputs(spark, data_dir)
    tables = store_metric_tables(
        create_temp_warehouse(spark),
        inputs["memberships"],
        inputs,
        DEFAULT_METRICS,
        WINDOW,
    )
    return union_all(
        kpis.strip_metric_prefix(tables[metric.name], metric).select(
            F.lit(metric.name).alias("metric"), "*"
        )
        for metric in DEFAULT_METRICS
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI history for the last 14 days."""
    inputs = Inputs(spark, data_dir)
    return history_jobs.backfill_history(
        create_temp_warehouse(spark).history,
        inputs["memberships"],
        inputs,
        DEFAULT_METRICS,
        RUN_DATE - timedelta(14),
        LAST_DAY,
        SCHEDULE,
    )


def incremental_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend KPIs for four daily runs: a full load, then three incremental loads."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    spend = presets.kpi_spend()
    daily_dfs = [
        update_kpis(warehouse, inputs["memberships"], inputs, [spend], day, SCHEDULE)
        for day in date_range(RUN_DATE - timedelta(3), RUN_DATE)
    ]
    kpis_df = kpis.strip_metric_prefix(union_all(daily_dfs), spend)
    return kpis_df.select("event_date", *SEGMENT, *KPI_PARTS)


def scan_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each metric source that are valid for KPIs, and the rest by reason."""
    inputs = Inputs(spark, data_dir)
    return behavior.source_health(
        inputs, DEFAULT_METRICS, inputs["profiles"], OPEN_RANGE
    )


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine metrics for every profile with an event in the lookback window."""
    email_events = Metric("email_events", "email_activity")
    metrics_df = behavior.profile_metrics(
        Inputs(spark, data_dir), [*DEFAULT_METRICS, email_events], WINDOW
    )
    metrics_df = metrics_df.withColumn("spend", presets.kpi_spend().amount.to_cents())
    return metrics_df.select(PROFILE_ID, *(metric.name for metric in DEFAULT_METRICS))


def kpis_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email sends and opens per segment, with no time filter."""
    metrics = [presets.kpi_email_sends(), presets.kpi_email_opens()]
    return _stored_members_kpis(spark, data_dir, metrics, ALL_TIME)


def kpis_fixed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and orders per segment since tracking began and for the last calendar quarter."""
    inputs = Inputs(spark, data_dir)
    metrics = [presets.kpi_spend(), presets.kpi_orders_count()]
    ranges = {
        "open": OPEN_RANGE,
        "quarter": TimeWindow.between("2025-01-01", "2025-04-01"),
    }
    return kpis.segment_metrics_by_window(
        inputs["memberships"], inputs, metrics, ranges, "range_name"
    )


def kpis_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views per segment for four lookback windows ending at the start of yesterday."""
    inputs = Inputs(spark, data_dir)
    metric = presets.kpi_pageviews()
    windows = {
        offset: TimeWindow.lookback(offset, LAST_DAY)
        for offset in ("-2w", "-30d", "-1M", "-20M")
    }
    kpis_df = kpis.segment_metrics_by_window(
        inputs["memberships"], inputs, [metric], windows, "lookback"
    )
    return kpis.strip_metric_prefix(kpis_df, metric)


def kpis_by_alt_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per segment, using `alt_id` as the join key."""
    return _stored_members_kpis(
        spark, data_dir, [replace(presets.kpi_spend(), key="alt_id")]
    )


def kpi_email_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email clicks per segment."""
    return _stored_members_kpis(spark, data_dir, [presets.kpi_email_clicks()])


def kpi_items_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute items purchased per segment."""
    return _stored_members_kpis(spark, data_dir, [presets.kpi_items_purchased()])


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four user-defined metrics per segment: a maximum, a count, a margin and a median."""
    return (
        _stored_members_kpis(spark, data_dir, CUSTOM_METRICS)
        .select(
            *SEGMENT, kpis.unpivot_metrics(metric.name for metric in CUSTOM_METRICS)
        )
        .dropna(subset="uniques")
        .select("metric", *SEGMENT, *KPI_PARTS)
    )


def adhoc_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population, page views and spend for six ad hoc segments from a shop's own tables."""
    inputs = Inputs(spark, data_dir)
    join_key = "c_custkey"
    sources = {
        "events": inputs["events"].withColumnRenamed("user_id", join_key),
        "orders": inputs["orders"].withColumnRenamed("o_custkey", join_key),
    }
    members_df = behavior_segment_members(
        inputs["customer"],
        sources,
        SHOP_FEATURES,
        SHOP_RULES,
        id_cols=[join_key],
        label="segment_id",
    )
    return kpis.segment_metrics(
        members_df,
        sources,
        SHOP_METRICS,
        TimeWindow.between("2000-01-01", "2024-01-16"),
        segment=["segment_id"],
        identity_keys=[join_key],
        with_population=True,
    ).withColumn("segment_id", F.col("segment_id").cast("bigint"))
