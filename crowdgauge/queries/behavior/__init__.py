"""Queries on the web, purchase and email behavior of segment members."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import activity, campaigns, experiments, reach, sales
from crowdgauge.operators.kpis import strip_metric_prefix
from crowdgauge.presets import (
    kpi_email_clicks,
    kpi_email_opens,
    kpi_email_sends,
    kpi_pageviews,
)
from crowdgauge.queries.defaults import FIRST_DAY, LAST_DAY, RUN_DATE, SCHEDULE, WINDOW
from crowdgauge.sources.inputs import Inputs
from crowdgauge.windows import TimeWindow

EMAIL_METRICS = (kpi_email_sends(), kpi_email_opens(), kpi_email_clicks())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and spend by folder, parent and account, counting each profile once."""
    inputs = Inputs(spark, data_dir)
    return reach.kpi_rollup(inputs["memberships"], inputs, WINDOW)


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's purchase rate lift over the rest of its parent."""
    inputs = Inputs(spark, data_dir)
    tables = [
        inputs[name] for name in ("memberships", "v4_segments", "profiles", "purchases")
    ]
    return reach.segment_lift(*tables, WINDOW)


def daily_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page view KPIs by segment and event date."""
    inputs = Inputs(spark, data_dir)
    metric = kpi_pageviews()
    daily = activity.daily_activity(
        inputs["memberships"], inputs["pageviews"], [metric], WINDOW
    )
    return strip_metric_prefix(daily, metric)


def daily_email_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email send, open and click KPIs by segment and event date."""
    inputs = Inputs(spark, data_dir)
    metrics = EMAIL_METRICS
    return activity.daily_activity(
        inputs["memberships"], inputs["email_activity"], metrics, WINDOW
    )


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members per segment and day over rolling 1-, 7- and 30-day windows."""
    inputs = Inputs(spark, data_dir)
    email_engagement = inputs["email_activity"].filter(
        "event_type IN ('open', 'click')"
    )
    events = [inputs["pageviews"], inputs["purchases"], email_engagement]
    return activity.rolling_active_members(
        inputs["memberships"], events, FIRST_DAY, LAST_DAY
    )


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving rows changed daily page view KPIs after the next morning's run."""
    inputs = Inputs(spark, data_dir)
    window = TimeWindow.between(FIRST_DAY, RUN_DATE)
    return activity.late_row_restatement(
        inputs["memberships"], inputs["pageviews"], window, SCHEDULE
    )


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average order value per segment, deduplicating resent orders."""
    inputs = Inputs(spark, data_dir)
    return sales.order_value_summary(inputs["memberships"], inputs["purchases"], WINDOW)


def weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers, revenue and growth per segment for each full week in the lookback window."""
    inputs = Inputs(spark, data_dir)
    first_week = FIRST_DAY + timedelta(-FIRST_DAY.weekday() % 7)
    last_week = RUN_DATE - timedelta(RUN_DATE.weekday() + 7)
    return sales.weekly_revenue_growth(
        inputs["memberships"], inputs["purchases"], first_week, last_week
    )


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each segment's ad clicks by UTM campaign and medium."""
    inputs = Inputs(spark, data_dir)
    return campaigns.campaign_kpis(inputs["memberships"], inputs["pageviews"], WINDOW)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by segment and campaign using 7-day last-click attribution."""
    inputs = Inputs(spark, data_dir)
    attributed = campaigns.attribute_purchases(
        inputs["purchases"], inputs["pageviews"], WINDOW
    )
    return campaigns.campaign_revenue(inputs["memberships"], attributed)


def email_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members at each funnel stage (send, open, click) by segment and email campaign."""
    inputs = Inputs(spark, data_dir)
    return campaigns.email_funnel(
        inputs["memberships"], inputs["email_activity"], WINDOW
    )


def ab_test_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend per member between A/B test variants, with the difference's standard error."""
    inputs = Inputs(spark, data_dir)
    return experiments.ab_test_spend(inputs["memberships"], inputs["purchases"], WINDOW)
