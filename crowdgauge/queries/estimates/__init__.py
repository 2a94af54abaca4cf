"""Queries that return estimates from sketches or statistical models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import sketches, uplift
from crowdgauge.plans.metrics import store_daily_summaries
from crowdgauge.plans.propensity import predict_buyers
from crowdgauge.presets import DEFAULT_METRICS, kpi_pageviews, kpi_spend
from crowdgauge.queries.defaults import (
    AS_OF,
    FIRST_DAY,
    LAST_DAY,
    WINDOW,
    create_temp_warehouse,
)
from crowdgauge.sources.inputs import Inputs

# Use the latest quarter with known outcomes so that predictions can be evaluated.
PREDICTED_QUARTER = date(2025, 1, 1)


def approx_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active members per segment for each of the nine metrics, to within about 2%."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_uniques(
        inputs["memberships"], inputs, DEFAULT_METRICS, WINDOW
    )


def approx_period_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily summaries into monthly and quarterly views and unique visitors per segment."""
    inputs = Inputs(spark, data_dir)
    summaries = store_daily_summaries(
        create_temp_warehouse(spark),
        inputs["memberships"],
        inputs,
        kpi_pageviews(),
        FIRST_DAY,
        AS_OF,
    )
    period_kpis = sketches.period_uniques(summaries, ["month", "quarter"])
    return period_kpis.withColumnRenamed("total", "views")


def approx_similar_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment pairs across the account with a member overlap of roughly 50% or more."""
    return sketches.approx_similar_segments(Inputs(spark, data_dir)["memberships"])


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of spend per buyer in each segment."""
    inputs = Inputs(spark, data_dir)
    percentiles = sketches.approx_percentiles(
        inputs["memberships"], inputs, kpi_spend(), WINDOW
    )
    return percentiles.withColumnRenamed("members", "buyers")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's purchase probability for a quarter from prior behavior."""
    inputs = Inputs(spark, data_dir)
    return predict_buyers(
        create_temp_warehouse(spark), inputs["memberships"], inputs, PREDICTED_QUARTER
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental views and revenue from each email campaign, per segment."""
    inputs = Inputs(spark, data_dir)
    return uplift.campaign_uplift(inputs["memberships"], inputs, FIRST_DAY, LAST_DAY)
