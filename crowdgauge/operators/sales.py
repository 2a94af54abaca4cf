"""Orders and revenue per segment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.functions.dates import date_series, period_start, utc_day
from crowdgauge.functions.numbers import Amount, read_amount
from crowdgauge.operators.behavior import (
    event_seconds,
    filter_window,
    aggregate_source_metrics,
)
from crowdgauge.operators.frames import fill_missing_dates, first_per_key
from crowdgauge.operators.kpis import join_member_metrics, join_member_series
from crowdgauge.presets import kpi_spend
from crowdgauge.windows import TimeWindow


def latest_orders(purchases: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each order, with its parsed `amount`."""
    sort_cols = ["loaded_at", "time", "amount", PROFILE_ID]
    orders = purchases.withColumn("amount", read_amount("order_value"))
    orders = orders.select("order_id", "order_value", *sort_cols)
    return first_per_key(
        orders, ["order_id"], [F.desc_nulls_last(name) for name in sort_cols]
    )


def order_value_summary(
    membership: DataFrame, purchases: DataFrame, window: TimeWindow
) -> DataFrame:
    """Summarize deduplicated orders per segment: order and refund counts, total and mean value."""
    per_profile = (
        filter_window(latest_orders(purchases), window)
        .groupBy(PROFILE_ID)
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(amount) AS priced_orders"),
            F.expr("count_if(amount < 0) AS refunds"),
            *Amount.of_text("order_value").apply("sum({})").columns("amount"),
        )
    )
    total = Amount.named("amount").apply("sum({})")
    return (
        join_member_metrics(membership, per_profile)
        .groupBy(*SEGMENT)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "priced_orders", "refunds")
            ),
            total.to_cents().alias("order_value_total"),
            total.mean_to_cents("sum(priced_orders)").alias("order_value_average"),
        )
    )


def weekly_revenue_growth(
    membership: DataFrame, purchases: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Compute weekly buyers, revenue, running revenue and growth per segment, including empty weeks."""
    if first_week.weekday() or last_week.weekday():
        raise SettingsError("weeks are named by their Monday")
    week_start = period_start(utc_day(event_seconds(purchases)), "week")
    per_profile = aggregate_source_metrics(
        purchases.withColumn("week_start", week_start),
        [kpi_spend()],
        TimeWindow.between(first_week, last_week + timedelta(7)),
        by=["week_start"],
    )
    spend = kpi_spend().amount.apply("sum({})")
    weekly_totals = (
        join_member_series(membership, per_profile)
        .groupBy(*SEGMENT, "week_start")
        .agg(F.count("*").alias("buyers"), *spend.columns("revenue"))
    )
    segments = membership.select(*SEGMENT).distinct()
    window_sql = f"OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY week_start)"
    revenue, running_revenue, previous_revenue, revenue_change = (
        Amount.named("revenue").apply(template.replace("OVER", window_sql)).as_double()
        for template in ("{}", "sum({}) OVER", "lag({}) OVER", "{} - lag({}) OVER")
    )
    weeks = date_series(first_week, last_week, 7)
    return fill_missing_dates(weekly_totals, segments, "week_start", weeks).select(
        *SEGMENT,
        "week_start",
        "buyers",
        revenue.alias("revenue"),
        running_revenue.alias("running_revenue"),
        F.try_divide(revenue_change, F.abs(previous_revenue)).alias("growth"),
    )
