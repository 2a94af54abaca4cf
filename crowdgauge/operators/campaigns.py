"""Marketing campaign performance and attribution by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.errors import SettingsError
from crowdgauge.functions.numbers import Amount
from crowdgauge.functions.text import url_query_param
from crowdgauge.operators.behavior import event_seconds, filter_window
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.kpis import (
    join_member_series,
    segment_metrics_by,
    strip_metric_prefix,
)
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.presets import kpi_ad_clicks
from crowdgauge.windows import WEEK, TimeWindow

# Length, in attribution periods, of each independently sorted block of a profile's timeline.
_PERIODS_PER_BLOCK = 4

_REVENUE = Amount.named("revenue").apply("sum({})")


def campaign_kpis(
    membership: DataFrame, pageviews: DataFrame, window: TimeWindow
) -> DataFrame:
    """Compute ad click KPIs per segment and the URL's UTM `campaign` and `medium`."""
    click_metric = kpi_ad_clicks()
    utm_params = {
        "campaign": url_query_param("url", "utm_campaign"),
        "medium": url_query_param("url", "utm_medium"),
    }
    kpis = segment_metrics_by(membership, pageviews, [click_metric], window, utm_params)
    return strip_metric_prefix(kpis, click_metric)


def attribute_purchases(
    purchases: DataFrame, pageviews: DataFrame, window: TimeWindow, max_age: int = WEEK
) -> DataFrame:
    """Compute last-click attributed `orders` and `revenue` (an `Amount`) per profile and campaign.

    A purchase is attributed to the profile's last tagged pageview at most `max_age` seconds before
    it, or to a null `campaign`. Instead of being joined, pageviews and purchases are unioned into a
    timeline of one row per second and partitioned into time blocks, so a task sorts a bounded
    number of rows even for a hot profile such as a shared terminal. Clicks near the end of a block
    are replicated into the next one.
    """
    if max_age < 1:
        raise SettingsError("the attribution period must be at least one second")
    click_window = TimeWindow(
        None if window.start is None else window.start - max_age, window.end
    )
    tagged_views = filter_window(pageviews, click_window).filter(
        F.lower("url").contains("utm_campaign=")
    )
    clicks = tagged_views.select(
        PROFILE_ID,
        event_seconds(pageviews).alias("second"),
        url_query_param("url", "utm_campaign").alias("campaign"),
    )
    orders = filter_window(purchases, window).select(
        PROFILE_ID,
        event_seconds(purchases).alias("second"),
        F.lit(1).alias("orders"),
        *Amount.of_text("order_value").columns("revenue"),
    )
    sums = [F.sum("orders").alias("orders"), *_REVENUE.columns("revenue")]
    block_seconds = _PERIODS_PER_BLOCK * max_age
    blocks_sql = f"""sequence(floor(second / {block_seconds}),
                          floor((second + IF(campaign IS NULL, 0, {max_age})) / {block_seconds}))"""
    running_window = (
        Window.partitionBy(PROFILE_ID, "block")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    click = F.expr("IF(campaign IS NULL, NULL, struct(second, campaign))")
    attributed_campaign = F.expr(
        f"IF(second - click.second <= {max_age}, click.campaign, NULL)"
    )
    return (
        union_all([clicks, orders])
        .dropna(subset=[PROFILE_ID, "second"])
        .groupBy(PROFILE_ID, "second")
        .agg(F.min("campaign").alias("campaign"), *sums)
        .selectExpr("*", f"posexplode({blocks_sql}) AS (copy, block)")
        .withColumn("click", F.last(click, ignorenulls=True).over(running_window))
        .filter("copy = 0 AND orders IS NOT NULL")
        .groupBy(PROFILE_ID, attributed_campaign.alias("campaign"))
        .agg(*sums)
    )


def campaign_revenue(
    membership: DataFrame, attributed_purchases: DataFrame
) -> DataFrame:
    """Aggregate the output of `attribute_purchases` by segment and campaign."""
    return (
        join_member_series(membership, attributed_purchases)
        .groupBy(*SEGMENT, "campaign")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("buyers"),
            _REVENUE.to_cents().alias("revenue"),
        )
    )


def email_funnel(
    membership: DataFrame, emails: DataFrame, window: TimeWindow
) -> DataFrame:
    """Count members at each ordered funnel stage (send, open, click) per segment and campaign."""
    recipient_keys = [PROFILE_ID, "campaign"]
    events = filter_window(emails, window).dropna(subset=recipient_keys)
    reached = (
        events.filter("event_type IN ('send', 'click')")
        .groupBy(*recipient_keys)
        .agg(
            F.expr("min(time) FILTER (WHERE event_type = 'send') AS first_send"),
            F.expr("max(time) FILTER (WHERE event_type = 'click') AS last_click"),
        )
        .filter("first_send IS NOT NULL")
    )
    opens = events.filter("event_type = 'open'").select(*recipient_keys, "time")
    opened = (
        skew_aware_join(opens, reached, recipient_keys)
        .filter("time >= first_send")
        .groupBy(*recipient_keys)
        .agg(F.expr("count_if(last_click >= time) > 0 AS clicked"))
    )
    return (
        join_member_series(membership, reached.join(opened, recipient_keys, "left"))
        .groupBy(*SEGMENT, "campaign")
        .agg(
            F.expr("count(*) AS reached"),
            F.expr("count(clicked) AS opened"),
            F.expr("count_if(clicked) AS clicked"),
        )
        .selectExpr(
            "*",
            "opened / reached AS open_rate",
            "try_divide(clicked, opened) AS click_rate",
        )
    )
