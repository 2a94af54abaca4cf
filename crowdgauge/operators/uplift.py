"""Estimate email campaign uplift in views and revenue using matched difference-in-differences.

A profile's *change* is its activity during a campaign minus its activity in a pre-period of equal
length. Within a segment, the change for recipients is compared with that for controls: members who
were not sent the campaign but match on tier, score and prior activity. Differencing removes fixed
differences between the two groups, and the comparison removes seasonality and trend. The remainder
is the campaign's effect under the parallel trends assumption.

Controls are never enumerated per campaign. Their totals are the stratum totals minus the recipient
totals, so the cost scales with the number of events rather than members times campaigns. Their
variance is therefore estimated between *panels*, random subsets of the members.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.functions.dates import utc_day
from crowdgauge.functions.numbers import read_amount
from crowdgauge.operators.behavior import event_seconds, filter_lookback, filter_window
from crowdgauge.operators.frames import union_all
from crowdgauge.operators.kpis import ROWS_PER_SERIES, distinct_members
from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources
from crowdgauge.windows import TimeWindow

OUTCOMES = ("views", "revenue")

# Profiles are matched on these attributes and on the magnitude of their page views before the first
# campaign. The latter keeps outliers such as shared terminals from being matched to typical users.
MATCHING_ATTRIBUTES = ("lower(trim(tier))", "score div 26")
ACTIVITY_LOOKBACK = "-6M"

NUM_PANELS = 64

# A send timestamp is invalid if the event was loaded before it, or more than this many days after.
_MAX_DELAY_DAYS = 30

_STRATUM_KEYS = [*SEGMENT, "stratum"]
_CELL_KEYS = [*_STRATUM_KEYS, "panel"]
_CAMPAIGN_KEYS = ["campaign", "first_day", "days"]


def _window_events_with_day(events: DataFrame, window: TimeWindow) -> DataFrame:
    in_window = filter_window(events, window).dropna(subset=PROFILE_ID)
    return in_window.withColumn("day", utc_day(event_seconds(events)))


def _campaign_sends(emails: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return each send's profile, campaign and `day`, using the load date for invalid timestamps."""
    sent_day, load_day = (
        utc_day(event_seconds(emails, column)) for column in ("time", "loaded_at")
    )
    invalid_time = sent_day.isNull() | ~F.datediff(load_day, sent_day).between(
        0, _MAX_DELAY_DAYS
    )
    return (
        emails.filter("event_type = 'send'")
        .select(
            PROFILE_ID,
            "campaign",
            F.when(invalid_time, load_day).otherwise(sent_day).alias("day"),
        )
        .dropna()
        .filter(F.col("day").between(first_day, last_day))
    )


def _campaign_periods(
    sends: DataFrame, last_day: date, follow_up_days: int
) -> DataFrame:
    """Return each campaign's period, from its first send through the follow-up of its last send."""
    end_day = F.least(F.date_add(F.max("day"), follow_up_days), F.lit(last_day))
    days = F.datediff(end_day, F.min("day")) + 1
    return sends.groupBy("campaign").agg(
        F.min("day").alias("first_day"), days.alias("days")
    )


def _daily_outcomes(sources: Sources, window: TimeWindow) -> DataFrame:
    views = _window_events_with_day(sources["pageviews"], window).selectExpr(
        PROFILE_ID, "day", "1D AS views"
    )
    revenue = _window_events_with_day(sources["purchases"], window).select(
        PROFILE_ID, "day", read_amount("order_value").alias("revenue")
    )
    return union_all([views, revenue]).groupBy(PROFILE_ID, "day").agg(*_sums())


def _stratified_members(
    membership: DataFrame, sources: Sources, first_day: date
) -> DataFrame:
    """Assign each distinct member a `stratum` of matching profiles and a `panel`."""
    attributes = F.min(F.struct(*map(F.expr, MATCHING_ATTRIBUTES))).alias("kind")
    prior_views = filter_lookback(
        sources["pageviews"], "time", ACTIVITY_LOOKBACK, first_day
    )
    activity_bucket = F.expr("floor(log(5, coalesce(count, 1) + 0.5))")
    return (
        distinct_members(membership)
        .join(
            sources["profiles"].groupBy(PROFILE_ID).agg(attributes), PROFILE_ID, "left"
        )
        .join(prior_views.groupBy(PROFILE_ID).count(), PROFILE_ID, "left")
        .select(
            *SEGMENT,
            PROFILE_ID,
            F.xxhash64(F.to_json("kind"), activity_bucket).alias("stratum"),
        )
        .withColumn("panel", F.pmod(F.xxhash64(PROFILE_ID), NUM_PANELS))
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in OUTCOMES]


def _changes(
    units: DataFrame, daily: DataFrame, keys: list[str], prefix: str = ""
) -> DataFrame:
    """Compute campaign-period minus pre-period `daily` outcomes for each campaign row in `units`."""
    renamed_daily = daily.withColumnsRenamed({key: f"_{key}" for key in keys})
    condition = [F.col(key) == F.col(f"_{key}") for key in keys]
    condition.append(F.expr("datediff(day, first_day) BETWEEN -days AND days - 1"))
    changes = (
        F.expr(
            f"coalesce(sum(IF(day < first_day, -{name}, {name})), 0) AS {prefix}{name}"
        )
        for name in OUTCOMES
    )
    return (
        units.join(renamed_daily, condition, "left")
        .groupBy(*units.columns)
        .agg(*changes)
    )


def _stratum_aggregates(outcome: str) -> list[Column]:
    """Build aggregates summing each group's changes and squared deviations over a stratum's panels."""
    control_change = f"all_{outcome} - sent_{outcome}"
    panel_squares = f"sum(try_divide(pow({control_change}, 2), controls))"
    aggregates = {
        "sent": f"sum(sent_{outcome})",
        "unsent": f"sum({control_change})",
        "sent_spread": f"sum(squared_{outcome}) - pow(sum(sent_{outcome}), 2) / sum(recipients)",
        "unsent_spread": f"{panel_squares} - try_divide(pow(sum({control_change}), 2), sum(controls))",
    }
    return [F.expr(f"{sql} AS {stat}_{outcome}") for stat, sql in aggregates.items()]


def _uplift_estimates(outcome: str) -> list[Column]:
    """Build aggregates for the total effect on a segment's matched recipients and its standard error.

    Variance is estimated per group and stratum. Groups too small for an estimate fall back to the
    segment's pooled variance. The standard error is null if there is no variance at all.
    """
    groups = (
        (
            f"sent_spread_{outcome}",
            "recipients - 1",
            "IF(controls > 0, recipients, NULL)",
        ),
        (
            f"unsent_spread_{outcome}",
            "spare_panels",
            "try_divide(pow(recipients, 2), controls)",
        ),
    )
    pooled_sum_sq, pooled_dof, _ = (
        " + ".join(f"sum({sql})" for sql in terms) for terms in zip(*groups)
    )
    variance = " + ".join(
        f"sum({weight} * coalesce(try_divide({sum_sq}, {dof}), 0)) "
        f"+ sum({weight} * int({dof} = 0)) * try_divide({pooled_sum_sq}, {pooled_dof})"
        for sum_sq, dof, weight in groups
    )
    effect = (
        f"sum(sent_{outcome} - recipients * try_divide(unsent_{outcome}, controls))"
    )
    return [
        F.expr(f"{effect} AS extra_{outcome}"),
        F.expr(
            f"IF({variance} > 1e-9, sqrt({variance}), NULL) AS extra_{outcome}_std_error"
        ),
    ]


def campaign_uplift(
    membership: DataFrame,
    sources: Sources,
    first_day: date,
    last_day: date,
    follow_up_days: int = 7,
) -> DataFrame:
    """Estimate incremental views and revenue per segment and campaign.

    Includes sends from `first_day` through `last_day`. The estimates cover `matched_recipients`,
    who have a matching non-recipient in the segment, and are null if there are none. `controls`
    counts those non-recipients.
    """
    end = last_day + timedelta(1)
    sends = _campaign_sends(sources["email_activity"], first_day, last_day)
    periods = materialize(_campaign_periods(sends, last_day, follow_up_days))
    earliest = periods.selectExpr("min(date_sub(first_day, days))").first()[0]
    daily = materialize(
        _daily_outcomes(sources, TimeWindow.between(earliest or first_day, end))
    )
    members = materialize(_stratified_members(membership, sources, first_day))

    def join_members(series: DataFrame) -> DataFrame:
        return skew_aware_join(members, series, [PROFILE_ID], fan_out=ROWS_PER_SERIES)

    recipients = skew_aware_join(sends.drop("day"), periods, ["campaign"]).distinct()
    treated = (
        join_members(_changes(recipients, daily, [PROFILE_ID]))
        .groupBy(*_CELL_KEYS, *_CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("recipients"),
            *(F.expr(f"sum({name}) AS sent_{name}") for name in OUTCOMES),
            *(F.expr(f"sum({name} * {name}) AS squared_{name}") for name in OUTCOMES),
        )
    )
    treated = materialize(treated)
    panel_sizes = members.groupBy(*_CELL_KEYS).count()
    cells = (
        treated.select(*_STRATUM_KEYS, *_CAMPAIGN_KEYS)
        .distinct()
        .join(panel_sizes, _STRATUM_KEYS)
    )
    daily_cell_totals = join_members(daily).groupBy(*_CELL_KEYS, "day").agg(*_sums())
    return (
        _changes(cells, daily_cell_totals, _CELL_KEYS, prefix="all_")
        .join(treated, [*_CELL_KEYS, *_CAMPAIGN_KEYS], "left")
        .fillna(0)
        .withColumn("controls", F.expr("count - recipients"))
        .groupBy(*_STRATUM_KEYS, *_CAMPAIGN_KEYS)
        .agg(
            F.expr("sum(recipients) AS recipients"),
            F.expr("sum(controls) AS controls"),
            F.expr("greatest(count_if(controls > 0) - 1, 0) AS spare_panels"),
            *(
                aggregate
                for name in OUTCOMES
                for aggregate in _stratum_aggregates(name)
            ),
        )
        .groupBy(*SEGMENT, *_CAMPAIGN_KEYS)
        .agg(
            F.expr("sum(recipients) AS recipients"),
            F.expr("sum(IF(controls > 0, recipients, 0)) AS matched_recipients"),
            F.expr("sum(controls) AS controls"),
            *(estimate for name in OUTCOMES for estimate in _uplift_estimates(name)),
        )
    )
