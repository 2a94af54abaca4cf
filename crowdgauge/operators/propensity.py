"""Predict each member's probability of purchasing in the next quarter.

A logistic regression is trained with purchases in the latest complete quarter as the label and the
four preceding quarters of behaviour as features. Scoring shifts the features forward one quarter.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.columns import PROFILE_ID, SEGMENT
from crowdgauge.operators.behavior import profile_metrics
from crowdgauge.operators.kpis import distinct_members, join_member_metrics
from crowdgauge.presets import kpi_orders_count, kpi_pageviews
from crowdgauge.sources.inputs import Sources
from crowdgauge.specs import Metric
from crowdgauge.windows import Lookback, TimeWindow

SIGNALS = (
    kpi_orders_count(),
    kpi_pageviews(),
    Metric(
        "email_responses", "email_activity", where="event_type IN ('open', 'click')"
    ),
)
FEATURE_QUARTERS = 4


def quarterly_behavior(
    membership: DataFrame, sources: Sources, cutoff: date
) -> DataFrame:
    """Aggregate each signal per member and quarter before `cutoff`; suffix `_0` is the latest quarter."""
    boundaries = [cutoff] + [
        Lookback(3 * n, "M").start(cutoff) for n in range(1, FEATURE_QUARTERS + 2)
    ]
    metrics = [
        replace(
            signal, name=f"{signal.name}_{lag}", window=TimeWindow.between(start, end)
        )
        for signal in SIGNALS
        for lag, (end, start) in enumerate(zip(boundaries, boundaries[1:]))
    ]
    return (
        distinct_members(membership, segment=())
        .join(profile_metrics(sources, metrics), PROFILE_ID, "left")
        .selectExpr(
            PROFILE_ID,
            *(f"coalesce({metric.name}, 0) AS {metric.name}" for metric in metrics),
        )
    )


def _build_features(lag: int) -> Column:
    """Build the feature vector as of the end of quarter `lag`. Log scaling dampens outliers."""
    feature_exprs = [f"double(orders_count_{lag} > 0)"]
    for signal in SIGNALS:
        prior_sum = " + ".join(
            f"{signal.name}_{lag + n}" for n in range(1, FEATURE_QUARTERS)
        )
        feature_exprs += [f"log1p({signal.name}_{lag})", f"log1p({prior_sum})"]
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )


def fit_propensity(
    behavior: DataFrame, reg_param: float = 0.003
) -> LogisticRegressionModel:
    """Fit a model on `quarterly_behavior` output, with a purchase in the latest quarter as the label."""
    training_df = behavior.select(
        _build_features(1), F.expr("double(orders_count_0 > 0) AS label")
    )
    return LogisticRegression(family="binomial", regParam=reg_param, maxIter=50).fit(
        training_df
    )


def score_members(behavior: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each member's `bought_last_quarter` flag and next-quarter purchase `probability`."""
    features_df = behavior.select(
        PROFILE_ID,
        F.expr("orders_count_0 > 0 AS bought_last_quarter"),
        _build_features(0),
    )
    # Digits past six decimals are floating-point noise from the summation order during training.
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    return model.transform(features_df).select(
        PROFILE_ID, "bought_last_quarter", probability
    )


def expected_buyers(membership: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the number of members, last-quarter buyers and expected next-quarter buyers per segment."""
    return (
        join_member_metrics(membership, scores)
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("members"),
            F.count_if("bought_last_quarter").alias("last_quarter_buyers"),
            F.sum("probability").alias("expected_buyers"),
        )
    )
