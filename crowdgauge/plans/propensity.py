"""Train, save and apply the purchase propensity model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from crowdgauge.operators.propensity import (
    expected_buyers,
    fit_propensity,
    quarterly_behavior,
    score_members,
)
from crowdgauge.sources.files import materialize
from crowdgauge.sources.inputs import Sources, empty_frame
from crowdgauge.sources.tables import Warehouse

_SCORES_SCHEMA = "profile_id string, bought_last_quarter boolean, probability double"


def predict_buyers(
    warehouse: Warehouse,
    membership: DataFrame,
    sources: Sources,
    cutoff: date,
    refit: bool = True,
) -> DataFrame:
    """Score every member for the quarter starting at `cutoff`, using only earlier events.

    The model is saved as `propensity_model`. If `refit` is False, the saved model is loaded instead
    of retraining. Probabilities are summed per segment and written to `expected_buyers`.
    """
    features = materialize(quarterly_behavior(membership, sources, cutoff))
    model_path = warehouse.path("propensity_model")
    if features.isEmpty():
        scores = empty_frame(warehouse.spark, _SCORES_SCHEMA)
    elif refit:
        model = fit_propensity(features)
        model.write().overwrite().save(model_path)
        scores = score_members(features, model)
    else:
        scores = score_members(features, LogisticRegressionModel.load(model_path))
    warehouse.table("expected_buyers").replace(expected_buyers(membership, scores))
    return scores
