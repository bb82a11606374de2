"""Logistic regression solved to the limit of double precision, for analyses that report the coefficients."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from retrolens.functions.columns import get_numeric_columns
from retrolens.models import newton
from retrolens.models.encoding import FeatureEncoder
from retrolens.models.families.base import materialize_blocks
from retrolens.models.linear import LinearModel
from retrolens.models.training_set import TrainingSet
from retrolens.models.trees import sigmoid
from retrolens.models.tuning import ModelSpec
from retrolens.operators.preprocessing import fit_categories, summarise_columns
from retrolens.workspace import run_concurrently

TOLERANCE, MAX_ITERATIONS = 1e-14, 1000

_ROWS_WORTH_A_TASK = 20_000


class ExactLogisticModel(LinearModel):
    """Logistic model that adds a ``y_prob`` column. Each coefficient is the log odds ratio of its slot."""

    def block_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``y_prob`` from a ``[row, slot]`` matrix."""
        coefficients = self.coefficients.toArray()
        intercept = self.intercept
        return lambda values: sigmoid(values @ coefficients + intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("y_prob", expr(f"1 / (1 + exp(-({self._margin()})))"))


def fit_exact_logistic(training: TrainingSet, c: float = 1.0) -> PipelineModel:
    """Fit a class-balanced, L2-regularized logistic regression on standardized features.

    The objective is half the squared coefficient norm plus ``c`` times the log loss. Newton's method converges
    in about six passes. Falls back to MLlib when there are too many slots to compute the Hessian.
    """
    if not (training.size(0) and training.size(1)):
        raise ValueError("A logistic regression needs training rows of both labels.")
    df, features = training.rows, training.features
    summaries, categories = run_concurrently(
        lambda: summarise_columns(df, get_numeric_columns(df, features)),
        lambda: fit_categories(df, features),
    )
    encoder = FeatureEncoder.scaled(summaries, categories, "standard", as_vector=False)
    num_slots = len(encoder.slots())
    if num_slots > newton.MAX_SLOTS:
        params = {
            "C": c,
            "class_weight": "balanced",
            "tol": TOLERANCE,
            "max_iter": MAX_ITERATIONS,
        }
        return ModelSpec("wide", "logistic", params).fit(training)
    identity_stats = newton.StandardizationStats(
        np.zeros(num_slots), np.ones(num_slots)
    )
    class_weights = training.class_weights("balanced")
    penalties = np.full(num_slots, 1 / c)
    spec = newton.RegressionSpec(
        None,
        identity_stats,
        class_weights,
        range(num_slots),
        penalties,
        MAX_ITERATIONS,
        TOLERANCE,
    )
    packed_df = materialize_blocks(training, encoder, _ROWS_WORTH_A_TASK)
    (fitted,) = newton.fit_regressions(packed_df, training.size(), [spec])
    return PipelineModel(
        [encoder, ExactLogisticModel()._set(terms=fitted.coefficients.tolist())]
    )
