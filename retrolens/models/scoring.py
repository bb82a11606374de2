"""Applying any fitted model to rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasProbabilityCol, HasRawPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from retrolens.functions.columns import as_double, double_literal, quoted
from retrolens.operators.metrics import min_max_scale_sql


@runtime_checkable
class BlockScorer(Protocol):
    """A classifier that can also be applied inside a task."""

    def block_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """The function from a ``[row, slot]`` matrix of encoded rows to their probabilities of label 1."""


def has_probability(model: Transformer) -> bool:
    """False for a classifier that gives only decision scores, such as a support vector machine."""
    classifier = _get_last_stage(model)
    return isinstance(classifier, HasProbabilityCol) or not isinstance(
        classifier, HasRawPredictionCol
    )


def with_model_output(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add ``y_output``, the probability of label 1 or else the decision score, and the verdict ``y_pred``.

    ``model`` is an MLlib classifier, a transformer that adds ``y_prob``, or a pipeline that ends in either.
    A row's output never depends on the other rows, so the outputs for variants of a row can be compared.
    """
    classifier = _get_last_stage(model)
    output = col("y_prob")
    cut = 0.5
    if isinstance(classifier, HasProbabilityCol):
        output = vector_to_array(col(classifier.getProbabilityCol()))[1]
    elif not has_probability(model):
        output = vector_to_array(col(classifier.getRawPredictionCol()))[1]
        cut = 0
    scored = model.transform(rows).withColumn("y_output", output)
    return scored.selectExpr(
        *map(quoted, rows.columns), "y_output", f"int(y_output > {cut}) AS y_pred"
    )


def predict(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add ``y_prob`` and ``y_pred``, which is 1 above a probability of 0.5.

    A model without probabilities adds its ``decision_score`` too and predicts 1 above 0. Its ``y_prob`` is that
    score, rescaled from its range among these ``rows`` to the range from 0 to 1.
    """
    scored = with_model_output(model, rows)
    if has_probability(model):
        return scored.withColumnRenamed("y_output", "y_prob")
    ends = scored.agg(
        struct(F.min("y_output").alias("low"), F.max("y_output").alias("high"))
    ).scalar()
    probability = min_max_scale_sql("y_output", "_ends.low", "_ends.high")
    return scored.withColumn("_ends", ends).selectExpr(
        *map(quoted, rows.columns),
        "y_output AS decision_score",
        f"{probability} AS y_prob",
        "y_pred",
    )


def _get_last_stage(model: Transformer) -> Transformer:
    return (
        _get_last_stage(model.stages[-1]) if isinstance(model, PipelineModel) else model
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its preprocessing, replacing an earlier save."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model. It needs nothing from the data it was trained on."""
    return PipelineModel.load(path)


class LogisticFormula(Transformer):
    """A logistic model given by its coefficients, such as a published risk score. Nulls count as 0."""

    def __init__(
        self,
        intercept: float,
        coefficients: Mapping[str, float],
        interactions: Mapping[tuple[str, ...], float] | None = None,
    ) -> None:
        super().__init__()
        self.intercept = intercept
        self.coefficients = dict(coefficients)
        self.terms = {(name,): weight for name, weight in coefficients.items()} | dict(
            interactions or {}
        )

    def features(self) -> list[str]:
        """The columns that the formula reads."""
        return list(dict.fromkeys(name for names in self.terms for name in names))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        products = [
            " * ".join(
                [
                    double_literal(weight),
                    *(f"coalesce({as_double(name)}, 0D)" for name in names),
                ]
            )
            for names, weight in self.terms.items()
        ]
        margin = " + ".join([double_literal(self.intercept), *products])
        return dataset.withColumn("y_prob", expr(f"1 / (1 + exp(-({margin})))"))
