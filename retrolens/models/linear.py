"""Base class for linear model pipeline stages."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

from retrolens.functions.columns import double_literal
from retrolens.models.encoding import ENCODED


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Scores rows in plain SQL using one coefficient per feature slot and an intercept."""

    terms = Param(
        Params._dummy(), "terms", "the coefficients, followed by the intercept"
    )

    @property
    def coefficients(self) -> DenseVector:
        """The model coefficients, one per feature slot."""
        return DenseVector(self.getOrDefault(self.terms)[:-1])

    @property
    def intercept(self) -> float:
        """The model intercept."""
        return self.getOrDefault(self.terms)[-1]

    def _margin(self) -> str:
        products = [
            f"{double_literal(weight)} * {ENCODED}[{slot}]"
            for slot, weight in enumerate(self.coefficients)
        ]
        return " + ".join([double_literal(self.intercept), *products])
