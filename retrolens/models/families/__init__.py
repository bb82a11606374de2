"""Registry of model families. Hyperparameters use the conventional names for each kind of model."""

from __future__ import annotations

from collections.abc import Mapping

from retrolens.models.families.base import ModelFamily
from retrolens.models.families.boosted_trees import BoostedTrees
from retrolens.models.families.mllib import (
    GaussianNaiveBayes,
    LinearSvm,
    Logistic,
    RandomForest,
)

MODEL_FAMILIES: Mapping[str, ModelFamily] = {
    "boosted_trees": BoostedTrees(),
    "random_forest": RandomForest(),
    "logistic": Logistic(),
    "linear_svm": LinearSvm(),
    "naive_bayes": GaussianNaiveBayes(),
}


def get_model_family(name: str) -> ModelFamily:
    """Look up a model family by name. Raise a ``ValueError`` listing the valid names if it is unknown."""
    if name not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model family {name!r}; choose from {', '.join(MODEL_FAMILIES)}."
        )
    return MODEL_FAMILIES[name]
