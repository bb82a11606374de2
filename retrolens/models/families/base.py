"""The model family interface: fit one set of hyperparameters, or cross-validate many trials on shared folds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from retrolens.functions.columns import column
from retrolens.models.encoding import FeatureEncoder
from retrolens.models.training_set import CLASS_WEIGHTS, TrainingSet
from retrolens.models.trees import sigmoid
from retrolens.operators.blocks import Columns, map_blocks, pack_blocks
from retrolens.operators.preprocessing import validate_scaler
from retrolens.workspace import checkpoint

Hyperparameters = Mapping[str, Any]


class Trial(NamedTuple):
    """A complete set of hyperparameters to evaluate, and the features to train on."""

    setting: Hyperparameters
    features: Sequence[str]


class CrossValidationResult(NamedTuple):
    """The result of cross-validating a set of trials.

    ``scores`` holds each row's ``fold``, ``y_true`` and out-of-fold ``probabilities``, one per trial.
    ``refit`` takes trial indices and returns their models fitted on the full training set.
    """

    scores: DataFrame
    refit: Callable[[Sequence[int]], list[PipelineModel]]


class ModelFamily(ABC):
    """A type of classifier with its hyperparameter ``defaults``. Every family also accepts ``random_state``."""

    defaults: Hyperparameters

    def complete(self, params: Hyperparameters) -> Hyperparameters:
        """Validate ``params`` and fill in defaults, so that invalid input fails before training starts."""
        unknown = sorted(set(params) - {*self.defaults, "random_state"})
        if unknown:
            raise ValueError(
                f"Unknown parameters {unknown}; choose from {', '.join(self.defaults)}."
            )
        if params.get("class_weight") not in CLASS_WEIGHTS:
            raise ValueError(
                f"Unknown class_weight {params['class_weight']!r}; choose from {CLASS_WEIGHTS}."
            )
        validate_scaler(params.get("scaler", "none"))
        return {**self.defaults, **params}

    @abstractmethod
    def fit(self, training: TrainingSet, params: Hyperparameters) -> PipelineModel:
        """Fit an encoder and a classifier on ``training`` only, given a complete set of hyperparameters."""

    @abstractmethod
    def cross_validate(
        self, training: TrainingSet, trials: Sequence[Trial]
    ) -> CrossValidationResult:
        """Compute out-of-fold predictions for every row in each trial."""


class LogOddsModel(Protocol):
    """A fitted model that scores NumPy blocks."""

    def output(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for a ``[row, slot]`` matrix."""


def materialize_blocks(
    training: TrainingSet, encoder: FeatureEncoder, min_rows_per_task: int
) -> DataFrame:
    """Encode the rows once and checkpoint blocks of values, labels, folds and row hashes for fits that share passes."""
    encoded_df = training.spread(min_rows_per_task).select(
        encoder.values().alias("values"),
        column(training.label).cast("int").alias("label"),
        col("fold").cast("int"),
        xxhash64(column(training.key)).alias("row_hash"),
    )
    return checkpoint(pack_blocks(encoded_df))


def score_folds(
    packed_df: DataFrame, models: Mapping[int, Sequence[LogOddsModel]]
) -> DataFrame:
    """Compute out-of-fold ``scores`` in one pass over the blocks. ``models`` maps each fold to one model per trial."""

    def score_block(
        values: np.ndarray, labels: np.ndarray, folds: np.ndarray, _: np.ndarray
    ) -> Iterator[Columns]:
        for fold in np.unique(folds):
            fold_mask = folds == fold
            margins = np.column_stack(
                [model.output(values[fold_mask]) for model in models[fold]]
            )
            yield folds[fold_mask], labels[fold_mask], sigmoid(margins)

    return checkpoint(
        map_blocks(
            packed_df, score_block, "fold int, y_true int, probabilities array<double>"
        )
    )


def group_models_by_fold(
    models: Sequence, folds: Sequence[int | None]
) -> dict[int | None, Sequence]:
    """Group ``models`` by fold. The input must be ordered by trial, then by fold."""
    return {fold: models[i :: len(folds)] for i, fold in enumerate(folds)}
