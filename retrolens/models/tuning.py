"""Grid search: cross-validate every hyperparameter combination on shared folds and refit the best one."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from retrolens.models.families import get_model_family
from retrolens.models.families.base import Hyperparameters, Trial
from retrolens.models.training_set import TrainingSet
from retrolens.operators.metrics import (
    RATE_EXPRESSIONS,
    confusion_counts,
    evaluate,
    with_rates,
)

# Maps each scoring name to its metric column.
SCORING_METRICS = {"roc_auc": "auc", "average_precision": "pr_auc"} | {
    name: name for name in RATE_EXPRESSIONS if "error" not in name
}


@dataclass(frozen=True)
class ModelSpec:
    """A named model configuration: its family, ``fixed`` hyperparameters and search ``grid``."""

    name: str
    family: str
    fixed: Hyperparameters = field(default_factory=dict)
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)

    def choices(self) -> list[Hyperparameters]:
        """Return every hyperparameter combination in the grid."""
        for name, values in self.grid.items():
            if not (isinstance(values, (list, tuple)) and values):
                raise ValueError(
                    f"The grid of model {self.name!r} must give {name} a list of values, not {values!r}."
                )
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def fit(self, training: TrainingSet) -> PipelineModel:
        """Fit the model with the fixed hyperparameters, without tuning."""
        family = get_model_family(self.family)
        return family.fit(training, family.complete(self.fixed))


class Candidate(NamedTuple):
    """A hyperparameter combination and its per-fold scores, which are None where undefined."""

    params: Hyperparameters
    fold_scores: list[float | None]
    tested_rows: int

    @property
    def mean_score(self) -> float | None:
        """The mean of the defined fold scores, or None if there are none."""
        valid_scores = [score for score in self.fold_scores if score is not None]
        return fmean(valid_scores) if valid_scores else None


class TuningResult(NamedTuple):
    """The result of a grid search, with the best model refitted on all training rows."""

    model: PipelineModel
    best: Candidate
    candidates: list[Candidate]


def tune(
    training: TrainingSet, spec: ModelSpec, scoring: str = "roc_auc"
) -> TuningResult:
    """Select the candidate with the highest mean cross-validation score, breaking ties by grid order."""
    return tune_feature_sets(training, spec, [training.features], scoring)[0]


def tune_feature_sets(
    training: TrainingSet,
    spec: ModelSpec,
    feature_sets: Sequence[Sequence[str]],
    scoring: str = "roc_auc",
) -> list[TuningResult]:
    """Tune the model for each feature set, sharing passes over the data across all sets."""
    if scoring not in SCORING_METRICS:
        raise ValueError(
            f"Unknown scoring {scoring!r}; choose from {', '.join(SCORING_METRICS)}."
        )
    if len(training.folds()) < 2:
        raise ValueError("Tuning needs training rows in at least two folds.")
    family = get_model_family(spec.family)
    param_grid = spec.choices()
    resolved_params = [
        family.complete({**spec.fixed, **params}) for params in param_grid
    ]
    trials = [
        Trial(params, features)
        for features in feature_sets
        for params in resolved_params
    ]
    all_features = dict.fromkeys(name for features in feature_sets for name in features)
    cv_result = family.cross_validate(training.using(all_features), trials)
    fold_results = _collect_fold_results(cv_result.scores, SCORING_METRICS[scoring])

    searches, best_trials = [], []
    for first_trial in range(0, len(trials), len(param_grid)):
        candidates = [
            Candidate(
                params,
                [row.score for row in fold_results[trial]],
                sum(row.tested for row in fold_results[trial]),
            )
            for trial, params in enumerate(param_grid, first_trial)
        ]
        mean_scores = [
            -math.inf if candidate.mean_score is None else candidate.mean_score
            for candidate in candidates
        ]
        best_index = mean_scores.index(max(mean_scores))
        searches.append((candidates[best_index], candidates))
        best_trials.append(first_trial + best_index)
    return [
        TuningResult(model, *search)
        for model, search in zip(cv_result.refit(best_trials), searches)
    ]


def _collect_fold_results(scores: DataFrame, metric: str) -> dict[int, list[Row]]:
    """Collect each fold's ``score`` and ``tested`` row count, keyed by trial and ordered by fold."""
    trial_scores = scores.selectExpr(
        "fold", "y_true", "posexplode(probabilities) AS (trial, y_prob)"
    )
    predictions = trial_scores.selectExpr("*", "int(y_prob > 0.5) AS y_pred")
    group_cols = ["trial", "fold"]
    if metric in RATE_EXPRESSIONS:
        metrics = with_rates(confusion_counts(predictions, group_cols))
    else:
        metrics = evaluate(
            predictions, group_cols, average_precision=metric == "pr_auc"
        )
    results = defaultdict(list)
    for row in sorted(
        metrics.selectExpr(
            *group_cols, f"{metric} AS score", "tn + fp + fn + tp AS tested"
        ).collect()
    ):
        results[row.trial].append(row)
    return results
