"""The family of gradient-boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from retrolens.functions.columns import get_numeric_columns
from retrolens.models.boosting.booster import BoosterConfig
from retrolens.models.boosting.fitting import fit_boosters
from retrolens.models.encoding import FeatureEncoder
from retrolens.models.families.base import (
    ModelFamily,
    Hyperparameters,
    Trial,
    CrossValidationResult,
    group_models_by_fold,
    score_folds,
    materialize_blocks,
)
from retrolens.models.training_set import TrainingSet
from retrolens.models.trees import BoostedTreesModel
from retrolens.operators.preprocessing import fit_categories

_ROWS_WORTH_A_TASK = 25_000
# A core sums about so many rows of one model in the time that it takes to start a job.
_ROW_MODELS_WORTH_A_JOB = 5_000_000


class BoostedTrees(ModelFamily):
    """Boosted trees route missing values themselves and need no scaling.

    All folds and trials are fitted together, on categories and bins that are learned, without labels,
    from the whole training set. The models of all rows join these passes if that costs less than refitting
    the winners in passes of their own.
    """

    defaults = {
        "n_estimators": 100,
        "max_depth": 6,
        "learning_rate": 0.3,
        "subsample": 1.0,
        "colsample_bytree": 1.0,
        "min_child_weight": 1.0,
        "reg_lambda": 1.0,
        "max_bin": 256,
        "class_weight": None,
    }

    def fit(self, training: TrainingSet, setting: Hyperparameters) -> PipelineModel:
        encoder, packed = _encode_training_data(training)
        (ensemble,) = fit_boosters(
            packed,
            training.size(),
            [_build_booster_config(training, setting)],
            training.cores(),
        )
        return PipelineModel([encoder, BoostedTreesModel.of(ensemble)])

    def cross_validate(
        self, training: TrainingSet, trials: Sequence[Trial]
    ) -> CrossValidationResult:
        encoder, packed = _encode_training_data(training)
        seen = {fold: training.without(fold) for fold in training.folds()}
        slots = [encoder.slots_of(trial.features) for trial in trials]
        boosters = [
            _build_booster_config(seen[fold], trial.setting, fold, usable)
            for trial, usable in zip(trials, slots)
            for fold in seen
        ]
        finals = [
            _build_booster_config(training, trial.setting, None, usable)
            for trial, usable in zip(trials, slots)
        ]
        at_once = (
            boosters + finals if _should_fit_all_finals(training, finals) else boosters
        )
        fitted = dict(
            zip(
                at_once,
                fit_boosters(packed, training.size(), at_once, training.cores()),
            )
        )
        ensembles = group_models_by_fold(
            [fitted[booster] for booster in boosters], list(seen)
        )

        def refit(winners: Sequence[int]) -> list[PipelineModel]:
            if missing := [
                finals[trial] for trial in winners if finals[trial] not in fitted
            ]:
                fitted.update(
                    zip(
                        missing,
                        fit_boosters(
                            packed, training.size(), missing, training.cores()
                        ),
                    )
                )
            trees = [
                BoostedTreesModel.of(fitted[finals[trial]].narrowed(slots[trial]))
                for trial in winners
            ]
            encoders = [encoder.narrowed(trials[trial].features) for trial in winners]
            return [PipelineModel(list(stages)) for stages in zip(encoders, trees)]

        return CrossValidationResult(score_folds(packed, ensembles), refit)


def _should_fit_all_finals(
    training: TrainingSet, finals: Sequence[BoosterConfig]
) -> bool:
    """Whether fitting the losers among ``finals`` too takes less than a job per pass. Few rows need no such jobs."""
    losers = len({replace(booster, n_estimators=1) for booster in finals}) - 1
    needs_jobs = training.size() > _ROWS_WORTH_A_TASK
    return (
        needs_jobs
        and losers * training.size() <= _ROW_MODELS_WORTH_A_JOB * training.cores()
    )


def _encode_training_data(training: TrainingSet) -> tuple[FeatureEncoder, DataFrame]:
    rows, features = training.rows, training.features
    encoder = FeatureEncoder.plain(
        get_numeric_columns(rows, features), fit_categories(rows, features)
    )
    return encoder, materialize_blocks(training, encoder, _ROWS_WORTH_A_TASK)


def _build_booster_config(
    seen: TrainingSet,
    setting: Hyperparameters,
    held_out_fold: int | None = None,
    slots: tuple[int, ...] | None = None,
) -> BoosterConfig:
    """A booster that starts from the weighted log-odds of the rows that it sees."""
    negative, positive = seen.class_weights(setting["class_weight"])
    return BoosterConfig(
        **{
            name: value
            for name, value in setting.items()
            if name not in ("class_weight", "random_state")
        },
        seed=seen.seed_of(setting),
        class_weights=(negative, positive),
        base_margin=math.log(
            (positive * seen.size(1) + 0.5) / (negative * seen.size(0) + 0.5)
        ),
        held_out_fold=held_out_fold,
        slots=slots,
    )
