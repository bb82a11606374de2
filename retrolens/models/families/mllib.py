"""Model families backed by MLlib: random forest, naive Bayes, logistic regression and linear SVM."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get

from retrolens.functions.columns import column, array_literal, get_numeric_columns
from retrolens.models import newton
from retrolens.models.encoding import ENCODED, FeatureEncoder
from retrolens.models.families.base import (
    ModelFamily,
    Hyperparameters,
    Trial,
    CrossValidationResult,
    group_models_by_fold,
    score_folds,
    materialize_blocks,
)
from retrolens.models.forest import ForestConfig, ForestModel, fit_forest
from retrolens.models.hinge import fit_hinge
from retrolens.models.scoring import has_probability, with_model_output
from retrolens.models.training_set import TrainingSet
from retrolens.operators.blocks import estimate_num_partitions
from retrolens.operators.preprocessing import (
    Categories,
    ColumnSummary,
    fit_subset_categories,
    summarise_subsets,
)
from retrolens.workspace import checkpoint, in_parallel, run_concurrently

# The maximum tree depth that MLlib supports.
_UNLIMITED_DEPTH = 30
# MLlib caches about 1 GB when rows * trees reaches this value.
_MOST_CACHED_ROW_TREES = 100_000_000
# ``fit_forest`` uses dense histograms: every node, sampled slot and bin of a level gets a cell, even if it is empty.
_MOST_CELLS_PER_LEVEL = 1 << 15
# Used instead of the actual core count when partitioning, so that a seed gives the same model on any cluster.
# Each partition adds a task and its statistics to every pass, so beyond this count larger partitions are preferred.
_LAYOUT_CORES = 24
_MOST_RUNNING_FITS = 8
# Without this metadata, MLlib infers a single class when the training data has no positives.
_TWO_LABELS = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _TrainingStats(NamedTuple):
    """A training set with the column summaries and categories needed to build its encoders."""

    training: TrainingSet
    summaries: Mapping[str, ColumnSummary]
    categories: Categories


class MllibFamily(ModelFamily):
    """Base class for MLlib families. Imputation, scaling and categories are refitted on each fold's training split."""

    rows_worth_a_task: int
    label_metadata: dict | None = None

    @abstractmethod
    def estimator(self, training: TrainingSet, params: Hyperparameters) -> Estimator:
        """Return the unfitted classifier for a complete set of hyperparameters."""

    def fit(self, training: TrainingSet, params: Hyperparameters) -> PipelineModel:
        trial = Trial(params, training.features)
        return self._pipeline(
            _compute_fold_stats(training, [None], [trial])[None], trial
        )

    def cross_validate(
        self, training: TrainingSet, trials: Sequence[Trial]
    ) -> CrossValidationResult:
        fold_stats = _compute_fold_stats(training, [None, *training.folds()], trials)
        full_stats = fold_stats.pop(None)
        refit = partial(
            in_parallel,
            lambda trial_index: self._pipeline(full_stats, trials[trial_index]),
        )
        return CrossValidationResult(
            self._scores(full_stats, fold_stats, trials), refit
        )

    def _scores(
        self,
        full_stats: _TrainingStats,
        fold_stats: Mapping[int, _TrainingStats],
        trials: Sequence[Trial],
    ) -> DataFrame:
        fits = [(stats, trial) for trial in trials for stats in fold_stats.values()]
        parallelism = self._running_fits(fits[0][0].training, len(fits))
        fitted = in_parallel(
            lambda fit: self._pipeline(*fit, fits_at_once=len(fits)), fits, parallelism
        )
        models = group_models_by_fold(fitted, list(fold_stats))
        trial_cols = [f"_trial_{i}" for i in range(len(trials))]

        def score_fold(fold: int) -> DataFrame:
            scored_df = full_stats.training.rows.filter(f"fold = {fold}")
            for name, model in zip(trial_cols, models[fold]):
                # Any increasing function that maps 0 to 0.5 preserves the ranking and predictions of decision scores.
                probability = (
                    "y_output"
                    if has_probability(model)
                    else "0.5 + atan(y_output) / pi()"
                )
                scored_df = (
                    with_model_output(model, scored_df)
                    .withColumn(name, expr(probability))
                    .drop("y_output", "y_pred")
                )
            label = column(full_stats.training.label).cast("int")
            return checkpoint(
                scored_df.select(
                    "fold",
                    label.alias("y_true"),
                    array(*trial_cols).alias("probabilities"),
                )
            )

        return reduce(DataFrame.union, in_parallel(score_fold, fold_stats))

    def _running_fits(self, training: TrainingSet, num_fits: int) -> int:
        """Limit concurrent fits to one more than it takes to fill the cores, as each caches its own copy of the data."""
        num_partitions = estimate_num_partitions(
            training.rows,
            training.size(),
            self.rows_worth_a_task * num_fits,
            _LAYOUT_CORES,
        )
        num_cores = training.rows.sparkSession.sparkContext.defaultParallelism
        return min(math.ceil(num_cores / num_partitions) + 1, _MOST_RUNNING_FITS)

    def _pipeline(
        self, stats: _TrainingStats, trial: Trial, fits_at_once: int = 1
    ) -> PipelineModel:
        training, params = stats.training, trial.setting
        encoder = FeatureEncoder.scaled(
            stats.summaries, stats.categories, params.get("scaler", "none")
        )
        encoder = encoder.narrowed(trial.features)
        # MLlib samples by position within a partition, so fixed partitioning and ordering make fits reproducible.
        partitioned_df = training.spread(
            self.rows_worth_a_task * fits_at_once, _LAYOUT_CORES
        )
        sorted_df = partitioned_df.sortWithinPartitions(column(training.key))
        label = column(training.label)
        encoded_df = encoder.transform(sorted_df).select(
            ENCODED,
            label.cast("double").alias("label", metadata=self.label_metadata),
            get(
                array_literal(training.class_weights(params["class_weight"])),
                label.cast("int"),
            ).alias("weight"),
        )
        estimator = (
            self.estimator(training, params)
            .setFeaturesCol(ENCODED)
            .setWeightCol("weight")
        )
        return PipelineModel([encoder, estimator.fit(checkpoint(encoded_df))])


class RandomForest(MllibFamily):
    """Random forest. MLlib only limits leaf size, so ``min_samples_split`` sets a minimum leaf size of half its value.

    ``max_depth`` defaults to MLlib's limit of 30. Shallow forests whose rows * trees is too large for
    MLlib's cache are trained with ``fit_forest``, which draws different samples for the same seed.
    """

    defaults = {
        "n_estimators": 100,
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "max_features": "sqrt",
        "max_bin": 32,
        "class_weight": None,
    }
    rows_worth_a_task = 5_000
    label_metadata = _TWO_LABELS

    def estimator(self, training: TrainingSet, params: Hyperparameters) -> Estimator:
        return RandomForestClassifier(
            numTrees=params["n_estimators"],
            maxDepth=params["max_depth"] or _UNLIMITED_DEPTH,
            minInstancesPerNode=_get_min_leaf_rows(params),
            featureSubsetStrategy=str(params["max_features"] or "all"),
            maxBins=params["max_bin"],
            seed=training.seed_of(params),
            cacheNodeIds=True,
        )

    def _pipeline(
        self, stats: _TrainingStats, trial: Trial, fits_at_once: int = 1
    ) -> PipelineModel:
        training, params = stats.training, trial.setting
        encoder = FeatureEncoder.scaled(
            stats.summaries, stats.categories, "none", as_vector=False
        )
        encoder = encoder.narrowed(trial.features)
        num_trees = params["n_estimators"]
        depth = params["max_depth"] or _UNLIMITED_DEPTH
        num_slots = len(encoder.slots())
        subset_sizes = {
            "sqrt": math.ceil(math.sqrt(num_slots)),
            "log2": max(1, (num_slots - 1).bit_length()),
            "all": num_slots,
        }
        slots_per_node = subset_sizes.get(params["max_features"] or "all")
        is_shallow = (
            slots_per_node
            and 2 ** (depth - 1) * slots_per_node * params["max_bin"]
            <= _MOST_CELLS_PER_LEVEL
        )
        if not is_shallow or training.size() * num_trees <= _MOST_CACHED_ROW_TREES:
            return super()._pipeline(stats, trial, fits_at_once)
        weights = training.class_weights(params["class_weight"])
        seed = training.seed_of(params)
        config = ForestConfig(
            num_trees,
            depth,
            num_slots,
            slots_per_node,
            _get_min_leaf_rows(params),
            params["max_bin"],
            weights,
            seed,
        )
        blocks_df = materialize_blocks(
            training, encoder, self.rows_worth_a_task * fits_at_once
        )
        max_tasks = training.cores() if training.core_share < 1 else None
        return PipelineModel(
            [encoder, ForestModel.of(fit_forest(blocks_df, config, max_tasks))]
        )


def _get_min_leaf_rows(params: Hyperparameters) -> int:
    return max(params["min_samples_leaf"], params["min_samples_split"] // 2)


class GaussianNaiveBayes(MllibFamily):
    """Gaussian naive Bayes: a single-pass baseline that assumes independent normal features within each class."""

    defaults = {"class_weight": None}
    rows_worth_a_task = 20_000

    def estimator(self, training: TrainingSet, params: Hyperparameters) -> Estimator:
        if not (training.size(0) and training.size(1)):
            raise ValueError("Naive Bayes needs training rows of both labels.")
        return NaiveBayes(modelType="gaussian")


class Logistic(MllibFamily):
    """L2-regularised logistic regression, minimising ``0.5 * ||w||^2 + C * sum(log loss)``.

    Cross-validation fits share their passes over the data unless the feature vector is very wide.
    """

    defaults = {
        "C": 1.0,
        "max_iter": 1000,
        "tol": 1e-6,
        "scaler": "standard",
        "class_weight": None,
    }
    rows_worth_a_task = 20_000

    def estimator(self, training: TrainingSet, params: Hyperparameters) -> Estimator:
        return build_penalised_logistic(
            params["C"],
            _compute_total_weight(training, params),
            params["max_iter"],
            params["tol"],
        )

    def _scores(
        self,
        full_stats: _TrainingStats,
        fold_stats: Mapping[int, _TrainingStats],
        trials: Sequence[Trial],
    ) -> DataFrame:
        encoder = FeatureEncoder.plain(
            list(full_stats.summaries), full_stats.categories
        )
        if len(encoder.slots()) > newton.MAX_SLOTS:
            return super()._scores(full_stats, fold_stats, trials)
        blocks_df = materialize_blocks(
            full_stats.training, encoder, self.rows_worth_a_task
        )
        specs = [
            _build_regression(fold_stats[fold], trial, fold, encoder)
            for trial in trials
            for fold in fold_stats
        ]
        fitted = newton.fit_regressions(blocks_df, full_stats.training.size(), specs)
        return score_folds(blocks_df, group_models_by_fold(fitted, list(fold_stats)))


class LinearSvm(MllibFamily):
    """Linear support vector machine, minimising ``0.5 * ||w||^2 + C * sum(hinge loss)``.

    Outputs decision scores but no probabilities. MLlib needs hundreds of passes, which are cheap only on a single
    partition, so larger datasets are fitted with Newton's method unless the feature vector is very wide.
    """

    defaults = {
        "C": 1.0,
        "max_iter": 1000,
        "tol": 1e-7,
        "scaler": "standard",
        "class_weight": None,
    }
    rows_worth_a_task = 20_000
    label_metadata = _TWO_LABELS

    def estimator(self, training: TrainingSet, params: Hyperparameters) -> Estimator:
        reg_param = 1 / (params["C"] * _compute_total_weight(training, params))
        return LinearSVC(
            regParam=reg_param,
            standardization=False,
            maxIter=params["max_iter"],
            tol=params["tol"],
        )

    def _pipeline(
        self, stats: _TrainingStats, trial: Trial, fits_at_once: int = 1
    ) -> PipelineModel:
        training, params = stats.training, trial.setting
        encoder = FeatureEncoder.scaled(
            stats.summaries, stats.categories, params["scaler"], as_vector=False
        )
        encoder = encoder.narrowed(trial.features)
        num_slots = len(encoder.slots())
        has_both_labels = training.size(0) and training.size(1)
        if (
            training.size() <= self.rows_worth_a_task
            or num_slots > newton.MAX_SLOTS
            or not has_both_labels
        ):
            return super()._pipeline(stats, trial, fits_at_once)
        blocks_df = materialize_blocks(
            training, encoder, self.rows_worth_a_task * fits_at_once
        )
        weights = training.class_weights(params["class_weight"])
        classifier = fit_hinge(
            blocks_df,
            num_slots,
            weights,
            params["C"],
            params["max_iter"],
            params["tol"],
        )
        return PipelineModel([encoder, classifier])


def _compute_total_weight(training: TrainingSet, params: Hyperparameters) -> float:
    negative_weight, positive_weight = training.class_weights(params["class_weight"])
    return negative_weight * training.size(0) + positive_weight * training.size(1)


def build_penalised_logistic(
    c: float, total_weight: float, max_iter: int, tol: float
) -> LogisticRegression:
    """Build an L2-regularised estimator. MLlib averages the loss, so ``regParam`` is ``1 / (c * total_weight)``."""
    return LogisticRegression(
        family="binomial",
        regParam=1 / (c * total_weight),
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )


def _compute_fold_stats(
    training: TrainingSet, folds: Sequence[int | None], trials: Sequence[Trial]
) -> dict[int | None, _TrainingStats]:
    """Compute training statistics with each of ``folds`` held out, in shared passes. A fold of None uses all rows."""
    df, features = training.rows, training.features
    predicates = ["true" if fold is None else f"fold != {fold}" for fold in folds]
    needs_quartiles = any(trial.setting.get("scaler") == "robust" for trial in trials)
    summaries, categories = run_concurrently(
        lambda: summarise_subsets(
            df, get_numeric_columns(df, features), predicates, needs_quartiles
        ),
        lambda: fit_subset_categories(df, features, predicates),
    )
    return {
        fold: _TrainingStats(training.without(fold), *stats)
        for fold, *stats in zip(folds, summaries, categories)
    }


def _build_regression(
    stats: _TrainingStats, trial: Trial, held_out_fold: int, encoder: FeatureEncoder
) -> newton.RegressionSpec:
    """Express the trial as a regression on standardised values, where its scaler only affects per-slot penalties.

    A category that occurs only in the held-out fold is 0 in all training rows, so its coefficient stays 0.
    """
    params = trial.setting
    indicator_scaling = [(0.0, 1.0)] * (len(encoder.slots()) - len(stats.summaries))

    def get_centres_and_scales(scaler: str) -> np.ndarray:
        return np.transpose(
            [
                *(
                    summary.centre_and_spread(scaler)
                    for summary in stats.summaries.values()
                ),
                *indicator_scaling,
            ]
        )

    (means, stddevs), (_, scales) = get_centres_and_scales(
        "standard"
    ), get_centres_and_scales(params["scaler"])
    return newton.RegressionSpec(
        held_out_fold,
        newton.StandardizationStats(means, stddevs),
        class_weights=stats.training.class_weights(params["class_weight"]),
        slots=encoder.slots_of(trial.features),
        penalties=(scales / stddevs) ** 2 / params["C"],
        max_iterations=params["max_iter"],
        tolerance=params["tol"],
    )
