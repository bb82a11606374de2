"""End-to-end tests for training jobs: outputs, input validation and prevention of data leakage."""

import json
from dataclasses import replace

import pytest
from retrolens.models.tuning import ModelSpec
from retrolens.operators.features import ConceptLists
from retrolens.queries import training as queries
from retrolens.queries.study import read_labelled_dataset
from tests.support import pairwise_auc

TREES = ModelSpec("trees", "boosted_trees", {"max_depth": 2}, {"n_estimators": [2, 5]})
LOGISTIC = ModelSpec("log/reg", "logistic", {}, {"C": [0.1, 1.0]})


@pytest.fixture(scope="module")
def cases(spark, small):
    return read_labelled_dataset(spark, small)


def raise_injected_error(*_, **__):
    raise RuntimeError("made to fail by the test")


def test_majority_filter_does_not_remove_test_fold_rows(spark, medium):
    predictions = queries.nested_cross_validation_majority(spark, medium).toPandas()
    assert len(predictions) == 5000 and predictions.removed_in.map(len).sum() > 0
    assert not any(
        fold in removed_in_folds
        for fold, removed_in_folds in zip(
            predictions.outer_fold, predictions.removed_in
        )
    )
    assert pairwise_auc(predictions.label, predictions.y_prob) > 0.75
