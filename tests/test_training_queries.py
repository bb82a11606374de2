"""End-to-end tests for the example study's training jobs, evaluated on held-out data."""

import pytest
from retrolens.queries import training


def test_model_families_are_evaluated_on_same_test_set(spark, medium):
    metrics = training.train_compare_models(spark, medium).toPandas()
    assert (
        set(metrics.model_name) == {"boosted_trees", "random_forest", "logistic"}
        and metrics.auc.min() > 0.75
    )
    assert metrics.eval("tp + fn").tolist() == pytest.approx(
        list(metrics.n_positive / 5), abs=1
    )
    assert set(metrics.eval("tn + fp + fn + tp")) == {1000}


def test_nested_cross_validation_evaluates_each_row_once_per_model(spark, medium):
    metrics = training.nested_cross_validation(spark, medium).toPandas()
    assert dict(zip(metrics.model_name, metrics.tested_rows)) == {
        "boosted_trees": 5000,
        "logistic": 5000,
    }
    assert metrics.auc_mean.min() > 0.75


def test_full_study_handles_edge_case_data(spark, awkward):
    findings = training.run_full_study(spark, awkward).toPandas()
    assert set(findings.stage) == {"dataset", "models", "causal"}
    assert set(findings[findings.stage == "models"].subject) == {
        "boosted_trees",
        "logistic",
    }


def test_reloaded_model_preserves_predictions_for_edge_case_categories(spark, awkward):
    predictions = training.score_with_saved_model(spark, awkward).toPandas()
    assert (
        len(predictions) == 301
        and predictions.y_prob.between(0, 1).all()
        and (predictions.y_prob == predictions.reloaded_prob).all()
    )
