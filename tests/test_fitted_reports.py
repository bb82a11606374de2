"""Test reports based on exactly defined linear models against NumPy reference implementations."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from retrolens.models.exact_logistic import fit_exact_logistic
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec
from retrolens.plans.explanation import explain_categories
from retrolens.queries import explanation, preparation, training
from retrolens.queries.study import (
    ALL_FEATURES,
    NUMERIC_FEATURES,
    read_labelled_dataset,
)
from tests.support import pairwise_auc, read_csv_parts


@pytest.fixture(scope="module", params=["small", "awkward"])
def study(request):
    folder = request.getfixturevalue(request.param)
    return folder, pd.read_parquet(f"{folder}/labelled_dataset.parquet")


def build_design_matrix(
    pdf, train_pdf, numeric=NUMERIC_FEATURES, categorical=("gender", "race")
):
    train_values = train_pdf[numeric].astype(float)
    design = (
        (pdf[numeric].astype(float) - train_values.mean())
        / train_values.std(ddof=0).replace(0, 1)
    ).fillna(0)
    for name in categorical:
        for value in train_pdf[name].dropna().unique():
            design[f"{name}={value}"] = (pdf[name] == value).astype(float)
        if train_pdf[name].isna().any():
            design[f"{name} missing"] = pdf[name].isna().astype(float)
    return design.assign(intercept=1.0)


def balanced_sample_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def predict_probability(design, coefficients):
    return np.exp(-np.logaddexp(0, -design.to_numpy() @ np.asarray(coefficients)))


def logistic(design, labels, weights):
    values = design.to_numpy()
    penalty = np.diag((design.columns != "intercept").astype(float))
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = predict_probability(design, coefficients)
        gradient = (
            values.T @ (weights * (p - np.asarray(labels))) + penalty @ coefficients
        )
        coefficients -= np.linalg.solve(
            (values.T * weights * p * (1 - p)) @ values + penalty, gradient
        )
    return pd.Series(coefficients, design.columns)


def test_category_odds_ratios_and_attributions_match_reference(spark, study):
    folder, pdf = study
    digests = pdf.row_id.map(lambda key: hashlib.md5(f"{key}_42".encode()).hexdigest())
    by_label = pdf.loc[digests.sort_values().index].groupby("label")
    in_test = (5 * by_label.cumcount() < by_label.label.transform("size")).sort_index()
    train_pdf = pdf[~in_test]
    test_design = build_design_matrix(pdf[in_test], pdf[~in_test])
    coefficients = logistic(
        build_design_matrix(train_pdf, train_pdf),
        train_pdf.label,
        balanced_sample_weights(train_pdf.label),
    ).drop("intercept")
    attributions = (
        coefficients.abs() * (test_design - test_design.mean()).abs().mean()
    ).dropna()

    actual = (
        explanation.category_importance(spark, folder)
        .toPandas()
        .sort_values("rank")
        .set_index("feature")
    )
    assert list(actual) == [
        "odds_ratio",
        "importance",
        "importance_normalized",
        "mean_abs_attribution",
        "rank",
    ]
    assert actual.odds_ratio.to_dict() == pytest.approx(np.exp(coefficients).to_dict())
    assert actual.mean_abs_attribution.to_dict() == pytest.approx(
        attributions.to_dict()
    )
    assert (
        actual.mean_abs_attribution.is_monotonic_decreasing
        and actual.importance_normalized.sum() == pytest.approx(1)
    )


def test_explain_categories_supports_tree_models(spark, small, tmp_path):
    df = read_labelled_dataset(spark, small)
    model = ModelSpec("m", "boosted_trees", {"n_estimators": 3, "max_depth": 3}).fit(
        TrainingSet.of(df, ALL_FEATURES)
    )
    report = explain_categories(model, df, str(tmp_path)).toPandas()
    assert set(report.feature) == set(model.stages[0].slot_names())
    assert ((report.importance > 0) == (report.mean_abs_attribution > 0)).all()
    assert len(read_csv_parts(tmp_path / "category_attribution_ranking.csv")) == len(
        report
    )


def test_exact_logistic_requires_both_labels(spark, small):
    with pytest.raises(ValueError, match="both labels"):
        fit_exact_logistic(
            TrainingSet.of(
                read_labelled_dataset(spark, small).where("label = 1"), ALL_FEATURES
            )
        )


def test_partial_dependence_applies_model_preprocessing(spark, study):
    folder, pdf = study
    coefficients = logistic(
        build_design_matrix(pdf, pdf), pdf.label, balanced_sample_weights(pdf.label)
    )
    curves = (
        explanation.fitted_model_dependence(spark, folder)
        .toPandas()
        .sort_values("grid_index")
        .groupby("feature")
    )
    assert set(curves.groups) == {
        name for name in ALL_FEATURES if pdf[name].notna().any()
    }
    assert curves.get_group("race").category.tolist() == sorted(
        pdf.race.dropna().unique()
    )
    for name in ("race", "age_at_outcome", "exposure_loravide"):
        for point in curves.get_group(name)[::3].itertuples():
            modified_pdf = pdf.assign(
                **{name: point.category if name == "race" else point.grid_value}
            )
            assert point.mean_prediction == pytest.approx(
                predict_probability(
                    build_design_matrix(modified_pdf, pdf), coefficients
                ).mean()
            )


def test_adjusted_risks_use_inverse_probability_weighting(spark, study):
    folder, pdf = study
    design = build_design_matrix(
        pdf, pdf, ["age_at_outcome", *pdf.filter(regex="^condition_")], ()
    )
    risks = training.estimate_adjusted_drug_risks(spark, folder).collect()
    assert len(risks) == 6
    for drug, exposed_count, unexposed_count, *estimates in risks:
        exposed = (pdf[drug] == 1).to_numpy()
        assert (exposed_count, unexposed_count) == (exposed.sum(), (~exposed).sum())
        if not (exposed_count and unexposed_count):
            assert estimates == [None] * 4
            continue
        propensity = predict_probability(design, logistic(design, exposed, 1.0))
        weights = 1 / np.where(exposed, propensity, 1 - propensity)
        exposed_risk, unexposed_risk = (
            np.average(pdf.label[mask], weights=weights[mask])
            for mask in (exposed, ~exposed)
        )
        crude_risk_ratio = pdf.label[exposed].mean() / pdf.label[~exposed].mean()
        assert estimates == pytest.approx(
            [
                exposed_risk,
                unexposed_risk,
                exposed_risk / unexposed_risk,
                crude_risk_ratio,
            ]
        )


def min_hinge_loss(design, signs, weights):
    """Return the minimum regularised hinge loss, using iteratively reweighted least squares with decaying smoothing."""
    signed_design = design.to_numpy() * signs[:, None]
    penalty = np.diag((design.columns != "intercept").astype(float))
    coefficients = np.zeros(design.shape[1])
    for smoothing in np.geomspace(1, 1e-5, 2000):
        smoothed_residuals = np.hypot(1 - signed_design @ coefficients, smoothing)
        weighted = signed_design.T * weights / (2 * smoothed_residuals)
        coefficients = np.linalg.solve(
            weighted @ signed_design + penalty, weighted @ (1 + smoothed_residuals)
        )
    return coefficients @ penalty @ coefficients / 2 + weights @ np.maximum(
        1 - signed_design @ coefficients, 0
    )


def test_margin_model_minimises_hinge_loss(spark, medium):
    predictions = training.train_margin_model(spark, medium).toPandas()
    pdf = pd.read_parquet(f"{medium}/labelled_dataset.parquet").merge(predictions)
    train_pdf = pdf[~pdf.in_test]
    test_pdf = pdf[pdf.in_test]
    design = build_design_matrix(train_pdf, train_pdf, categorical=())
    signs = 2 * train_pdf.label.to_numpy() - 1
    coefficients = np.linalg.lstsq(design, train_pdf.decision_score)[0][:-1]
    weights = balanced_sample_weights(train_pdf.label)
    loss = coefficients @ coefficients / 2 + weights @ np.maximum(
        1 - signs * train_pdf.decision_score, 0
    )
    assert loss == pytest.approx(min_hinge_loss(design, signs, weights), rel=0.001)

    min_score = test_pdf.decision_score.min()
    max_score = test_pdf.decision_score.max()
    assert (
        np.allclose(
            test_pdf.y_prob,
            (test_pdf.decision_score - min_score) / (max_score - min_score),
        )
        and train_pdf.y_prob.isna().all()
    )
    assert len(pdf) == 5000 and (pdf.y_pred == (pdf.decision_score > 0)).all()
    assert pairwise_auc(test_pdf.label, test_pdf.y_prob) > 0.75


def test_inner_and_outer_folds_are_stratified(spark, small):
    folds = preparation.nested_stratified_folds(spark, small).toPandas()
    held_out = folds[folds.inner_fold.isna()]
    assert len(folds) == 5 * 500 and sorted(held_out.row_id) == sorted(
        set(folds.row_id)
    )
    group_cols = ["label", "outer_fold", "inner_fold"]
    for sizes in (
        held_out.value_counts(group_cols[:2]),
        folds.value_counts(group_cols),
    ):
        assert sizes.groupby(sizes.index.names[:-1]).agg(np.ptp).max() <= 1
