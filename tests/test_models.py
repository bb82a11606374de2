"""Test feature encoding, model families, hyperparameter tuning and configuration."""

import numpy as np
import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.models import encoding, hinge, newton
from retrolens.models.encoding import ENCODED, FeatureEncoder
from retrolens.models.families import mllib
from retrolens.models.odds import compute_feature_odds_ratios
from retrolens.models.scoring import load_model, predict, save_model
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec, tune, tune_feature_sets
from retrolens.operators.blocks import pack_blocks
from retrolens.operators.preprocessing import fit_categories, summarise_columns
from retrolens.queries import training
from retrolens.queries.cohorts_sql import LABELLED_PERSONS
from retrolens.queries.features_sql import lookback_join_sql
from retrolens.queries.study import NUMERIC_FEATURES
from tests.support import assert_rows, pairwise_auc, run_sql

FEATURES = ["dose.mg", "flag", "ward `a`"]
SMALL_MODELS = [
    ModelSpec(
        "trees",
        "boosted_trees",
        {"n_estimators": 4, "max_depth": 2, "class_weight": "ratio"},
    ),
    ModelSpec(
        "forest",
        "random_forest",
        {"n_estimators": 10, "max_depth": 3, "class_weight": "balanced"},
    ),
    ModelSpec("logistic", "logistic", {"class_weight": "balanced"}),
    ModelSpec("svm", "linear_svm", {"class_weight": "balanced", "max_iter": 15}),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.range(200).selectExpr(
        "id AS row_id",
        "IF(id % 11 = 0, NULL, id % 50) AS `dose.mg`",
        "id % 3 = 0 AS flag",
        "IF(id >= 190, 'new', nullif(string(id % 4), '0')) AS `ward ``a```",
        "int(id % 50 > 30) AS label",
    )


def newton_odds_ratios(values, labels):
    """Return odds ratios (intercept last) from a class-balanced, L2-regularised logistic fit by Newton's method."""
    design = np.column_stack([values, np.ones(len(values))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * values.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(25):
        p = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (weights * (p - labels)) + penalty @ beta
        beta -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    return np.exp(beta)


def test_encoder_applies_fitted_scaling_and_categories(spark):
    schema = "x double, kind string"
    train_df = create_local_df(spark, [(1.0, "b"), (3.0, None), (None, "")], schema)
    encoder = FeatureEncoder.scaled(
        summarise_columns(train_df, ["x"]), fit_categories(train_df, ["kind"]), "minmax"
    )
    test_df = create_local_df(
        spark, [(5.0, "unseen"), (None, None), (float("nan"), "")], schema
    )
    assert encoder.slots() == ["x", "kind", "kind", "kind"]
    encoded = [values for (values,) in test_df.select(encoder.values()).collect()]
    assert encoded == [[2, 0, 0, 0], [0.5, 0, 0, 1], [0.5, 1, 0, 0]]


@pytest.mark.parametrize("numeric", [["dose.mg"], []])
def test_high_cardinality_sparse_encoding_matches_dense(cases, monkeypatch, numeric):
    df = cases.selectExpr("*", "nullif(string(row_id % 90), '0') AS site")
    train_df = df.where("row_id < 80")
    categories = fit_categories(train_df, [*FEATURES, "site"])
    encoder = FeatureEncoder.scaled(
        summarise_columns(train_df, numeric), categories, "standard"
    )
    sparse_vectors = [row[ENCODED] for row in encoder.transform(df).collect()]
    monkeypatch.setattr(encoding, "MOST_DENSE_CATEGORIES", 1000)
    assert sparse_vectors == [row[ENCODED] for row in encoder.transform(df).collect()]
    assert max(len(vector.values) for vector in sparse_vectors) <= 4


def test_forest_is_independent_of_core_count(cases, monkeypatch):
    def fit_and_score(num_cores):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", num_cores)
        return (
            predict(SMALL_MODELS[1].fit(TrainingSet.of(cases, FEATURES)), cases)
            .select("y_prob")
            .collect()
        )

    monkeypatch.setattr(
        "retrolens.models.families.mllib.RandomForest.rows_worth_a_task", 50
    )
    assert fit_and_score(1) == fit_and_score(4)


@pytest.mark.parametrize("spec", SMALL_MODELS, ids=lambda spec: spec.name)
def test_save_and_load_preserves_predictions(cases, tmp_path, spec):
    model = spec.fit(TrainingSet.of(cases.where("row_id < 150"), FEATURES))
    path = str(tmp_path / "model")
    for _ in range(2):
        save_model(model, path)
    predictions_df = predict(model, cases.where("row_id >= 150"))
    assert_rows(
        predict(load_model(path), cases.where("row_id >= 150")),
        predictions_df.collect(),
    )
    assert pairwise_auc(*zip(*predictions_df.select("label", "y_prob").collect())) > 0.9


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("spec", SMALL_MODELS, ids=lambda spec: spec.name)
def test_training_on_one_label_predicts_that_label(cases, spec, label):
    model = spec.fit(TrainingSet.of(cases.where(f"label = {label}"), FEATURES))
    assert {row.y_pred for row in predict(model, cases).collect()} == {label}


def test_odds_ratios_match_newton_reference(spark, medium):
    pdf = pd.read_parquet(f"{medium}/labelled_dataset.parquet")
    values = pdf[NUMERIC_FEATURES]
    standardised = ((values - values.mean()) / values.std(ddof=0).replace(0, 1)).fillna(
        0
    )
    expected = dict(
        zip(
            [*NUMERIC_FEATURES, "intercept"],
            newton_odds_ratios(standardised, pdf.label.to_numpy()),
        )
    )
    assert dict(training.fit_logistic(spark, medium).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_odds_ratios_are_null_with_one_label(cases):
    odds_ratios_df = compute_feature_odds_ratios(
        TrainingSet.of(cases.where("label = 1"), ["dose.mg"])
    )
    assert_rows(odds_ratios_df, [("dose.mg", None), ("intercept", None)])


def test_sparse_drug_model_matches_dense_reference(spark, medium):
    labels = dict(
        run_sql(medium, f"SELECT person_id, label FROM ({LABELLED_PERSONS})")[1]
    )
    exposures_sql = f"SELECT person_id, concept_id FROM ({lookback_join_sql(LABELLED_PERSONS)}) WHERE domain = 'exposure'"
    _, exposure_rows = run_sql(medium, exposures_sql)
    exposure_matrix = (
        pd.crosstab(*map(np.array, zip(*exposure_rows)))
        .clip(upper=1)
        .reindex(labels, fill_value=0)
    )
    actual = (
        training.fit_drug_signal_model(spark, medium)
        .toPandas()
        .set_index("drug_concept_id")
        .sort_index()
    )
    assert actual.exposed_persons.to_dict() == exposure_matrix.sum().to_dict()
    *expected, _ = newton_odds_ratios(exposure_matrix, np.array([*labels.values()]))
    assert actual.odds_ratio.tolist() == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "query", [training.fit_boosted_trees, training.fit_random_forest]
)
def test_model_generalises_to_held_out_site(spark, medium, query):
    predictions = query(spark, medium).toPandas()
    held_out = predictions[~predictions.in_train]
    assert (
        len(predictions) == 5000
        and (predictions.y_pred == (predictions.y_prob > 0.5)).all()
    )
    assert pairwise_auc(held_out.label, held_out.y_prob) > 0.75


def test_reloaded_predictions_are_stored(spark, small):
    predictions = training.score_with_saved_model(spark, small).toPandas()
    assert (
        len(predictions) == 500
        and (predictions.y_prob == predictions.reloaded_prob).all()
    )


def test_every_model_family_ranks_harmful_drug_first(spark, medium):
    importances = (
        training.rank_feature_importance(spark, medium).toPandas().sort_values("rank")
    )
    assert len(importances) == 3 * len(NUMERIC_FEATURES)
    for _, model_importances in importances.groupby("model_name"):
        drugs = model_importances[
            model_importances.feature.str.startswith("exposure_")
        ].set_index("feature")
        assert (
            drugs.index[0] == "exposure_loravide"
            and drugs.importance["exposure_zinthovide"] == 0
        )
        assert model_importances.importance_normalized.sum() == pytest.approx(1)


def test_grid_search_evaluates_every_row_for_each_candidate(spark, small):
    cv_results = training.grid_search(spark, small).toPandas()
    assert len(cv_results) == 16 and (cv_results.tested_rows == 500).all()
    assert np.allclose(np.stack(cv_results.fold_aucs).mean(axis=1), cv_results.mean_auc)
    assert cv_results[cv_results.is_best].mean_auc.tolist() == [
        cv_results.mean_auc.max()
    ]


def held_out_aucs(spec, df, features):
    """Yield the AUC for each of two folds, using a model trained only on the other fold."""
    for fold in (0, 1):
        model = spec.fit(TrainingSet.of(df.where(f"fold != {fold}"), features))
        predictions_df = predict(model, df.where(f"fold = {fold}")).select(
            "label", "y_prob"
        )
        yield pairwise_auc(*zip(*predictions_df.collect()))


@pytest.fixture(scope="module")
def noisy(cases):
    return cases.selectExpr(
        "* EXCEPT (label)",
        "label ^ int(row_id % 7 = 0) AS label",
        "int(row_id % 2) AS fold",
    )


@pytest.mark.parametrize(
    "scaler, widest_shared_fit", [("robust", 512), ("none", 512), ("minmax", 0)]
)
def test_cross_validation_excludes_held_out_fold_from_training(
    noisy, monkeypatch, scaler, widest_shared_fit
):
    monkeypatch.setattr(newton, "MAX_SLOTS", widest_shared_fit)
    spec = ModelSpec(
        "logistic",
        "logistic",
        {"scaler": scaler, "C": 0.01, "class_weight": "balanced"},
    )
    expected = list(held_out_aucs(spec, noisy, FEATURES))
    assert tune(
        TrainingSet.of(noisy, FEATURES), spec
    ).best.fold_scores == pytest.approx(expected)


@pytest.mark.parametrize(
    "spec", [SMALL_MODELS[0], SMALL_MODELS[2]], ids=lambda spec: spec.name
)
def test_batched_feature_set_tuning_matches_standalone_tuning(noisy, spec):
    feature_subset = ["ward `a`", "flag"]
    _, batched = tune_feature_sets(
        TrainingSet.of(noisy, FEATURES), spec, [FEATURES, feature_subset]
    )
    standalone = tune(TrainingSet.of(noisy, feature_subset), spec)
    assert batched.best.fold_scores == pytest.approx(standalone.best.fold_scores)
    subset_df = noisy.select("row_id", "flag", "`ward ``a```")
    assert_rows(
        predict(batched.model, subset_df),
        predict(standalone.model, subset_df).collect(),
    )


def test_batched_regressions_converge_independently(spark):
    rng = np.random.default_rng(2)
    values = rng.standard_cauchy((300, 3))
    folds = np.arange(300) % 3
    labels = (values[:, 0] - values[:, 2] + rng.logistic(size=300) > 1).astype(int)
    df = create_local_df(
        spark,
        zip(values.tolist(), labels, folds),
        "values array<double>, label int, fold int",
    )
    identity_stats = newton.StandardizationStats(np.zeros(3), np.ones(3))
    regressions = []
    for fold, slots in [(0, [0, 1, 2]), (1, [0, 2])]:
        weights = tuple(100 / np.bincount(labels[folds != fold]))
        regressions.append(
            newton.RegressionSpec(
                fold, identity_stats, weights, slots, np.ones(3), 100, 1e-12
            )
        )
    for regression, fitted in zip(
        regressions, newton.fit_regressions(pack_blocks(df), 300, regressions)
    ):
        train_mask = folds != regression.held_out_fold
        expected = np.ones(4)
        expected[[*regression.slots, -1]] = newton_odds_ratios(
            values[train_mask][:, regression.slots], labels[train_mask]
        )
        assert np.exp(fitted.coefficients) == pytest.approx(expected)


@pytest.mark.parametrize(
    "spec, scoring, message",
    [
        (ModelSpec("m", "svm"), "roc_auc", "Unknown model family 'svm'"),
        (
            ModelSpec("m", "logistic", grid={"scaler": ["log"]}),
            "roc_auc",
            "Unknown scaler 'log'",
        ),
        (
            ModelSpec("m", "boosted_trees", {"colour": 1}),
            "roc_auc",
            "Unknown parameters",
        ),
        (ModelSpec("m", "logistic", grid={"C": 1.0}), "roc_auc", "must give C a list"),
        (ModelSpec("m", "logistic"), "luck", "Unknown scoring 'luck'"),
    ],
)
def test_invalid_config_raises_descriptive_error(cases, spec, scoring, message):
    with pytest.raises(ValueError, match=message):
        tune(
            TrainingSet.of(cases.selectExpr("*", "int(row_id % 2) AS fold"), FEATURES),
            spec,
            scoring,
        )


def test_forest_limits_partition_count_for_large_datasets(spark, monkeypatch):
    df = spark.range(100).selectExpr("id AS row_id", "id AS dose", "id % 2 AS label")
    original_checkpoint = mllib.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        mllib,
        "checkpoint",
        lambda encoded_df: checkpointed_dfs.append(original_checkpoint(encoded_df))
        or checkpointed_dfs[-1],
    )
    # Fake the row counts, since they alone determine the partitioning.
    large_training_set = TrainingSet(
        df, ["dose"], "row_id", "label", 1, {(0, 0): 2_000_000, (0, 1): 2_000_000}
    )
    ModelSpec("forest", "random_forest", {"n_estimators": 2, "max_depth": 1}).fit(
        large_training_set
    )
    assert (
        checkpointed_dfs[0].rdd.getNumPartitions() == 24
        and checkpointed_dfs[0].count() == 100
    )


def test_multi_partition_svm_converges_in_few_passes(spark, monkeypatch, tmp_path):
    df = spark.range(900).selectExpr(
        "id AS row_id",
        "sin(id) AS dose",
        "id % 2 AS flag",
        "int(sin(id) + id % 2 + 2 * cos(id * id) > 1) AS label",
    )
    training_set = TrainingSet.of(df, ["dose", "flag"])
    spec = ModelSpec("svm", "linear_svm", {"class_weight": "balanced"})

    def compute_loss(model):
        predictions = predict(model, df).toPandas()
        hinge_losses = np.maximum(
            0, 1 - (2 * predictions.label - 1) * predictions.decision_score
        )
        penalty = model.stages[-1].coefficients.norm(2) ** 2 / 2
        return (
            penalty
            + np.take(training_set.class_weights("balanced"), predictions.label)
            @ hinge_losses
        )

    mllib_loss = compute_loss(spec.fit(training_set))
    original_sum_over = hinge.sum_over
    passes = []
    monkeypatch.setattr(mllib.LinearSvm, "rows_worth_a_task", 500)
    monkeypatch.setattr(
        hinge, "sum_over", lambda *args: passes.append(1) or original_sum_over(*args)
    )
    save_model(spec.fit(training_set), str(tmp_path / "model"))
    assert 0 < len(passes) < 100
    assert (
        mllib_loss * 0.998
        < compute_loss(load_model(str(tmp_path / "model")))
        <= mllib_loss * (1 + 1e-6)
    )
