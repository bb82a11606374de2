"""Queries that fit, tune and compare models on the labelled dataset, plus an end-to-end study on clinical tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from retrolens.causal.lingam import BootstrapConfig
from retrolens.explain.importance import native_importance, rank_importance
from retrolens.functions.columns import create_local_df
from retrolens.models.config import TrainingConfig
from retrolens.models.odds import compute_drug_odds_ratios, compute_feature_odds_ratios
from retrolens.models.scoring import load_model, predict, save_model, with_model_output
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec, tune
from retrolens.operators.cohorts import build_threshold_cohort
from retrolens.operators.features import ConceptLists
from retrolens.operators.preprocessing import SCALERS
from retrolens.operators.sampling import assign_stratified_folds
from retrolens.plans.dataset import DEFAULT_DISCOVERY, DatasetSpec
from retrolens.plans.nested import nested_cross_validate
from retrolens.plans.risks import report_adjusted_risks
from retrolens.plans.study import StudyConfig, run_study
from retrolens.plans.training import compare_models, run_experiment, train_model
from retrolens.queries.study import (
    ALL_FEATURES,
    TRAINING_SITE_FILTER,
    CASE_COLUMNS,
    DRUG_CONCEPT_ID,
    DRUG_FEATURE,
    NUMERIC_FEATURES,
    ELEVATED_LAB_OUTCOME,
    read_labelled_dataset,
    create_isolated_store,
)
from retrolens.sources.tables import ParquetTables
from retrolens.workspace import (
    checkpoint,
    ensure_min_partitions,
    in_parallel,
    make_temp_path,
)

MODELS_FILE = Path(__file__).with_name("models.json")
BOOSTING_FILE = Path(__file__).with_name("boosting.yaml")

BOOSTED_TREES = ModelSpec(
    "boosted_trees",
    "boosted_trees",
    {
        "n_estimators": 150,
        "max_depth": 4,
        "learning_rate": 0.1,
        "subsample": 0.8,
        "class_weight": "ratio",
    },
)
RANDOM_FOREST = ModelSpec(
    "random_forest",
    "random_forest",
    {"n_estimators": 150, "max_depth": 10, "class_weight": "balanced"},
)
LOGISTIC = ModelSpec(
    "logistic", "logistic", {"C": 1.0, "scaler": "standard", "class_weight": "balanced"}
)


def load_training_config(*model_names: str) -> TrainingConfig:
    """Load the study's training config, filtered to ``model_names`` if any are given."""
    config = TrainingConfig.load(MODELS_FILE)
    return replace(
        config,
        models=[
            spec
            for spec in config.models
            if spec.name in model_names or not model_names
        ],
    )


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit class-weighted boosted trees on the training site and score all sites."""
    return _fit_at_training_site(read_labelled_dataset(spark, folder), BOOSTED_TREES)


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced random forest on the training site and score all sites."""
    return _fit_at_training_site(read_labelled_dataset(spark, folder), RANDOM_FOREST)


def _fit_at_training_site(df: DataFrame, spec: ModelSpec) -> DataFrame:
    model = spec.fit(TrainingSet.of(df.filter(TRAINING_SITE_FILTER), ALL_FEATURES))
    scored_df = predict(model, ensure_min_partitions(df))
    return scored_df.selectExpr(
        "row_id", "label", f"{TRAINING_SITE_FILTER} AS in_train", "y_prob", "y_pred"
    )


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each numeric feature's odds ratio per standard deviation."""
    return compute_feature_odds_ratios(
        TrainingSet.of(read_labelled_dataset(spark, folder), NUMERIC_FEATURES)
    )


def fit_drug_signal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each drug's odds ratio for a subsequent elevated lab value, adjusted for all other drugs."""
    tables = ParquetTables(spark, folder)
    return compute_drug_odds_ratios(
        checkpoint(build_threshold_cohort(tables["measurement"], ELEVATED_LAB_OUTCOME)),
        tables,
    )


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-validated AUC of logistic regression over four regularisation strengths and four scalers."""
    df = checkpoint(
        assign_stratified_folds(read_labelled_dataset(spark, folder), "row_id")
    )
    spec = replace(LOGISTIC, grid={"C": [0.001, 0.1, 1.0, 10.0], "scaler": SCALERS})
    search = tune(TrainingSet.of(df, NUMERIC_FEATURES), spec)
    cv_results = [
        (
            *candidate.params.values(),
            candidate.tested_rows,
            candidate.fold_scores,
            candidate.mean_score,
            candidate is search.best,
        )
        for candidate in search.candidates
    ]
    schema = "c double, scaler string, tested_rows bigint, fold_aucs array<double>, mean_auc double, is_best boolean"
    return create_local_df(spark, cv_results, schema)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a model, then write the original and reloaded models' predictions for all sites."""
    df = read_labelled_dataset(spark, folder)
    output_dir = make_temp_path(spark, "scoring")
    model = LOGISTIC.fit(TrainingSet.of(df.filter(TRAINING_SITE_FILTER), ALL_FEATURES))
    save_model(model, f"{output_dir}/model")
    scored_df = (
        predict(model, ensure_min_partitions(df))
        .withColumnRenamed("y_prob", "fitted_prob")
        .drop("y_pred")
    )
    predictions_df = predict(load_model(f"{output_dir}/model"), scored_df).selectExpr(
        "row_id", "label", "fitted_prob AS y_prob", "y_prob AS reloaded_prob", "y_pred"
    )
    predictions_df.write.parquet(f"{output_dir}/predictions.parquet")
    return spark.read.schema(predictions_df.schema).parquet(
        f"{output_dir}/predictions.parquet"
    )


def rank_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the numeric features by each model family's native feature importance."""
    # The two tree ensembles dominate the runtime and train concurrently, so each gets half the resources.
    training_set = TrainingSet.of(
        read_labelled_dataset(spark, folder), NUMERIC_FEATURES
    ).sharing(1 / 2)
    untuned_specs = [
        replace(spec, fixed={**spec.fixed, **spec.choices()[0]})
        for spec in load_training_config().models
    ]
    importance_dfs = in_parallel(
        lambda spec: native_importance(spark, spec.fit(training_set), spec.name),
        untuned_specs,
    )
    return rank_importance(reduce(DataFrame.union, importance_dfs))


def train_single_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tune boosted trees over 18 parameter combinations, save the results, and score all rows with the best model."""
    run = train_model(
        read_labelled_dataset(spark, folder), make_temp_path(spark, "model")
    )
    return predict(run.model, run.split.rows).select(
        "row_id",
        "label",
        "in_test",
        "y_prob",
        "y_pred",
        lit(run.params["n_estimators"]).alias("trees"),
        lit(run.params["max_depth"]).alias("depth"),
        lit(run.params["learning_rate"]).alias("learning_rate"),
    )


def train_compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Tune three model families on the same train/test split and return their test metrics."""
    return compare_models(
        read_labelled_dataset(spark, folder),
        load_training_config(),
        make_temp_path(spark, "models"),
        DRUG_FEATURE,
    )


def train_configured_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validated AUC of all 72 boosting candidates in the YAML config, and the test AUC of the best."""
    df = read_labelled_dataset(spark, folder)
    output_dir = make_temp_path(spark, "boosting")
    (run,), metrics_df = run_experiment(df, BOOSTING_FILE, output_dir, DRUG_FEATURE)
    param_names = (
        "n_estimators",
        "learning_rate",
        "max_depth",
        "min_child_weight",
        "reg_lambda",
    )
    cv_results = [
        (
            *map(candidate.params.get, param_names),
            candidate.fold_scores,
            candidate.mean_score,
            candidate.params == run.params,
        )
        for candidate in run.candidates
    ]
    schema = (
        "trees int, learning_rate double, depth int, min_child_weight double, l2_penalty double, "
        "fold_aucs array<double>, mean_auc double, is_best boolean"
    )
    test_auc = when(col("is_best"), lit(metrics_df.first().auc)).cast("double")
    return create_local_df(spark, cv_results, schema).withColumn("test_auc", test_auc)


def train_margin_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear SVM on the numeric features and return all decision scores, plus rescaled scores for test rows."""
    model_config = {
        "name": "linear_svm",
        "estimator": "linear_svm",
        "fixed_params": {"class_weight": "balanced"},
    }
    config = TrainingConfig.parse(
        {"globals": {"ignore_cols": list(CASE_COLUMNS)}, "models": [model_config]}
    )
    (run,), _ = run_experiment(
        read_labelled_dataset(spark, folder),
        config,
        make_temp_path(spark, "margin"),
        DRUG_FEATURE,
    )
    scored_df = with_model_output(run.model, run.split.rows).join(
        run.predictions.select("row_id", "y_prob"), "row_id", "left"
    )
    return scored_df.selectExpr(
        "row_id", "label", "in_test", "y_output AS decision_score", "y_prob", "y_pred"
    )


def estimate_adjusted_drug_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each drug's crude risk ratio and its risk ratio adjusted for age and prior diagnoses by weighting."""
    drugs = [name for name in NUMERIC_FEATURES if name.startswith("exposure_")]
    confounders = [
        "age_at_outcome",
        *(name for name in NUMERIC_FEATURES if name.startswith("condition_")),
    ]
    return report_adjusted_risks(
        read_labelled_dataset(spark, folder),
        drugs,
        confounders,
        make_temp_path(spark, "risks"),
    )


def nested_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate boosted trees and logistic regression with nested cross-validation to avoid tuning bias."""
    config = load_training_config("boosted_trees", "logistic")
    result = nested_cross_validate(
        read_labelled_dataset(spark, folder), config, make_temp_path(spark, "nested")
    )
    return result.summary.drop("accuracy_mean", "accuracy_std")


def nested_cross_validation_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from boosted trees trained only on majority-label rows."""
    df = read_labelled_dataset(spark, folder)
    output_dir = make_temp_path(spark, "nested")
    result = nested_cross_validate(
        df, load_training_config("boosted_trees"), output_dir, majority_filter=True
    )
    return result.predictions.selectExpr(
        "row_id", "y_true AS label", "outer_fold", "removed_in", "y_prob"
    )


def run_full_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the elevated-lab study on the clinical tables and return class counts, model metrics and direct effects."""
    concepts = ConceptLists(exposure=[DRUG_CONCEPT_ID], condition=[4100002, 4100003])
    dataset_spec = DatasetSpec(
        ELEVATED_LAB_OUTCOME, concepts, discovery=DEFAULT_DISCOVERY, fill_missing="none"
    )
    study_config = StudyConfig(
        dataset_spec,
        load_training_config("boosted_trees", "logistic"),
        BootstrapConfig(replicates=10),
    )
    return run_study(
        ParquetTables(spark, folder),
        study_config,
        make_temp_path(spark, "study"),
        create_isolated_store(spark),
    )
