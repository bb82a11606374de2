"""Queries that explain a published risk score and fitted models on the labelled dataset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from retrolens.explain import attributions, dependence, importance
from retrolens.functions.columns import create_local_df
from retrolens.models.config import TrainingOptions
from retrolens.models.exact_logistic import fit_exact_logistic
from retrolens.models.scoring import LogisticFormula, predict
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec
from retrolens.operators.sampling import stratified_hash_split
from retrolens.plans.explanation import explain_categories
from retrolens.plans.runs import Split
from retrolens.queries.study import (
    ALL_FEATURES,
    DRUG_FEATURE,
    NUMERIC_FEATURES,
    read_labelled_dataset,
)
from retrolens.sources.files import write_csv
from retrolens.workspace import checkpoint, make_temp_path

RISK_INTERCEPT = -4.0
RISK_COEFFICIENTS = {
    "age_at_outcome": 0.04,
    "visit_count": 0.03,
    "exposure_loravide": 1.3,
    "condition_nephrodrosis": 1.2,
    "measurement_urelate": 0.02,
}
DRUG_INTERACTION = {("exposure_loravide", "exposure_dravotrel"): 0.7}

RISK_MODEL = LogisticFormula(RISK_INTERCEPT, RISK_COEFFICIENTS)
EXPLAINED_TREES_SPEC = ModelSpec(
    "boosted_trees",
    "boosted_trees",
    {"n_estimators": 150, "max_depth": 3, "learning_rate": 0.1},
)


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the risk score's AUC drop per permuted feature, with one unused drug as a negative control."""
    features = [*RISK_MODEL.features(), "exposure_tembrazane"]
    return importance.permutation_importance(
        RISK_MODEL, read_labelled_dataset(spark, folder), features
    )


def linear_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each case's risk score, in log-odds, into the mean score plus one attribution per feature."""
    return attributions.linear_attributions(
        read_labelled_dataset(spark, folder), RISK_COEFFICIENTS, RISK_INTERCEPT
    )


def attribution_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by mean absolute attribution within each site and write the ranking to CSV."""
    coefficients = dict.fromkeys(NUMERIC_FEATURES, 0.0) | RISK_COEFFICIENTS
    df = read_labelled_dataset(spark, folder)
    site_cols = ["dataset_name"]
    attributions_df = attributions.linear_attributions(
        df, coefficients, RISK_INTERCEPT, groups=site_cols
    )
    ranking = checkpoint(attributions.rank_by_attribution(attributions_df, site_cols))
    write_csv(ranking, f"{make_temp_path(spark, 'ranking')}/ranking.csv")
    return ranking


def sampled_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate model-agnostic Shapley values for the risk score with a drug interaction term."""
    model = LogisticFormula(RISK_INTERCEPT, RISK_COEFFICIENTS, DRUG_INTERACTION)
    return attributions.sampled_attributions(
        model, read_labelled_dataset(spark, folder), model.features(), sample_size=200
    )


def tree_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted trees and write each held-out case's Shapley values, in log-odds, alongside its ``y_prob``."""
    split = Split.of(read_labelled_dataset(spark, folder), TrainingOptions())
    model = EXPLAINED_TREES_SPEC.fit(split.training)
    path = make_temp_path(spark, "attributions")
    attributions_df = attributions.tree_attributions(
        model, predict(model, split.held_out), keep=["y_prob"]
    )
    attributions_df.write.parquet(path)
    return spark.read.schema(attributions_df.schema).parquet(path)


def attribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted trees and show which values of each feature raise or lower the held-out cases' risk."""
    split = Split.of(read_labelled_dataset(spark, folder), TrainingOptions())
    return attributions.attribution_profile(
        EXPLAINED_TREES_SPEC.fit(split.training), split.held_out, NUMERIC_FEATURES
    )


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean predicted risk over a grid of values for each feature of the risk score."""
    df = read_labelled_dataset(spark, folder).select(*RISK_MODEL.features())
    grids = dependence.feature_grids(df, RISK_MODEL.features())
    return dependence.partial_dependence(RISK_MODEL, df, grids).drop("category")


def fitted_model_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fitted logistic model's partial dependence on every feature; null if only one class is present."""
    df = read_labelled_dataset(spark, folder)
    training_set = TrainingSet.of(df, ALL_FEATURES)
    if not (training_set.size(0) and training_set.size(1)):
        curves = dependence.partial_dependence(
            RISK_MODEL, df, dependence.feature_grids(df, ALL_FEATURES)
        )
        return curves.withColumn("mean_prediction", lit(None).cast("double"))
    return dependence.model_dependence(fit_exact_logistic(training_set), df)


def category_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Report a logistic model's odds ratio and importance (on a 20% holdout) per numeric feature and category."""
    df = checkpoint(
        stratified_hash_split(read_labelled_dataset(spark, folder), "row_id")
    )
    model = fit_exact_logistic(TrainingSet.of(df.filter("NOT in_test"), ALL_FEATURES))
    report = explain_categories(
        model, df.filter("in_test"), make_temp_path(spark, "categories")
    )
    encoder, classifier = model.stages
    odds_ratios = zip(encoder.slot_names(), map(math.exp, classifier.coefficients))
    return create_local_df(
        spark, odds_ratios, "feature string, odds_ratio double"
    ).join(report, "feature")


def ice_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each case's predicted risk with and without the study drug."""
    curves = dependence.individual_curves(
        RISK_MODEL, read_labelled_dataset(spark, folder), DRUG_FEATURE
    )
    return curves.withColumn("grid_value", col("grid_value").cast("int"))
