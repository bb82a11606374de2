"""Queries that prepare the labelled dataset for training: cleaning, splitting, resampling and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators import dataset, preprocessing, sampling
from retrolens.queries.study import (
    ALL_FEATURES,
    TRAINING_SITE_FILTER,
    LAB_FEATURES,
    NUMERIC_FEATURES,
    read_labelled_dataset,
)


def deduplicate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the dataset, returning one row per group of identical rows with the group's size."""
    return dataset.deduplicate(read_labelled_dataset(spark, folder), "row_id").select(
        "row_id", "label", "copies"
    )


def majority_label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows whose label is the majority label among rows with identical features."""
    majority_df = dataset.filter_majority_label_rows(
        read_labelled_dataset(spark, folder), ALL_FEATURES
    )
    return majority_df.select("row_id", "label", "group_rows", "kept_rows")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positive and negative counts and class weights for each site."""
    return dataset.compute_class_counts(
        read_labelled_dataset(spark, folder), ["dataset_name"]
    )


def feature_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each numeric feature between classes per site, to detect confounders and target leakage."""
    return dataset.compute_feature_balance(
        read_labelled_dataset(spark, folder), NUMERIC_FEATURES, ["dataset_name"]
    )


def sample_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the rows selected when downsampling to at most 100 and at most 25,000 rows per class."""
    flagged_df = sampling.flag_samples(
        read_labelled_dataset(spark, folder), "row_id", [100, 25_000]
    )
    return flagged_df.select("max_per_class", "row_id", "label", "kept")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign rows to an exact 80/20 train/test split, stratified by label."""
    return sampling.stratified_split(
        read_labelled_dataset(spark, folder), "row_id"
    ).select("row_id", "label", "in_test")


def nested_stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign five outer folds, and five inner folds within each outer fold's training set."""
    folds_df = sampling.assign_nested_folds(
        read_labelled_dataset(spark, folder), "row_id"
    )
    return folds_df.select("row_id", "outer_fold", "label", "inner_fold")


def bootstrap_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many times each row is drawn in each of ten full-size bootstrap resamples."""
    draws_df = sampling.with_bootstrap_draws(
        read_labelled_dataset(spark, folder).select("row_id"), "row_id", replicates=10
    )
    return draws_df.selectExpr(
        "row_id", "posexplode(draws) AS (replicate, draws)"
    ).select("replicate", "row_id", "draws")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to every numeric feature."""
    df = read_labelled_dataset(spark, folder)
    column_stats = preprocessing.summarise_columns(df, NUMERIC_FEATURES, quartiles=True)
    return preprocessing.scale_values(
        df, "row_id", column_stats, ["standard", "minmax", "robust"]
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the categorical features of all sites using the training site's categories."""
    df = read_labelled_dataset(spark, folder)
    categories = preprocessing.fit_categories(
        df.filter(TRAINING_SITE_FILTER), ALL_FEATURES
    )
    encoded_cols = [
        preprocessing.one_hot(name, values).alias(f"{name}_onehot")
        for name, values in categories.items()
    ]
    return df.select("row_id", *encoded_cols)


def impute_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing lab values at all sites and impute them with the training site's means."""
    df = read_labelled_dataset(spark, folder)
    column_stats = preprocessing.summarise_columns(
        df.filter(TRAINING_SITE_FILTER), LAB_FEATURES
    )
    return preprocessing.impute_values(df, "row_id", column_stats)
