"""Queries that evaluate model runs on their held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators import metrics, thresholds
from retrolens.queries.study import RUN_KEY, RUN_FOLD_KEY
from retrolens.sources.tables import ParquetTables


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all classification metrics for each run and fold."""
    fold_metrics = metrics.with_class_totals(
        metrics.evaluate(_load_predictions(spark, folder), RUN_FOLD_KEY), RUN_KEY
    )
    return fold_metrics.select(
        *RUN_FOLD_KEY, "n_positive", "n_negative", *metrics.METRIC_COLUMNS
    )


def pooled_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's exact ROC AUC and average precision, pooled across folds."""
    run_metrics = metrics.evaluate(_load_predictions(spark, folder), RUN_KEY)
    return run_metrics.selectExpr(
        *RUN_KEY, "scored_rows", "auc", "pr_auc AS average_precision"
    )


def threshold_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's balanced accuracy at 199 decision thresholds and flag the best one."""
    return thresholds.scan_thresholds(_load_predictions(spark, folder), RUN_KEY)


def cross_fitted_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the out-of-sample gain from tuning by evaluating each fold at the other folds' best threshold."""
    return thresholds.cross_fit_thresholds(_load_predictions(spark, folder), RUN_KEY)


def scores_to_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return a score in [0, 1] for every prediction, rescaling the margin where the model gives no probability."""
    scored_df = metrics.with_probabilities(
        _load_predictions(spark, folder), RUN_FOLD_KEY
    )
    return scored_df.select("case_id", *RUN_FOLD_KEY, "probability", "method")


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's metrics across folds."""
    fold_metrics = metrics.evaluate(
        _load_predictions(spark, folder), RUN_FOLD_KEY, average_precision=False
    )
    return metrics.summarise_folds(fold_metrics, RUN_KEY).drop("tested_rows")


def auc_by_feature_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean AUC by feature count, along with the count that maximises it."""
    fold_metrics = metrics.evaluate(
        _load_predictions(spark, folder), RUN_FOLD_KEY, average_precision=False
    )
    return metrics.summarise_metric_by_feature_count(fold_metrics)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.001 without sorting its predictions."""
    return metrics.approximate_auc(_load_predictions(spark, folder), RUN_KEY)


def _load_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetTables(spark, folder)["scored_set"]
