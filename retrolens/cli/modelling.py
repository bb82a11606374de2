"""CLI commands for model training, scoring, evaluation and explanation."""

from __future__ import annotations

from argparse import Namespace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from retrolens.cli.options import (
    CONFIG_OPTION,
    DATA_OPTION,
    DEPENDENCE_FEATURE_OPTION,
    LABEL_OPTION,
    OUTPUT_OPTION,
    command,
    option,
)
from retrolens.functions.columns import require_columns
from retrolens.models.config import TrainingConfig, TrainingOptions
from retrolens.models.scoring import load_model, predict
from retrolens.models.tuning import SCORING_METRICS
from retrolens.operators import metrics
from retrolens.operators.sampling import DEFAULT_SEED
from retrolens.operators.thresholds import scan_thresholds
from retrolens.plans.explanation import explain_model
from retrolens.plans.growth import grow_feature_sets
from retrolens.plans.nested import nested_cross_validate
from retrolens.plans.runs import held_out_metrics
from retrolens.plans.training import compare_models, train_model
from retrolens.sources.files import read_dataset, read_ranking, write_csv, write_dataset
from retrolens.workspace import checkpoint

_MODEL_OPTION = option("--model", required=True, help="folder of a saved model")


@command(
    DATA_OPTION,
    LABEL_OPTION,
    OUTPUT_OPTION,
    option(
        "--drop-prefixes",
        nargs="*",
        default=[],
        help="leave out the columns that start like this",
    ),
    option(
        "--test-size",
        type=float,
        default=TrainingOptions.test_size,
        help="share of the rows to hold out",
    ),
    option(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the split and the folds"
    ),
    option(
        "--scoring",
        choices=list(SCORING_METRICS),
        default="accuracy",
        help="what the best setting is best at",
    ),
    option(
        "--folds",
        type=int,
        default=TrainingOptions.folds,
        help="folds of the cross-validation",
    ),
)
def train(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Tune boosted trees and save the model, metrics, importances, predictions and attributions."""
    options = TrainingOptions(
        label=arguments.label,
        drop_prefixes=arguments.drop_prefixes,
        test_size=arguments.test_size,
        seed=arguments.seed,
        scoring=arguments.scoring,
        folds=arguments.folds,
    )
    dataset = read_dataset(spark, arguments.data, label=options.label)
    return held_out_metrics([train_model(dataset, arguments.output, options)])


@command(DATA_OPTION, CONFIG_OPTION, DEPENDENCE_FEATURE_OPTION, OUTPUT_OPTION)
def compare(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Tune and compare the configured models on the same train/test split."""
    config = TrainingConfig.load(arguments.config)
    dataset = read_dataset(spark, arguments.data, label=config.options.label)
    return compare_models(
        dataset, config, arguments.output, arguments.dependence_feature
    )


@command(
    DATA_OPTION,
    CONFIG_OPTION,
    OUTPUT_OPTION,
    option(
        "--majority-filter",
        action="store_true",
        help="drop outvoted labels from the training folds",
    ),
)
def cross_validate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Estimate the configured models' performance by nested cross-validation."""
    config = TrainingConfig.load(arguments.config)
    dataset = read_dataset(spark, arguments.data, label=config.options.label)
    return nested_cross_validate(
        dataset, config, arguments.output, arguments.majority_filter
    ).summary


@command(
    option(
        "--data", nargs="+", required=True, help="labelled datasets, CSV or Parquet"
    ),
    option("--ranking", required=True, help="CSV file of feature names, best first"),
    CONFIG_OPTION,
    OUTPUT_OPTION,
    option("--min-k", type=int, default=15, help="smallest number of features"),
    option(
        "--max-k",
        type=int,
        help="largest number of features; by default all that are ranked",
    ),
)
def top_k(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Retrain on the top k ranked features for increasing values of k."""
    config = TrainingConfig.load(arguments.config)
    paths = {PurePosixPath(path).stem: path for path in arguments.data}
    if len(paths) < len(arguments.data):
        raise ValueError(
            "Datasets are named after their files, so the file names must differ."
        )
    datasets = {
        name: read_dataset(spark, path, label=config.options.label)
        for name, path in paths.items()
    }
    ranking = read_ranking(spark, arguments.ranking)
    return grow_feature_sets(
        datasets, ranking, config, arguments.output, arguments.min_k, arguments.max_k
    )


@command(_MODEL_OPTION, DATA_OPTION, OUTPUT_OPTION)
def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score a dataset with a saved model; no label column is required."""
    model = load_model(arguments.model)
    dataset = read_dataset(spark, arguments.data, label=None)
    require_columns(dataset.columns, model.stages[0].features(), "The dataset")
    write_dataset(predict(model, dataset), f"{arguments.output}/predictions.parquet")


@command(
    option(
        "--predictions",
        required=True,
        help="rows with y_pred and y_prob, CSV or Parquet",
    ),
    option("--label", default="y_true", help="the true outcome's column"),
    option(
        "--by",
        nargs="*",
        default=[],
        help="columns that tell model runs or folds apart",
    ),
    OUTPUT_OPTION,
)
def evaluate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compute metrics for saved predictions and sweep their decision thresholds."""
    predictions_df = read_dataset(spark, arguments.predictions, label=arguments.label)
    require_columns(
        predictions_df.columns,
        ["y_pred", "y_prob", *arguments.by],
        "The table of predictions",
    )
    predictions_df = predictions_df.withColumnRenamed(arguments.label, "y_true")
    metrics_df = checkpoint(metrics.evaluate(predictions_df, arguments.by))
    write_csv(metrics_df, f"{arguments.output}/metrics.csv")
    write_csv(
        scan_thresholds(predictions_df, arguments.by),
        f"{arguments.output}/thresholds.csv",
    )
    return metrics_df


@command(
    _MODEL_OPTION,
    DATA_OPTION,
    LABEL_OPTION,
    OUTPUT_OPTION,
    option("--repeats", type=int, default=10, help="shuffles of each feature"),
)
def explain(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write a saved model's attributions, dependence curves and permutation importances."""
    model = load_model(arguments.model)
    dataset = read_dataset(spark, arguments.data, label=arguments.label)
    importances_df = explain_model(
        model,
        dataset,
        arguments.output,
        TrainingOptions(arguments.label),
        arguments.repeats,
    )
    return importances_df.orderBy("importance", ascending=False)
