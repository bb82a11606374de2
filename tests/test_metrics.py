"""Test evaluation metrics against hand-computed and brute-force values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from retrolens.functions.columns import create_local_df, array_literal
from retrolens.operators import metrics, ordering, thresholds
from retrolens.queries import evaluation
from tests.support import assert_rows, pairwise_auc


def make_predictions_df(spark, labels, scores):
    df = create_local_df(spark, zip(labels, scores), "y_true int, y_prob double")
    return df.selectExpr(
        "*", "'run' AS run", "coalesce(int(y_prob > 0.5), 0) AS y_pred"
    )


@pytest.mark.parametrize(
    "labels, scores, expected",
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], (0.75, 5 / 6, 0.75, 1.0, 11 / 15)),
        ([0, 1, 1], [0.3, 0.3, 0.3], (0.5, 2 / 3, 0.5, 0.0, 0.25)),
        ([0, 0], [0.1, 0.2], (None, 0.0, 1.0, 0.0, 1.0)),
        ([1, 1], [0.9, 0.2], (None, 1.0, 0.5, 1.0, 1 / 3)),
        ([0, 1], [None, None], (None, None, 0.5, 0.0, 1 / 3)),
    ],
    ids=["ordinary", "all tied", "no positives", "no negatives", "no scores"],
)
def test_metrics_match_hand_computed_values(spark, labels, scores, expected):
    result = metrics.evaluate(make_predictions_df(spark, labels, scores), [])
    assert_rows(
        result.select("auc", "pr_auc", "balanced_accuracy", "precision", "f1_macro"),
        [expected],
    )


@pytest.mark.parametrize("shape", ["clustered", "tied"])
def test_exact_and_approximate_auc_handle_clustered_and_tied_scores(spark, shape):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 9000)
    signal = rng.normal(labels)
    scores = (
        0.5 + 1e-9 * signal if shape == "clustered" else np.clip(signal, 0, 1).round(1)
    )
    predictions_df = make_predictions_df(spark, labels, scores)
    expected_auc = pairwise_auc(labels, scores)
    for average_precision in (True, False):
        exact_df = metrics.evaluate(
            predictions_df, ["run"], average_precision=average_precision
        )
        assert exact_df.first().auc == pytest.approx(expected_auc, abs=1e-12)
    assert metrics.approximate_auc(
        predictions_df, ["run"]
    ).first().auc == pytest.approx(expected_auc, abs=0.001)


def test_approximate_auc_matches_exact_auc_for_every_run(spark, medium):
    exact_df = evaluation.pooled_ranking_metrics(spark, medium).withColumnRenamed(
        "auc", "exact"
    )
    runs = (
        evaluation.approx_roc_auc(spark, medium)
        .join(exact_df, ["model_name", "k"], "full")
        .collect()
    )
    assert all(run.positives + run.negatives == run.scored_rows for run in runs)
    assert [run.auc for run in runs] == pytest.approx(
        [run.exact for run in runs], abs=0.001
    )


def test_buckets_are_balanced_for_clustered_scores(spark):
    df = spark.range(20_000).selectExpr("pow(id / 20000, 40) AS score")
    bounds = ordering.compute_bucket_bounds(df, "score")
    with_bounds_df = df.withColumn("bounds", array_literal(bounds))
    bucket_sizes_df = (
        ordering.with_searchsorted_index(
            with_bounds_df, "bucket", "bounds", "score", len(bounds)
        )
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1.5 * 20_000 / len(bounds)


def test_threshold_scan_breaks_ties_by_first_threshold(spark):
    best_df = thresholds.scan_thresholds(
        make_predictions_df(spark, [0, 1], [0.5, 0.9]), ["run"]
    ).filter("is_best")
    assert_rows(best_df.select("step", "balanced_accuracy"), [(100, 1.0)])


def test_fold_is_evaluated_at_threshold_fitted_on_other_folds(spark):
    low_scores_df = make_predictions_df(spark, [0, 1], [0.005, 0.2]).withColumn(
        "fold", lit(1)
    )
    high_scores_df = make_predictions_df(spark, [0, 1], [0.499, 0.9]).withColumn(
        "fold", lit(2)
    )
    single_fold_df = low_scores_df.withColumn("run", lit("single"))
    result = thresholds.cross_fit_thresholds(
        low_scores_df.union(high_scores_df).union(single_fold_df), ["run"]
    )
    expected = [
        ("run", 1, 0.5, 0.5, 0.5),
        ("run", 2, 0.01, 0.5, 1.0),
        ("single", 1, 0.5, 0.5, 0.5),
    ]
    assert_rows(result.drop(*metrics.CONFUSION_CELLS), expected)
