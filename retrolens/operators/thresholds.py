"""Decision threshold tuning for binary classifiers. Rows with a null ``y_prob`` are ignored.

The best threshold maximises balanced accuracy, compared in exact arithmetic. The lowest threshold wins ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from retrolens.operators.metrics import CONFUSION_CELLS, with_rates

# Candidate thresholds range from 0.01 to 0.99 in 198 equal steps; the midpoint is 0.5.
LAST_STEP = 198
MIDPOINT_STEP = 99


def scan_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate ``y_prob >= threshold`` per group and ``step``, flagging each group's optimum as ``is_best``."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        _balanced_accuracy_sort_key(*map(col, CONFUSION_CELLS)).desc(), "step"
    )
    is_best = (row_number().over(rank_window) == 1).alias("is_best")
    metrics = with_rates(
        _compute_confusion_by_step(scored, group_cols), ["balanced_accuracy"]
    )
    return metrics.select(
        *group_cols, "step", "threshold", "tp", "fp", "balanced_accuracy", is_best
    )


def cross_fit_thresholds(
    scored: DataFrame, run_cols: Sequence[str], fold: str = "fold"
) -> DataFrame:
    """For each run and fold, tune ``threshold`` on the run's other folds and evaluate it on the held-out fold.

    This avoids the optimistic bias of tuning and evaluating on the same rows. ``untuned_balanced_accuracy``
    is the fold's score at 0.5, which is also the fallback threshold when the other folds lack a class.
    """
    metrics = with_rates(
        _compute_confusion_by_step(scored, [*run_cols, fold]), ["balanced_accuracy"]
    )
    step_window = Window.partitionBy(*run_cols, "step")
    fold_window = Window.partitionBy(*run_cols, fold)
    tn, fp, fn, tp = (
        F.sum(cell).over(step_window) - col(cell) for cell in CONFUSION_CELLS
    )
    is_midpoint = col("step") == MIDPOINT_STEP
    score = when(
        (tp + fn > 0) & (tn + fp > 0), _balanced_accuracy_sort_key(tn, fp, fn, tp)
    ).otherwise(is_midpoint.cast("int"))
    return (
        metrics.withColumn("merit", score)
        .withColumn(
            "untuned_balanced_accuracy",
            F.max(when(is_midpoint, col("balanced_accuracy"))).over(fold_window),
        )
        .withColumn(
            "place", row_number().over(fold_window.orderBy(desc("merit"), "step"))
        )
        .filter("place = 1")
        .select(
            *run_cols,
            fold,
            "threshold",
            *CONFUSION_CELLS,
            "balanced_accuracy",
            "untuned_balanced_accuracy",
        )
    )


def _compute_confusion_by_step(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix at every step, pre-aggregating rows by the highest threshold they meet."""
    nearest_step = "int(round((greatest(least(y_prob, 1), 0) * 9900 - 99) / 49))"
    highest_step = f"nearest - int(y_prob < {_threshold_sql('nearest')})"
    cell_counts = [
        expr(f"sum(IF({condition}, n, 0)) AS {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    ]
    return (
        scored.filter("y_prob IS NOT NULL")
        .withColumn("nearest", expr(nearest_step))
        .groupBy(*group_cols, "y_true", expr(highest_step).alias("reached"))
        .agg(count("*").alias("n"))
        .withColumn("step", expr(f"explode(sequence(0, {LAST_STEP}))"))
        .withColumn("y_pred", expr("int(reached >= step)"))
        .groupBy(*group_cols, "step")
        .agg(*cell_counts)
        .withColumn("threshold", expr(_threshold_sql("step")))
    )


def _threshold_sql(step: str) -> str:
    return f"((99 + 49 * {step}) / 9900D)"


def _balanced_accuracy_sort_key(
    tn: Column, fp: Column, fn: Column, tp: Column
) -> Column:
    """Return an exact integer sort key that orders a group's thresholds by balanced accuracy."""
    positives, negatives = (
        greatest(size, lit(1)).cast("decimal(18)") for size in (tp + fn, tn + fp)
    )
    return tp.cast("decimal(18)") * negatives + tn.cast("decimal(18)") * positives
