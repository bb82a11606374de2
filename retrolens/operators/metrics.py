"""Binary classification metrics. In the predictions, ``y_true`` and ``y_pred`` are 0 or 1, and ``y_prob`` may be null.

Every function evaluates all groups (models, folds, settings) together and distributes each group across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode_outer,
    expr,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from retrolens.functions.columns import array_literal
from retrolens.operators.ordering import (
    with_running_totals,
    compute_bucket_bounds,
    with_bucket,
)
from retrolens.operators.skew import broadcast_if_small
from retrolens.workspace import checkpoint

CONFUSION_CELLS = {
    "tn": "y_true = 0 AND y_pred = 0",
    "fp": "y_true = 0 AND y_pred = 1",
    "fn": "y_true = 1 AND y_pred = 0",
    "tp": "y_true = 1 AND y_pred = 1",
}

_RECALL = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"
_F1 = "try_divide(2 * tp, 2 * tp + fp + fn)"
_F1_OF_NEGATIVES = "try_divide(2 * tn, 2 * tn + fp + fn)"


def _null_safe_mean_sql(left: str, right: str) -> str:
    return f"coalesce(({left} + {right}) / 2, {left}, {right})"


# Rates with a zero denominator default to 0. The two macro averages skip absent classes.
RATE_EXPRESSIONS = {
    "accuracy": "try_divide(tn + tp, tn + fp + fn + tp)",
    "balanced_accuracy": _null_safe_mean_sql(_RECALL, _SPECIFICITY),
    "precision": "try_divide(tp, tp + fp)",
    "recall": _RECALL,
    "f1": _F1,
    "f1_macro": _null_safe_mean_sql(_F1, _F1_OF_NEGATIVES),
    "type1_error": "try_divide(fp, fp + tn)",
    "type2_error": "try_divide(fn, fn + tp)",
}

METRIC_COLUMNS = [*CONFUSION_CELLS, "auc", "pr_auc", *RATE_EXPRESSIONS]

# Avoids division by zero in min-max scaling when all decision scores are equal.
_RANGE_EPSILON = 1e-12


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tn, fp, fn, tp`` per group of a batch or streaming DataFrame."""
    count_exprs = [
        expr(f"count_if({condition}) AS {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    ]
    return predictions.groupBy(*group_cols).agg(*count_exprs)


def with_rates(
    counts: DataFrame, rate_names: Sequence[str] = tuple(RATE_EXPRESSIONS)
) -> DataFrame:
    """Add the named rates to a DataFrame of confusion counts."""
    return counts.selectExpr(
        "*",
        *(f"coalesce({RATE_EXPRESSIONS[name]}, 0D) AS {name}" for name in rate_names),
    )


def evaluate(
    predictions: DataFrame,
    group_cols: Sequence[str],
    bounds: Sequence[float] | None = None,
    average_precision: bool = True,
) -> DataFrame:
    """Compute ``scored_rows``, confusion counts, exact ROC AUC, average precision and all rates per group.

    ``auc`` counts ties as half and is null unless both classes are present. ``pr_auc`` is the
    non-interpolated step sum; disabling it saves a join. Both use only rows with a non-null ``y_prob``.
    ``predictions`` is scanned once. Passing precomputed ``bounds`` from ``compute_bucket_bounds`` saves
    a pass over the per-score counts.
    """
    score_counts = confusion_counts(predictions, [*group_cols, "y_prob"]).selectExpr(
        "*",
        "IF(y_prob IS NULL, 0, tp + fn) AS pos",
        "IF(y_prob IS NULL, 0, tn + fp) AS neg",
    )
    if bounds is None or average_precision:
        score_counts = checkpoint(score_counts)
    if bounds is None:
        bounds = compute_bucket_bounds(score_counts, "y_prob")
    agg_exprs = [
        "sum(pos + neg) AS scored_rows",
        *(f"sum({cell}) AS {cell}" for cell in CONFUSION_CELLS),
        "try_divide(sum(wins), double(sum(pos)) * sum(neg)) AS auc",
    ]
    if average_precision:
        ranked = with_running_totals(
            score_counts, group_cols, "y_prob", bounds, ["pos", "neg"]
        )
        ranked = ranked.selectExpr("*", "pos * (neg_before + neg / 2) AS wins")
        precision = "try_divide(pos_total - pos_before, pos_total - pos_before + neg_total - neg_before)"
        mean_precision = f"coalesce(try_divide(sum(pos * {precision}), sum(pos)), 0D)"
        agg_exprs.append(f"IF(sum(pos + neg) > 0, {mean_precision}, NULL) AS pr_auc")
    else:
        ranked = _count_concordant_pairs_by_bucket(score_counts, group_cols, bounds)
    return with_rates(ranked.groupBy(*group_cols).agg(*map(expr, agg_exprs)))


def _count_concordant_pairs_by_bucket(
    score_counts: DataFrame, group_cols: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    """Sum the counts per score bucket and add ``wins``, the number of concordant pairs.

    Each bucket's positives are paired with the negatives in the same and lower buckets. Ties count as half.
    """

    def cumulative_negatives(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("neg").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    bucket_keys = [*group_cols, "_bucket"]
    pos = col("pos")
    neg = col("neg")
    return (
        with_bucket(score_counts, "y_prob", bounds)
        .withColumn(
            "wins", pos * (cumulative_negatives(bucket_keys, "y_prob") - neg / 2)
        )
        .groupBy(*bucket_keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in [*CONFUSION_CELLS, "pos", "neg", "wins"]
            )
        )
        .withColumn(
            "wins",
            col("wins")
            + pos.cast("double") * (cumulative_negatives(group_cols, "_bucket") - neg),
        )
    )


def with_class_totals(fold_metrics: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Add ``n_positive`` and ``n_negative``, summed over all folds of each run."""
    run_window = Window.partitionBy(*run_cols)
    return fold_metrics.withColumns(
        {
            "n_positive": expr("sum(tp + fn)").over(run_window),
            "n_negative": expr("sum(tn + fp)").over(run_window),
        }
    )


def summarise_folds(
    fold_metrics: DataFrame,
    run_cols: Sequence[str],
    metrics: Sequence[str] = ("auc", "balanced_accuracy", "recall"),
) -> DataFrame:
    """Compute each metric's mean and population standard deviation across the folds of each run, ignoring nulls."""
    stat_exprs = [
        expr(f"{agg_func}({metric}) AS {metric}_{suffix}")
        for metric in metrics
        for agg_func, suffix in (("avg", "mean"), ("stddev_pop", "std"))
    ]
    return fold_metrics.groupBy(*run_cols).agg(
        expr("int(count(*)) AS folds"),
        expr("int(count(auc)) AS auc_folds"),
        expr("sum(tn + fp + fn + tp) AS tested_rows"),
        *stat_exprs,
    )


def summarise_metric_by_feature_count(
    evaluations: DataFrame, metric: str = "auc"
) -> DataFrame:
    """Return the mean ``metric`` per feature count ``k``, with the highest mean and the smallest k achieving it."""
    mean_col = f"mean_{metric}"
    curve = checkpoint(
        evaluations.groupBy("k").agg(
            count(metric).alias("evaluations"), avg(metric).alias(mean_col)
        )
    )
    # Round so that floating-point summation order cannot break a tie.
    best_k = min_by(
        "k", when(col(mean_col).isNotNull(), struct(-F.round(mean_col, 12), "k"))
    )
    peak = curve.agg(
        struct(F.max(mean_col).alias(f"max_{metric}"), best_k.alias("best_k"))
    ).scalar()
    return curve.withColumn("peak", peak).select(*curve.columns, "peak.*")


def min_max_scale_sql(score: str, low: str, high: str) -> str:
    """Return SQL that min-max scales a decision score from [``low``, ``high``] to [0, 1]."""
    return f"({score} - {low}) / ({high} - {low} + {_RANGE_EPSILON}D)"


def with_probabilities(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``probability`` in [0, 1] to every row, and the ``method`` used to derive it.

    Uses ``y_prob`` if present, then ``decision_score`` min-max scaled within its group, and otherwise 0.
    """
    keyed = predictions.withColumn("_group", struct(*group_cols))
    ranges = predictions.groupBy(*group_cols).agg(
        F.min("decision_score").alias("_low"), F.max("decision_score").alias("_high")
    )
    ranges = broadcast_if_small(
        checkpoint(ranges.select(struct(*group_cols).alias("_group"), "_low", "_high"))
    )
    return keyed.join(ranges, "_group").selectExpr(
        *predictions.columns,
        f"coalesce(y_prob, {min_max_scale_sql('decision_score', '_low', '_high')}, 0D) AS probability",
        """CASE WHEN y_prob IS NOT NULL THEN 'probability'
                WHEN decision_score IS NOT NULL THEN 'rescaled'
                ELSE 'none' END AS method""",
    )


def approximate_auc(
    predictions: DataFrame, group_cols: Sequence[str], num_quantiles: int = 2000
) -> DataFrame:
    """Estimate ``auc`` to within ``2 / num_quantiles`` in one pass, with exact ``positives`` and ``negatives`` counts.

    Each class is sketched as ``num_quantiles`` evenly spaced quantiles, so the error bound holds for any
    score distribution.
    """
    quantile_levels = array_literal(
        (i + 0.5) / num_quantiles for i in range(num_quantiles)
    )
    sketches = predictions.groupBy(*group_cols, "y_true").agg(
        count("y_prob").alias("n"),
        percentile_approx("y_prob", quantile_levels, 2 * num_quantiles).alias("scores"),
    )
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    return (
        sketches.select(
            *group_cols, "y_true", "n", explode_outer("scores").alias("score")
        )
        .repartition(*group_cols or [lit(0)])
        .groupBy(*group_cols, "score")
        .agg(
            expr("count_if(y_true = 1 AND n > 0) AS pos"),
            expr("count_if(y_true = 0 AND n > 0) AS neg"),
            expr("max(IF(y_true = 1, n, 0)) AS positives"),
            expr("max(IF(y_true = 0, n, 0)) AS negatives"),
        )
        .withColumn("beaten", F.sum("neg").over(score_window) - col("neg") / 2)
        .groupBy(*group_cols)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            expr("try_divide(sum(pos * beaten), sum(pos) * sum(neg)) AS auc"),
        )
    )
