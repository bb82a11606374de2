"""Prune edges based on their stability across bootstrap replicates.

The input is a sparse table of ``graph_id, replicate, source_feature, target_feature, weight``, where
missing entries are 0. These implicit zeros are handled arithmetically and never materialised as rows.
Each edge's weights are collected into one array, whose length is bounded by the number of replicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count_distinct, expr

from retrolens.functions.columns import double_literal
from retrolens.operators.ordering import quantile_position_sql
from retrolens.workspace import checkpoint

EDGE_KEY = ["graph_id", "source_feature", "target_feature"]


@dataclass(frozen=True)
class StabilityRule:
    """Keep edges whose absolute weight reaches ``min_weight`` in enough replicates, with a consistent sign."""

    min_weight: float = 0.02
    min_frequency: float = 0.8
    min_sign_share: float = 0.8

    def judge(self, edges: DataFrame) -> DataFrame:
        """Compute stability statistics, ``kept`` and ``pruned_effect`` from the output of ``get_edge_samples``."""
        threshold = double_literal(self.min_weight)
        counts = edges.selectExpr(
            "*",
            f"size(filter(weights, w -> w >= {threshold})) AS up",
            f"size(filter(weights, w -> w <= -{threshold})) AS down",
            "sort_array(transform(weights, w -> abs(w))) AS magnitudes",
        )
        num_selected = "(up + down)" if self.min_weight > 0 else "replicates"
        statistics = counts.selectExpr(
            *EDGE_KEY,
            f"{num_selected} / replicates AS selection_freq",
            f"coalesce(try_divide(greatest(up, down), {num_selected}), 0D) AS sign_consistency",
            f"{_median_sql('magnitudes', '0')} AS median_abs_effect",
            f"{_median_sql('weights', 'negatives')} AS median_effect",
        )
        is_stable = (
            (col("selection_freq") >= self.min_frequency)
            & (col("sign_consistency") >= self.min_sign_share)
            & (col("median_abs_effect") >= self.min_weight)
        )
        return _apply_pruning(statistics, is_stable)


@dataclass(frozen=True)
class IntervalRule:
    """Keep edges whose bootstrap percentile confidence interval excludes 0."""

    confidence: float = 0.95

    def judge(self, edges: DataFrame) -> DataFrame:
        """Compute interval statistics, ``kept`` and ``pruned_effect`` from the output of ``get_edge_samples``."""
        tail_prob = (1 - Fraction(str(self.confidence))) / 2
        statistics = edges.selectExpr(
            *EDGE_KEY,
            f"{_quantile_sql(tail_prob)} AS ci_low",
            f"{_quantile_sql(1 - tail_prob)} AS ci_high",
            "aggregate(weights, 0D, (total, w) -> total + w) / replicates AS mean_effect",
            f"{_median_sql('weights', 'negatives')} AS median_effect",
        )
        return _apply_pruning(statistics, expr("ci_low > 0 OR ci_high < 0"))


PruningRule = StabilityRule | IntervalRule


def get_graph_variables(weights: DataFrame) -> DataFrame:
    """Return distinct ``graph_id, feature`` rows for every variable that appears as a source or target."""
    return weights.selectExpr(
        "graph_id", "explode(array(source_feature, target_feature)) AS feature"
    ).distinct()


def get_possible_edges(weights: DataFrame) -> DataFrame:
    """Return all ordered pairs of distinct variables per graph. The row count depends only on the variable count."""
    variables = get_graph_variables(weights)
    sources = variables.withColumnRenamed("feature", "source_feature")
    targets = variables.withColumnRenamed("feature", "target_feature")
    return sources.join(targets, "graph_id").filter("source_feature != target_feature")


def aggregate_edge_weights(weights: DataFrame) -> DataFrame:
    """Return one checkpointed row per edge with its replicate ids (``seen_in``) and sorted non-zero ``weights``.

    This is the only scan of the raw weights. The functions below accept either the raw weights or this result.
    """
    if "seen_in" in weights.columns:
        return weights
    non_zero_weights = expr("sort_array(collect_list(nullif(weight, 0D))) AS weights")
    return checkpoint(
        weights.groupBy(*EDGE_KEY).agg(
            collect_list("replicate").alias("seen_in"), non_zero_weights
        )
    )


def get_edge_samples(
    weights: DataFrame, edges_where: Column | None = None
) -> DataFrame:
    """Return each edge's sorted non-zero ``weights``, its ``negatives`` count and its graph's ``replicates`` count."""
    edges = aggregate_edge_weights(weights)
    replicate_ids = edges.selectExpr("graph_id", "explode(seen_in) AS replicate")
    replicate_counts = replicate_ids.groupBy("graph_id").agg(
        count_distinct("replicate").alias("replicates")
    )
    non_zero_edges = edges.filter(
        "size(weights) > 0 AND source_feature != target_feature"
    )
    if edges_where is not None:
        non_zero_edges = non_zero_edges.filter(edges_where)
    samples = non_zero_edges.selectExpr(
        *EDGE_KEY, "weights", "size(filter(weights, w -> w < 0)) AS negatives"
    )
    return samples.join(replicate_counts, "graph_id")


def select_stable_effects(
    weights: DataFrame,
    rule: PruningRule = StabilityRule(),
    edges_where: Column | None = None,
) -> DataFrame:
    """Return the edges with a non-zero ``pruned_effect``. ``edges_where`` filters the edges before evaluation."""
    evaluated = rule.judge(get_edge_samples(weights, edges_where))
    return evaluated.select(*EDGE_KEY, "pruned_effect").filter("pruned_effect != 0")


def evaluate_all_edges(
    weights: DataFrame, rule: PruningRule = StabilityRule()
) -> DataFrame:
    """Return the rule's statistics for every possible edge, filling in zeros for edges with no stored weight."""
    edges = aggregate_edge_weights(weights)
    evaluated = rule.judge(get_edge_samples(edges))
    return (
        get_possible_edges(edges)
        .join(evaluated, EDGE_KEY, "left")
        .fillna(0.0, evaluated.columns[len(EDGE_KEY) :])
        .fillna(False)
    )


def _apply_pruning(statistics: DataFrame, keep_condition: Column) -> DataFrame:
    return statistics.withColumn("kept", keep_condition).withColumn(
        "pruned_effect", expr("IF(kept, median_effect, 0D)")
    )


def _value_at_sql(
    index: str, array_col: str = "weights", num_negatives: str = "negatives"
) -> str:
    """Build SQL for the value at ``index`` of the sorted ``array_col``, as if it included the implicit zeros."""
    num_zeros = f"(replicates - size({array_col}))"
    return f"""CASE WHEN {index} < {num_negatives} THEN get({array_col}, int({index}))
                    WHEN {index} < {num_negatives} + {num_zeros} THEN 0D
                    ELSE get({array_col}, int({index} - {num_zeros})) END"""


def _median_sql(array_col: str, num_negatives: str) -> str:
    lower, upper = (
        _value_at_sql(index, array_col, num_negatives)
        for index in ("(replicates - 1) DIV 2", "replicates DIV 2")
    )
    return f"({lower} + {upper}) / 2"


def _quantile_sql(quantile: Fraction) -> str:
    lower_index, fraction = quantile_position_sql(quantile, "replicates")
    lower = _value_at_sql(lower_index)
    upper = _value_at_sql(f"least({lower_index} + 1, replicates - 1)")
    return f"{lower} + ({upper} - {lower}) * {fraction}"
