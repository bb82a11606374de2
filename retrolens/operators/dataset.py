"""Clean and profile a labelled dataset with one row per example, feature columns and a 0/1 label."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from retrolens.functions.columns import (
    as_double,
    column,
    create_local_df,
    get_numeric_columns,
    quoted,
)
from retrolens.functions.scalars import safe_divide
from retrolens.operators.skew import HOT_GROUP_ROWS, with_group_totals
from retrolens.workspace import get_task_count

_COPIES_PER_CHUNK = 100_000
_BALANCE_STATISTICS = {
    "mean": "avg(_value)",
    "variance": "var_pop(_value)",
    "missing_share": "avg(int(_value IS NULL))",
}


class ColumnCounts(NamedTuple):
    """A column's total row count, null count, and count of values that are neither null nor 0."""

    rows: int
    nulls: int
    nonzero: int

    @property
    def all_zero(self) -> bool:
        """Whether the column is 0 in every row."""
        return self.nulls == 0 and self.nonzero == 0


def compute_column_counts(dataset: DataFrame) -> dict[str, ColumnCounts]:
    """Compute row, null and nonzero counts for every column in a single pass."""
    numeric_cols = set(get_numeric_columns(dataset))
    nonzero_exprs = [
        (
            f"{quoted(name)} != 0"
            if name in numeric_cols
            else f"IF({quoted(name)} IS NULL, NULL, true)"
        )
        for name in dataset.columns
    ]
    counts_df = (
        dataset.selectExpr(
            f"posexplode(array({', '.join(nonzero_exprs)})) AS (slot, nonzero)"
        )
        .groupBy("slot")
        .agg(count("*"), expr("count_if(nonzero IS NULL)"), expr("count_if(nonzero)"))
    )
    counts_by_index = {
        index: ColumnCounts(*counts) for index, *counts in counts_df.collect()
    }
    return {
        name: counts_by_index.get(index, ColumnCounts(0, 0, 0))
        for index, name in enumerate(dataset.columns)
    }


def describe_columns(dataset: DataFrame, counts: dict[str, ColumnCounts]) -> DataFrame:
    """Return one row per column of ``dataset`` with its name, 1-based position and ``counts``."""
    rows = [
        (name, position, *counts[name])
        for position, name in enumerate(dataset.columns, 1)
    ]
    schema = "column_name string, column_position int, row_count bigint, null_count bigint, nonzero_count bigint"
    return create_local_df(dataset.sparkSession, rows, schema)


def drop_all_zero_columns(
    dataset: DataFrame,
    keep: Sequence[str] = ("label",),
    counts: dict[str, ColumnCounts] | None = None,
) -> DataFrame:
    """Drop columns that are 0 in every row, except those in ``keep``. Columns containing a null are retained."""
    counts = counts or compute_column_counts(dataset)
    return dataset.selectExpr(
        *(
            quoted(name)
            for name in dataset.columns
            if name in keep or not counts[name].all_zero
        )
    )


def compute_class_counts(
    dataset: DataFrame, groups: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Count positives and negatives per group, and derive ``scale_pos_weight`` and balanced class weights."""
    counts_df = dataset.groupBy(*groups).agg(
        count_if(column(label) == 1).alias("positives"),
        count_if(column(label) == 0).alias("negatives"),
    )
    half_total = (col("positives") + col("negatives")) / 2
    return counts_df.withColumns(
        {
            "scale_pos_weight": safe_divide("negatives", "positives", default=1.0),
            "balanced_weight_positive": try_divide(half_total, "positives"),
            "balanced_weight_negative": try_divide(half_total, "negatives"),
        }
    )


def compute_feature_balance(
    dataset: DataFrame,
    features: Sequence[str],
    groups: Sequence[str] = (),
    label: str = "label",
) -> DataFrame:
    """Compare the mean and missing rate of each numeric feature between positives and negatives, per group.

    ``standardised_difference`` is the difference in means divided by the pooled standard deviation.
    Unequal missing rates indicate possible label leakage through missingness.
    """
    agg_exprs = [
        expr(
            f"{statistic} FILTER (WHERE {quoted(label)} = {label_value}) AS {class_name}_{name}"
        )
        for name, statistic in _BALANCE_STATISTICS.items()
        for class_name, label_value in (("positive", 1), ("negative", 0))
    ]
    pooled_stddev = "sqrt((positive_variance + negative_variance) / 2)"
    return (
        dataset.selectExpr(
            "*",
            f"posexplode(array({', '.join(map(as_double, features))})) AS (_slot, _value)",
        )
        .groupBy(*groups, "_slot")
        .agg(*agg_exprs)
        .withColumn("feature", get(lit(list(features)), "_slot"))
        .selectExpr(
            *groups,
            "feature",
            "positive_mean",
            "negative_mean",
            f"try_divide(positive_mean - negative_mean, {pooled_stddev}) AS standardised_difference",
            "positive_missing_share",
            "negative_missing_share",
        )
    )


def deduplicate(dataset: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows that differ only in ``key``, keeping the smallest key and adding a ``copies`` count."""
    non_key_cols = [quoted(name) for name in dataset.columns if name != key]
    deduplicated = dataset.groupBy(*non_key_cols).agg(
        F.min(column(key)).alias(key), count("*").alias("copies")
    )
    return deduplicated.selectExpr(*map(quoted, dataset.columns), "copies")


def filter_majority_label_rows(
    dataset: DataFrame,
    features: Sequence[str],
    label: str = "label",
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Among rows with identical ``features``, keep those with the majority label. Ties resolve to label 0.

    Adds the group's size before (``group_rows``) and after (``kept_rows``) filtering.
    """
    sum_exprs = {"group_rows": lit(1), "_positives": column(label)}
    positives = col("_positives")
    group_size = col("group_rows")
    return (
        with_group_totals(dataset, features, sum_exprs, hot_rows)
        .filter(column(label) == _majority_label(2 * positives - group_size))
        .withColumn("kept_rows", greatest(positives, group_size - positives))
        .drop("_positives")
    )


def with_minority_folds(
    dataset: DataFrame,
    features: Sequence[str],
    fold: str,
    folds: int,
    label: str = "label",
) -> DataFrame:
    """Add ``removed_in``: the 1-based folds whose training set excludes this row for having the minority label.

    The majority is taken over training rows with identical ``features``. A fold's held-out rows do not
    count towards it and are never removed from that fold's test set.
    """
    vote = 2 * column(label) - 1
    margins = {
        f"_lead_{fold_id}": when(col(fold) != fold_id, vote).otherwise(0)
        for fold_id in range(1, folds + 1)
    }
    minority_folds = [
        when(
            (col(fold) != fold_id)
            & (column(label) != _majority_label(col(margin_col))),
            fold_id,
        )
        for fold_id, margin_col in enumerate(margins, 1)
    ]
    margins_df = with_group_totals(dataset, features, margins)
    return margins_df.withColumn(
        "removed_in", array_compact(array(*minority_folds))
    ).drop(*margins)


def _majority_label(vote_margin: Column) -> Column:
    return (vote_margin > 0).cast("int")


def with_row_ids(dataset: DataFrame, key: str = "row_id") -> DataFrame:
    """Add a deterministic surrogate key that depends only on row content, not on file layout.

    The key is a hash of the row and its sequence number among its duplicates.
    """
    columns = [quoted(name) for name in dataset.columns]
    row_json = f"to_json(struct({', '.join(columns)}))"
    row_counts = dataset.groupBy(*columns).agg(count("*").alias("_copies"))
    chunks = row_counts.selectExpr(
        "*", f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK})) AS _first"
    )
    # Repartition only the overflow chunks of heavily duplicated rows, so no single task writes all their copies.
    overflow_chunks = chunks.filter("_first > 1").repartition(
        get_task_count(dataset.sparkSession), *columns, "_first"
    )
    return (
        chunks.filter("_first = 1")
        .union(overflow_chunks)
        .selectExpr(
            *columns,
            f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy",
        )
        .selectExpr(f"xxhash64({row_json}, _copy) AS {quoted(key)}", *columns)
    )
