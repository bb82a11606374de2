"""Scaling, imputation and one-hot encoding. Statistics are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
)

from retrolens.functions.columns import (
    as_double,
    get_categorical_columns,
    column,
    array_literal,
    quoted,
)
from retrolens.operators.ordering import (
    unpivot_numeric_columns,
    compute_exact_quantiles,
)
from retrolens.workspace import checkpoint, run_concurrently

SCALERS = ("none", "standard", "minmax", "robust")

# Cardinality above this limit indicates an identifier or free-text column, so fitting raises an error.
MAX_CATEGORIES = 100_000

_QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}

Categories = Mapping[str, Sequence[str | None]]


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics of a numeric column's non-null values; all 0 when it has none."""

    mean: float = 0.0
    deviation: float = 0.0
    minimum: float = 0.0
    maximum: float = 0.0
    lower_quartile: float = 0.0
    median: float = 0.0
    upper_quartile: float = 0.0

    def centre_and_spread(self, scaler: str) -> tuple[float, float]:
        """Return the centre that ``scaler`` subtracts and the spread it divides by. A zero spread becomes 1."""
        centre, spread = {
            "none": (0.0, 1.0),
            "standard": (self.mean, self.deviation),
            "minmax": (self.minimum, self.maximum - self.minimum),
            "robust": (self.median, self.upper_quartile - self.lower_quartile),
        }[validate_scaler(scaler)]
        return centre, spread or 1.0


def validate_scaler(scaler: str) -> str:
    """Return ``scaler`` if it is supported, otherwise raise a ``ValueError`` listing the valid choices."""
    if scaler not in SCALERS:
        raise ValueError(
            f"Unknown scaler {scaler!r}; choose from {', '.join(SCALERS)}."
        )
    return scaler


def summarise_columns(
    df: DataFrame, columns: Sequence[str], quartiles: bool = False
) -> dict[str, ColumnSummary]:
    """Compute each column's mean, population standard deviation, range and, optionally, exact quartiles."""
    return summarise_subsets(df, columns, ["true"], quartiles)[0]


def summarise_subsets(
    df: DataFrame,
    columns: Sequence[str],
    subset_filters: Sequence[str],
    quartiles: bool = False,
) -> list[dict[str, ColumnSummary]]:
    """Compute ``summarise_columns`` for the rows matching each SQL predicate in ``subset_filters``, in one pass."""
    if not columns:
        return [{} for _ in subset_filters]
    flag_cols = [f"_in_{subset}" for subset in range(len(subset_filters))]
    long_df = unpivot_numeric_columns(
        df,
        columns,
        [
            f"{condition} AS {flag}"
            for condition, flag in zip(subset_filters, flag_cols)
        ],
    )
    moments, quartile_values = run_concurrently(
        lambda: _compute_moments(long_df, flag_cols),
        lambda: _compute_quartiles(long_df, flag_cols) if quartiles else {},
    )

    def build_summary(subset: int, slot: int) -> ColumnSummary:
        return ColumnSummary(
            *moments.get((subset, slot), ()), *quartile_values.get((subset, slot), ())
        )

    return [
        {name: build_summary(subset, slot) for slot, name in enumerate(columns)}
        for subset in range(len(subset_filters))
    ]


def _compute_moments(
    long_df: DataFrame, flag_cols: Sequence[str]
) -> dict[tuple[int, int], Sequence[float]]:
    """Compute the mean, standard deviation, minimum and maximum per subset and slot.

    Subsets can overlap, so partial aggregates are computed per combination of membership flags and then pooled.
    """
    stats_expr = expr(
        "array(count(*), avg(value), var_pop(value), min(value), max(value))"
    )
    partial_stats = defaultdict(list)
    for slot, *membership, stats in sorted(
        long_df.groupBy("slot", *flag_cols).agg(stats_expr).fillna(False).collect()
    ):
        for subset in compress(range(len(flag_cols)), membership):
            partial_stats[subset, slot].append(stats)
    return {
        key: _pool_moments(*np.transpose(partials))
        for key, partials in partial_stats.items()
    }


def _pool_moments(
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    minima: np.ndarray,
    maxima: np.ndarray,
) -> Sequence[float]:
    minimum = float(minima.min())
    maximum = float(maxima.max())
    # Averaging a constant column can introduce floating-point error, which scaling would amplify.
    if minimum == maximum:
        return minimum, 0.0, minimum, maximum
    mean = float(np.average(means, weights=counts))
    return (
        mean,
        math.sqrt(np.average(variances + (means - mean) ** 2, weights=counts)),
        minimum,
        maximum,
    )


def _compute_quartiles(
    long_df: DataFrame, flag_cols: Sequence[str]
) -> dict[tuple[int, int], Sequence[float]]:
    counts = checkpoint(
        long_df.groupBy("slot", "value")
        .agg(array(*map(count_if, flag_cols)).alias("counts"))
        .selectExpr("slot", "value", "posexplode(counts) AS (subset, n)")
        .filter("n > 0")
    )
    quartiles_df = compute_exact_quantiles(
        counts, ["subset", "slot"], _QUARTILES
    ).select("subset", "slot", *_QUARTILES)
    return {
        (subset, slot): quartile_values
        for subset, slot, *quartile_values in quartiles_df.collect()
    }


def scale_values(
    df: DataFrame,
    key_col: str,
    summaries: Mapping[str, ColumnSummary],
    scalers: Sequence[str],
) -> DataFrame:
    """Scale the summarised features, returning one row per input row and ``feature`` with one column per scaler.

    Nulls are preserved.
    """
    scaled_cols = []
    for scaler in scalers:
        centres, spreads = zip(
            *(summary.centre_and_spread(scaler) for summary in summaries.values())
        )
        scaled_cols.append(
            (
                (col("value") - _lookup_by_slot(centres)) / _lookup_by_slot(spreads)
            ).alias(scaler)
        )
    return _unpivot_features(df, key_col, list(summaries)).select(
        column(key_col), "feature", *scaled_cols
    )


def impute_values(
    df: DataFrame, key_col: str, summaries: Mapping[str, ColumnSummary]
) -> DataFrame:
    """Return one row per input row and summarised ``feature``, with ``was_missing`` and the mean-imputed ``value``."""
    mean = _lookup_by_slot([summary.mean for summary in summaries.values()])
    return _unpivot_features(df, key_col, list(summaries)).select(
        column(key_col),
        "feature",
        isnull("value").alias("was_missing"),
        coalesce("value", mean).alias("value"),
    )


def _unpivot_features(df: DataFrame, key_col: str, columns: list[str]) -> DataFrame:
    long_df = df.selectExpr(
        quoted(key_col),
        f"posexplode(array({', '.join(map(as_double, columns))})) AS (slot, value)",
    )
    return long_df.withColumn("feature", get(lit(columns), "slot"))


def _lookup_by_slot(constants: Sequence[float]) -> Column:
    return get(array_literal(constants), "slot")


def fit_categories(df: DataFrame, features: Sequence[str]) -> Categories:
    """Collect the distinct values of each string or boolean feature, in code-point order with nulls last."""
    return fit_subset_categories(df, features, ["true"])[0]


def fit_subset_categories(
    df: DataFrame, features: Sequence[str], subset_filters: Sequence[str]
) -> list[Categories]:
    """Compute ``fit_categories`` for the rows matching each SQL predicate in ``subset_filters``, in one pass."""
    categorical_cols = get_categorical_columns(df, features)
    subset_categories = [
        {name: [] for name in categorical_cols} for _ in subset_filters
    ]
    if not categorical_cols:
        return subset_categories
    values_sql = ", ".join(
        f"CAST({quoted(name)} AS string)" for name in categorical_cols
    )
    category_rows = (
        df.selectExpr("*", f"posexplode(array({values_sql})) AS (_slot, _category)")
        .groupBy("_slot", "_category")
        .agg(
            expr(
                f"array({', '.join(f'any({condition})' for condition in subset_filters)}) AS _seen"
            )
        )
        .filter("array_max(_seen)")
        .orderBy("_slot", asc_nulls_last("_category"))
        .take(MAX_CATEGORIES + 1)
    )
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"The columns {categorical_cols} have over {MAX_CATEGORIES} categories; drop identifiers first."
        )
    for slot, category, membership in category_rows:
        for categories in compress(subset_categories, membership):
            categories[categorical_cols[slot]].append(category)
    return subset_categories


def one_hot(col_name: str, categories: Sequence[str | None]) -> Column:
    """One-hot encode a column as an integer array. Unseen categories are encoded as all zeros."""
    value = column(col_name).cast("string")
    position = array_position(lit(list(categories)).cast("array<string>"), value)
    position = coalesce(
        position, lit(len(categories) if None in categories else 0)
    ).cast("int")
    # Slice the constant array [0, ..., 0, 1, 0, ..., 0] at the offset that puts the 1 at the category's position.
    zeros = [0] * len(categories)
    return F.slice(
        array_literal([*zeros, 1, *zeros], "int"),
        len(categories) + 2 - position,
        len(categories),
    )
