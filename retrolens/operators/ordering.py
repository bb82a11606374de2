"""Ranks, running totals and exact quantiles without sorting any group in a single task.

Rows are range-partitioned into buckets of similar size. Each bucket is sorted independently, and the
totals of the preceding buckets are added as an offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from retrolens.functions.columns import as_double, column, array_literal
from retrolens.workspace import get_task_count

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 50_000
_SAMPLES_PER_BOUND = 64


def with_rank(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Intended for groups bounded by a vocabulary or feature list."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def with_searchsorted_index(
    df: DataFrame, output_col: str, array_col: str, value_col: str, max_length: int
) -> DataFrame:
    """Add the number of elements in the sorted ``array_col`` that are at most ``value_col``, or 0 for a null value.

    The binary search is unrolled for arrays of up to ``max_length`` elements so that it stays within
    whole-stage codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        increment = (
            f"IF(get({array_col}, {output_col} + {step - 1}) <= {value_col}, {step}, 0)"
        )
        df = df.withColumn(output_col, expr(f"{output_col} + {increment}"))
    return df


def compute_bucket_bounds(df: DataFrame, value_col: str) -> list[float]:
    """Compute boundaries that split a numeric column into buckets of similar size, a few per task.

    ``df`` should be materialized. As in Spark's range partitioning, the boundaries come from a sample of
    bounded size. They affect only load balancing, never results.
    """
    num_buckets = min(_BUCKETS_PER_TASK * get_task_count(df.sparkSession), _MAX_BUCKETS)
    fraction = min(1.0, _SAMPLES_PER_BOUND * num_buckets / max(df.count(), 1))
    sample = np.sort(
        df.select(value_col)
        .sample(fraction, seed=0)
        .dropna()
        .toArrow()[value_col]
        .to_numpy()
    )
    return (
        np.unique(
            sample[np.arange(1, num_buckets) * len(sample) // num_buckets]
        ).tolist()
        if len(sample)
        else []
    )


def with_bucket(df: DataFrame, value_col: str, bounds: Sequence[float]) -> DataFrame:
    """Add ``_bucket``, the number of ``bounds`` that are at most ``value_col``."""
    with_bounds = df.withColumn("_bounds", array_literal(bounds))
    return with_searchsorted_index(
        with_bounds, "_bucket", "_bounds", value_col, len(bounds)
    ).drop("_bounds")


def with_running_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bounds: Sequence[float],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` (the sum over smaller values) and ``<column>_total`` per group for each of ``sum_cols``.

    ``counts`` has one row per group and distinct ``value_col``, so ties cannot skew a bucket. Any
    ``bounds`` give the same result; those from ``compute_bucket_bounds`` balance the load.
    """
    bucketed = (
        with_bucket(counts, value_col, bounds)
        .withColumn("_cell", struct(*group_cols, "_bucket"))
        .drop("_bucket")
    )
    group_window = Window.partitionBy(
        *(f"_cell.{name}" for name in group_cols)
    ).orderBy("_cell._bucket")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy("_cell")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_cell",
            *(
                zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(running_window)
        - col(name)
        for name in sum_cols
    }
    return bucketed.join(offsets, "_cell").withColumns(prefix_sums).drop("_cell")


def quantile_position_sql(quantile: float | Fraction, count: str) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of ``quantile * (count - 1)``, avoiding floating-point error."""
    ratio = Fraction(str(quantile))
    scaled = f"({ratio.numerator}L * ({count} - 1))"
    return (
        f"({scaled} DIV {ratio.denominator})",
        f"({scaled} % {ratio.denominator} / {ratio.denominator}D)",
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], passthrough_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``slot`` (the index in ``columns``) and ``value``, dropping nulls.

    ``passthrough_exprs`` lists SQL expressions on the input row to include with each of its values.
    """
    values_sql = ", ".join(map(as_double, columns))
    return df.selectExpr(
        *passthrough_exprs, f"posexplode(array({values_sql})) AS (slot, value)"
    ).filter("value IS NOT NULL")


def compute_exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``distinct_values`` and linearly interpolated quantiles per group.

    ``counts`` should be materialized, with one row per group and distinct ``value`` and its frequency in ``n``.
    """
    cumulative_counts = with_running_totals(
        counts, group_cols, "value", compute_bucket_bounds(counts, "value"), ["n"]
    )
    quantile_exprs = []
    for name, quantile in quantiles.items():
        lower_index, fraction = quantile_position_sql(quantile, "n_total")
        lower = f"max(IF(n_before <= {lower_index}, value, NULL))"
        upper = f"max(IF(n_before <= {lower_index} + 1, value, NULL))"
        quantile_exprs.append(
            expr(f"{lower} + ({upper} - {lower}) * max({fraction})").alias(name)
        )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.count("*").alias("distinct_values"), *quantile_exprs
    )


def hash_bucket(hash_value: Column, num_bits: int) -> Column:
    """Map the leading ``num_bits`` bits of a 64-bit hash to a 0-based bucket id that preserves hash order."""
    return (shiftright(hash_value, 64 - num_bits) + (1 << num_bits - 1)).cast("int")


def with_shuffled_position(
    df: DataFrame, key_col: str, stratum_col: str, num_strata: int, seed: int
) -> DataFrame:
    """Assign 0-based row numbers, ordered by stratum and then by a seeded random order.

    Adds a global ``position`` and a ``stratum_position`` within each stratum. ``stratum_col`` must hold
    values from 0 to ``num_strata - 1``. The random order depends only on the seed and the unique ``key_col``.
    """
    num_bits = (_BUCKETS_PER_TASK * get_task_count(df.sparkSession)).bit_length()
    row_hash = xxhash64(lit(seed), column(stratum_col).cast("int"), column(key_col))
    is_valid_stratum = column(stratum_col).isin(list(range(num_strata)))
    first_bucket = when(
        is_valid_stratum, shiftleft(column(stratum_col).cast("int"), num_bits)
    )
    bucketed = df.withColumn("_cell", first_bucket + hash_bucket(row_hash, num_bits))
    bucket_sizes = dict(bucketed.groupBy("_cell").count().collect())
    if None in bucket_sizes:
        raise ValueError(
            f"Column {stratum_col!r} may only hold the whole numbers 0 to {num_strata - 1}."
        )
    bucket_starts = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_strata << num_bits)),
        initial=0,
    )
    offsets = array_literal(bucket_starts, "bigint")
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("_cell").orderBy(row_hash, column(key_col))
        )
        - 1
    )
    return (
        bucketed.withColumn("position", get(offsets, "_cell") + index_in_bucket)
        .withColumn("stratum_position", col("position") - get(offsets, first_bucket))
        .drop("_cell")
    )
