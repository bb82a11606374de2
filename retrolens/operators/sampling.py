"""Seeded train/test splits, cross-validation folds, samples and bootstrap resamples with exact sizes.

Results are determined by the seed and a unique row key, so they are reproducible across row orders,
partitionings and task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from retrolens.functions.columns import column
from retrolens.functions.scalars import seeded_digest
from retrolens.operators.blocks import to_list_array
from retrolens.operators.ordering import (
    hash_bucket,
    with_running_totals,
    with_shuffled_position,
)
from retrolens.workspace import get_task_count

DEFAULT_SEED = 42

_POSITIONS = ("position", "stratum_position")
_ROWS_PER_DRAW_BUCKET = 1 << 14


def shuffle_by_label(
    dataset: DataFrame, key: str, label: str = "label", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position`` and ``stratum_position``, ordering rows randomly within each label, negatives first."""
    return with_shuffled_position(dataset, key, label, 2, seed)


def stratified_split(
    dataset: DataFrame,
    key: str,
    label: str = "label",
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    folds: int | None = None,
) -> DataFrame:
    """Flag ``ceil(n * test_size)`` rows as ``in_test``, preserving label proportions to within one row.

    If ``folds`` is set, also assign each training row a stratified, 1-based ``fold``.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}.")
    fraction = Fraction(test_size).limit_denominator(1_000_000)

    def test_count_sql(row_count: str) -> str:
        return f"((({row_count}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"

    # Test rows are evenly spaced in the shuffled order, so any contiguous range is split proportionally.
    in_test = expr(f"{test_count_sql('position + 1')} > {test_count_sql('position')}")
    split = shuffle_by_label(dataset, key, label, seed).withColumn("in_test", in_test)
    if folds:
        training_position = expr(f"position - {test_count_sql('position')}")
        split = split.withColumn(
            "fold", when(~col("in_test"), _round_robin_fold(training_position, folds))
        )
    return split.drop(*_POSITIONS)


def stratified_hash_split(
    dataset: DataFrame,
    key: str,
    label: str = "label",
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag the rows with the smallest MD5 digests of ``<key>_<seed>`` in each label as ``in_test``.

    Each label contributes ``test_size`` of its rows, rounded up. The split is reproducible in any SQL engine.
    """
    fraction = Fraction(test_size).limit_denominator(1_000_000)
    digests = dataset.select(
        column(key), column(label), seeded_digest(column(key), seed).alias("_digest")
    )
    draws = digests.selectExpr(
        "*",
        "CAST(conv(left(_digest, 16), 16, 10) AS decimal(20)) AS _draw",
        "1L AS _rows",
    )
    bounds = np.linspace(0, 2.0**64, 4 * get_task_count(dataset.sparkSession))[
        1:-1
    ].tolist()
    ranked = with_running_totals(draws, [label], "_draw", bounds, ["_rows"])
    in_test = expr(
        f"_rows_before * {fraction.denominator} < _rows_total * {fraction.numerator} AS in_test"
    )
    return dataset.join(ranked.select(column(key), in_test), key)


def assign_stratified_folds(
    dataset: DataFrame,
    key: str,
    label: str = "label",
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one row, both per label and overall."""
    shuffled = shuffle_by_label(dataset, key, label, seed)
    return shuffled.withColumn("fold", _round_robin_fold(col("position"), folds)).drop(
        *_POSITIONS
    )


def assign_outer_folds(
    dataset: DataFrame,
    key: str,
    label: str = "label",
    outer: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified, 1-based ``outer_fold`` and the ``position`` column that ``inner_fold`` requires."""
    shuffled = shuffle_by_label(dataset, key, label, seed).drop("stratum_position")
    return shuffled.withColumn("outer_fold", _round_robin_fold(col("position"), outer))


def inner_fold(held_out: int | str, outer: int, inner: int) -> Column:
    """Return the stratified inner fold for rows outside outer fold ``held_out`` (a fold number or column name).

    The fold is computed from ``position``, so one shuffle provides the inner folds of every outer fold.
    """
    return _round_robin_fold(
        expr(f"position - (position + {outer} - {held_out}) DIV {outer}"), inner
    )


def assign_nested_folds(
    dataset: DataFrame,
    key: str,
    label: str = "label",
    outer: int = 5,
    inner: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and ``outer_fold``, with a stratified ``inner_fold`` (null if held out)."""
    return (
        assign_outer_folds(dataset, key, label, outer, seed)
        .withColumnRenamed("outer_fold", "_own_fold")
        .withColumn("outer_fold", expr(f"explode(sequence(1, {outer}))"))
        .withColumn(
            "inner_fold",
            when(
                expr("outer_fold != _own_fold"), inner_fold("outer_fold", outer, inner)
            ),
        )
        .drop("_own_fold", "position")
    )


def _round_robin_fold(position: Column, folds: int) -> Column:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}.")
    return (position % folds + 1).cast("int")


def sample_per_class(
    dataset: DataFrame,
    key: str,
    max_per_class: int,
    label: str = "label",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``max_per_class`` rows per label without replacement, keeping all rows of smaller classes."""
    flagged = flag_samples(dataset, key, [max_per_class], label, seed)
    return flagged.filter("kept").drop("max_per_class", "kept")


def flag_samples(
    dataset: DataFrame,
    key: str,
    sizes: list[int],
    label: str = "label",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and ``max_per_class`` in ``sizes``, flagging sampled rows as ``kept``.

    Samples are nested: each is a subset of every larger one.
    """
    return (
        shuffle_by_label(dataset, key, label, seed)
        .withColumn("max_per_class", explode(lit(sizes)))
        .withColumn("kept", expr("stratum_position < max_per_class"))
        .drop(*_POSITIONS)
    )


def with_bootstrap_draws(
    dataset: DataFrame, key: str, replicates: int, seed: int = 0
) -> DataFrame:
    """Add ``draws``, the row's count in each of ``replicates`` bootstrap resamples of exactly n rows.

    The n draws are allocated first to hash buckets of a few thousand rows, then to the rows in each bucket.
    This has the same distribution as sampling rows directly and needs one shuffle for all replicates.
    """
    row_count = dataset.count()
    # For very large datasets, bucket size and bucket count both scale with the square root of the row count.
    bits = max(
        1, (row_count // max(_ROWS_PER_DRAW_BUCKET, math.isqrt(row_count))).bit_length()
    )
    # Grouped map UDFs cannot resolve column names containing dots, so use positional aliases.
    aliases = {name: f"_{index}" for index, name in enumerate(dataset.columns)}
    bucketed = dataset.toDF(*aliases.values()).withColumn(
        "_bucket", hash_bucket(xxhash64(aliases[key]), bits)
    )
    sizes = np.zeros(1 << bits, dtype=np.int64)
    for bucket, size in bucketed.groupBy("_bucket").count().collect():
        sizes[bucket] = size
    offsets = np.concatenate([[0], sizes.cumsum()])

    def resample_bucket(table: pa.Table) -> pa.Table:
        bucket = table["_bucket"][0].as_py()
        rng = np.random.default_rng([seed, bits, bucket])
        quotas = _allocate_bucket_draws(offsets, bucket, replicates, seed)
        counts = [
            np.bincount(rng.integers(len(table), size=quota), minlength=len(table))
            for quota in quotas
        ]
        draws = to_list_array(np.column_stack(counts).astype(np.int32))
        return (
            table.sort_by(aliases[key])
            .drop_columns("_bucket")
            .append_column("draws", draws)
        )

    schema = StructType(
        [
            *bucketed.drop("_bucket").schema,
            StructField("draws", ArrayType(IntegerType())),
        ]
    )
    return (
        bucketed.groupBy("_bucket")
        .applyInArrow(resample_bucket, schema)
        .toDF(*dataset.columns, "draws")
    )


def _allocate_bucket_draws(
    offsets: np.ndarray, bucket: int, replicates: int, seed: int
) -> np.ndarray:
    """Return a bucket's draw count per replicate by bisecting the bucket range with binomial splits.

    Each split is seeded deterministically, so all tasks compute the same allocation.
    """
    quotas = np.full(replicates, offsets[-1])
    low, high, level = 0, len(offsets) - 1, 0
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (offsets[mid] - offsets[low]) / (offsets[high] - offsets[low])
        left_quotas = np.random.default_rng([seed, level, low]).binomial(
            quotas, left_fraction
        )
        quotas, low, high = (
            (left_quotas, low, mid)
            if bucket < mid
            else (quotas - left_quotas, mid, high)
        )
        level += 1
    return quotas
