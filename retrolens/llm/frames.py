"""DataFrame helpers shared by the operators: checkpointing, salted joins and preserving input columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from retrolens.functions.columns import column, quoted
from retrolens.operators.skew import MAX_HOT_KEYS, broadcast_if_small
from retrolens.workspace import checkpoint, get_task_count

COPIES_PER_TASK = 100_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Used salts are tracked in a long bitmask, one bit per salt.
_SALTS = 64
_USED_SALTS = "bit_or(shiftleft(1L, _salt)) AS _salts"
_BUCKETS_PER_TASK = 4


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query planned in this context as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with shuffles_released(rows.sparkSession):
        return checkpoint(rows.select("*"))


def nest_row(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    aliased_columns = [value.alias(name) for name, value in columns.items()]
    return rows.select(
        struct(*map(column, rows.columns)).alias("row"), *aliased_columns
    )


def unnest_row(rows: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, which replace fields of the same name."""
    retained_fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(f"row.{quoted(name)}" for name in retained_fields), *added_columns
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    aggregates: Sequence[Column],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and join the groups that satisfy ``having`` back to ``rows``.

    Unlike a window function, this never moves a whole group to one task: it uses map-side aggregation and a salted join.
    """
    salted_df = _with_salt(rows, spread_by)
    return _join_salted(
        salted_df,
        salted_df.groupBy(key).agg(*aggregates, expr(_USED_SALTS)).filter(having),
        key,
        how,
    )


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to ``lookup_df``, which has one row per key."""
    salted_df = _with_salt(rows, spread_by)
    return _join_salted(
        salted_df,
        salted_df.groupBy(key).agg(expr(_USED_SALTS)).join(lookup_df, key),
        key,
        how,
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(_SALTS)).cast("int"))


def _join_salted(
    salted_df: DataFrame, groups: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and salt, replicating each group only for the salts it uses so small groups add no overhead."""
    used_salts = expr(
        f"filter(sequence(0, {_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated_df = groups.withColumn("_salt", explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_with_copy_index(
    rows: DataFrame, groups: DataFrame, key: str, count_column: str, order: Column
) -> DataFrame:
    """Join ``rows`` to the checkpointed ``groups`` and add ``copy``, a zero-based row index within each ``key``.

    ``groups`` holds each key's row count in ``count_column``. Identical rows have no column to salt on, so the rows of
    a hot key stay in their input partitions, are checkpointed with a chunk id, and follow ``order`` only within a chunk.
    """

    def row_index(*partition_columns: str) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*partition_columns).orderBy(order))
            .cast("long")
            - 1
        )

    large_groups = groups.filter(col(count_column) > COPIES_PER_TASK)
    if large_groups.isEmpty():
        return rows.join(groups, key).withColumn("copy", row_index(key))
    hot_groups = broadcast_if_small(
        stored(large_groups.orderBy(desc(count_column)).limit(MAX_HOT_KEYS))
    )
    cold_df = (
        rows.join(hot_groups, key, "left_anti")
        .join(groups, key)
        .withColumn("copy", row_index(key))
    )
    chunk_id = expr(f"monotonically_increasing_id() DIV {COPIES_PER_TASK}")
    chunked_df = stored(rows.join(hot_groups, key).withColumn("_piece", chunk_id))
    chunk_offset = F.sum("count").over(Window.partitionBy(key).orderBy("_piece")) - col(
        "count"
    )
    offsets_df = (
        chunked_df.groupBy(key, "_piece")
        .count()
        .select(key, "_piece", chunk_offset.alias("copy"))
    )
    hot_df = chunked_df.join(offsets_df, [key, "_piece"]).withColumn(
        "copy", col("copy") + row_index(key, "_piece")
    )
    return cold_df.unionByName(hot_df.drop("_piece"))


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` (>= 1) times with a 1-based ``copy`` index, splitting large counts across tasks."""
    chunk_size = COPIES_PER_TASK
    extra_chunks = rows.filter(col(count_column) > chunk_size).selectExpr(
        "*",
        f"explode(sequence({chunk_size + 1}, {count_column}, {chunk_size})) AS copy",
    )
    chunks = rows.withColumn("copy", lit(1)).union(
        extra_chunks.repartition(get_task_count(rows.sparkSession), "copy")
    )
    return chunks.withColumn(
        "copy",
        expr(
            f"explode(sequence(copy, least(copy + {chunk_size - 1}, {count_column})))"
        ),
    )


def compute_uniform_bounds(spark: SparkSession, end: float = 1.0) -> list[float]:
    """Return bucket boundaries for values uniformly distributed from 0 to ``end``, with a few buckets per task."""
    return np.linspace(
        0, end, _BUCKETS_PER_TASK * get_task_count(spark), endpoint=False
    )[1:].tolist()
