"""Joins and group aggregations that keep partitions balanced under data skew.

Only the hottest keys get special handling, which bounds the broadcast size. All other keys use the
regular path, so the limits in this module affect how work is distributed but never the results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from retrolens.functions.columns import isin_integers, column, create_local_df, quoted
from retrolens.workspace import get_task_count

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 1_000_000
HOT_GROUP_ROWS = 10_000

_SALTS = 4
_FIELD_BYTES = 8
# Tiles (pairs of left and right salts) are hash-partitioned, so load only balances with many tiles per task.
_TILES_PER_TASK = 32
_TILES_PER_BUDGET = 4
# The Bloom filter is a table with this many 64-bit words per row. It uses 16 bits per key, capped at 16 MiB.
_BLOOM_WORDS = 16
_KEYS_PER_BLOOM_ROW = 64
_MOST_BLOOM_ROWS = 1 << 17


class SaltingPlan(NamedTuple):
    """Salt bucket counts for one skewed person. Each pair of left and right buckets is joined separately."""

    person_id: int
    left_pieces: int
    right_pieces: int


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limits for both row count and estimated size."""
    row_bytes = sum(
        _estimate_size_bytes(column(field.name), field.dataType)
        for field in rows.schema
    )
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(0),
        )
    elif isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, kind.elementType)
        )
        payload_bytes = aggregate(sizes, expr("0L"), lambda acc, size: acc + size)
    elif isinstance(kind, MapType):
        key_bytes = _estimate_size_bytes(map_keys(value), ArrayType(kind.keyType))
        payload_bytes = key_bytes + _estimate_size_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes.cast("long"), lit(0)) + _FIELD_BYTES


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to the materialised ``rows`` if they are small; otherwise return them unchanged.

    For narrow, fixed-width schemas, pass a known ``row_count`` to skip size estimation.
    """
    is_small = (
        is_broadcastable(rows) if row_count is None else row_count <= MAX_BROADCAST_ROWS
    )
    return broadcast(rows) if is_small else rows


def make_key_prefilter(
    keys_df: DataFrame,
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Return a ``(rows, keys)`` function that drops rows with no match in ``keys_df`` before a shuffle.

    This is only an optimisation. If the materialised ``keys_df`` is too large to broadcast, the filter is a no-op.
    """
    if not is_broadcastable(keys_df):
        return lambda rows, _: rows
    return lambda rows, keys: rows.join(
        broadcast(keys_df.select(*keys)), list(keys), "left_semi"
    )


def bloom_prefilter(
    rows: DataFrame, row_hash: Column, key_hashes: DataFrame, expected_keys: int
) -> DataFrame:
    """Keep the ``rows`` whose 64-bit hash is in ``key_hashes``, plus some false positives.

    This is only an optimisation for joins with too many keys to broadcast. It broadcasts a Bloom filter sized
    for about ``expected_keys`` keys instead. The size is capped, so more keys raise the false positive rate.
    """
    num_blocks = min(expected_keys // _KEYS_PER_BLOOM_ROW + 1, _MOST_BLOOM_ROWS)
    block = f"shiftrightunsigned(_hash, 24) % {num_blocks}"
    word = f"int(shiftrightunsigned(_hash, 12) % {_BLOOM_WORDS})"
    bitmask = "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63)))"
    words = ", ".join(
        f"bit_or(IF(word = {index}, bits, 0L))" for index in range(_BLOOM_WORDS)
    )
    bloom = (
        key_hashes.toDF("_hash")
        .selectExpr(f"{block} AS _place", f"{word} AS word", f"{bitmask} AS bits")
        .groupBy("_place")
        .agg(expr(f"array({words}) AS _words"))
    )
    might_contain = expr(
        f"_place = {block} AND (get(_words, {word}) & {bitmask}) = {bitmask}"
    )
    return (
        rows.withColumn("_hash", row_hash)
        .join(broadcast(bloom), might_contain, "left_semi")
        .drop("_hash")
    )


def semi_join_persons(
    rows: DataFrame, other: DataFrame, row_id: str, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` with ``other`` on ``person_id``, or anti-join them if ``how`` is ``left_anti``.

    Rows are salted by ``row_id``. This spreads skewed persons across partitions and forces a separate shuffle
    of the distinct persons, which adaptive query execution needs in order to split the join further.
    """
    salt = expr(f"pmod(hash({quoted(row_id)}), {_SALTS})")
    persons = (
        other.select("person_id")
        .distinct()
        .withColumn("_salt", expr(f"explode(sequence(0, {_SALTS - 1}))"))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(persons, ["person_id", "_salt"], how)
        .drop("_salt")
    )


def plan_skew_salting(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
    visit: str = "_visit",
) -> list[list[SaltingPlan]]:
    """Plan salting for persons exceeding ``rows_per_task`` in each successive join of ``left`` to ``right_dfs``.

    Adaptive query execution only sees a join's input sizes. This function uses an upper bound on output size,
    the running product of the match counts. Leading ``right_dfs`` with the ``visit`` column also join on it.
    """
    visit_joins = sum(visit in df.columns for df in right_dfs)
    sides = [
        df.selectExpr(
            "person_id",
            f"{visit if visit in df.columns else 'NULL'} AS visit",
            f"{side} AS side",
        )
        for side, df in enumerate([left, *right_dfs])
    ]
    counts = [f"n{side}" for side in range(len(sides))]
    bounds = []
    for side in range(len(sides)):
        per_visit = " * ".join(
            [
                "n0",
                *(
                    f"greatest({count}, 1)"
                    for count in counts[1 : min(side, visit_joins) + 1]
                ),
            ]
        )
        per_person = (
            f"greatest(sum({count}), 1)" for count in counts[visit_joins + 1 : side + 1]
        )
        bounds.append(" * ".join([f"sum({per_visit})", *per_person]))
    join_sizes = [
        f"({before}, sum({count}), {after})"
        for before, count, after in zip(bounds, counts[1:], bounds[1:])
    ]
    skewed = (
        reduce(DataFrame.union, sides)
        .groupBy("person_id", "visit")
        .agg(
            *(
                expr(f"double(count_if(side = {side})) AS {count}")
                for side, count in enumerate(counts)
            )
        )
        .groupBy("person_id")
        .agg(expr(f"array({', '.join(join_sizes)}) AS joins"))
        .selectExpr("person_id", "posexplode(joins) AS (side, sizes)")
        .select("person_id", "side", "sizes.*")
        .toDF("person_id", "side", "left_rows", "right_rows", "joined_rows")
        .filter(f"joined_rows > {rows_per_task}")
    )
    max_tiles = _TILES_PER_TASK * get_task_count(left.sparkSession)
    salting_plans: list[list[SaltingPlan]] = [[] for _ in right_dfs]
    for person_id, side, left_rows, right_rows, joined_rows in _collect_hot_keys(
        skewed, "joined_rows"
    ):
        num_tiles = min(
            math.ceil(_TILES_PER_BUDGET * joined_rows / rows_per_task), max_tiles
        )
        # Square tiles minimise row replication.
        left_buckets = min(
            math.ceil(math.sqrt(num_tiles * left_rows / max(right_rows, 1))), num_tiles
        )
        salting_plans[side].append(
            SaltingPlan(person_id, left_buckets, math.ceil(num_tiles / left_buckets))
        )
    return salting_plans


def _collect_hot_keys(keys_df: DataFrame, weight: str) -> list[Row]:
    """Collect the top ``MAX_HOT_KEYS`` rows by ``weight``, logging a warning if there are more."""
    hot_keys = keys_df.orderBy(desc(weight)).take(MAX_HOT_KEYS + 1)
    if len(hot_keys) > MAX_HOT_KEYS:
        log.warning(
            "Over %d keys are hot; those with up to %d rows stay unsplit.",
            MAX_HOT_KEYS,
            hot_keys[-1][weight],
        )
    return hot_keys[:MAX_HOT_KEYS]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salting_plans: Sequence[SaltingPlan],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join on ``keys``, which must include ``person_id``, salting skewed persons.

    Each row of a skewed person is assigned one salt bucket on its own side and replicated across all buckets of
    the other. Salts are based on row position, so duplicate rows are spread too. As in Spark's round-robin
    shuffle, rows are sorted first so that retried tasks assign the same salts.
    """
    if not salting_plans:
        return left.join(right, list(keys), how)
    plans_df = create_local_df(
        left.sparkSession,
        salting_plans,
        "person_id bigint, _left_pieces int, _right_pieces int",
    )
    salted_keys = [*keys, "_left_piece", "_right_piece"]

    def add_salts(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        columns_sql = ", ".join(map(quoted, rows.columns))
        return (
            rows.sortWithinPartitions(
                expr(f"xxhash64({columns_sql})"), *map(quoted, rows.columns)
            )
            .withColumn("_turn", monotonically_increasing_id())
            .join(broadcast(plans_df), "person_id", "left")
            .selectExpr(
                *map(quoted, rows.columns),
                f"coalesce(_{other_side}_pieces, 1) AS _{side}_copies",
                f"pmod(hash(_turn), coalesce(_{side}_pieces, 1)) AS _{side}_piece",
                f"explode(sequence(0, coalesce(_{other_side}_pieces, 1) - 1)) AS _{other_side}_piece",
            )
            .repartition(get_task_count(rows.sparkSession), *salted_keys)
        )

    joined = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left"), salted_keys, how
    )
    temp_cols = ["_left_piece", "_right_piece", "_left_copies", "_right_copies"]
    if how == "inner":
        return joined.drop(*temp_cols)
    # A left row replicated across several tiles is unmatched only if none of them contains its join key.
    replicated_persons = broadcast(
        plans_df.filter("_right_pieces > 1").select("person_id")
    )
    right_keys = (
        right.join(replicated_persons, "person_id", "left_semi")
        .select(*keys)
        .distinct()
    )
    unmatched = left.join(replicated_persons, "person_id", "left_semi").join(
        right_keys, list(keys), "left_anti"
    )
    matched_or_unreplicated = joined.filter(
        "_left_copies = 1 OR _right_copies IS NOT NULL"
    ).drop(*temp_cols)
    return matched_or_unreplicated.unionByName(unmatched, allowMissingColumns=True)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the sums of ``amounts``, grouped by ``keys``, to each of the materialised ``rows``.

    Key comparison is null-safe. Hot groups are detected by counting rows per key hash. They are aggregated
    map-side and their totals broadcast, so their rows are never shuffled. Other groups use a window sum.
    """
    key_cols = [quoted(name) for name in keys]
    # xxhash64 skips nulls, so include a null indicator for each key.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in key_cols) or "0"
    hashed = rows.selectExpr("*", f"xxhash64({hash_args}) AS _hash")
    hot_groups = hashed.groupBy("_hash").count().filter(col("count") > hot_rows)
    hot_hashes = [
        group_hash for group_hash, _ in _collect_hot_keys(hot_groups, "count")
    ]
    is_hot = isin_integers("_hash", hot_hashes)

    # Putting the hash first lets the sort compare one number instead of every key column.
    window = Window.partitionBy("_hash", *key_cols)
    result = hashed.filter(~is_hot).withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
    if hot_hashes:
        hot_df = hashed.filter(is_hot).withColumn("_group", struct(*key_cols))
        totals = hot_df.groupBy("_group").agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        result = result.unionByName(
            hot_df.join(broadcast(totals), "_group").drop("_group")
        )
    return result.drop("_hash")
