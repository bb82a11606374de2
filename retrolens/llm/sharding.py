"""Sharding by vector bin packing, which balances bytes, tokens and rows simultaneously.

Groups are assigned largest first, each to the shard that maximises the dot product of the group's load and the
residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). To parallelise this, groups of
similar size are batched into waves. Each wave is split into bounded-size partitions (lanes), each packed against
its share of the residual capacity. The next wave starts from the capacity remaining across all lanes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from retrolens.functions.columns import column, array_literal
from retrolens.llm.expressions import digest, hashed_fraction, text_or_empty, word_count
from retrolens.llm.frames import (
    nest_row,
    compute_uniform_bounds,
    join_with_copy_index,
    salted_lookup_join,
    stored,
    unnest_row,
    with_group_aggregates,
)
from retrolens.operators.ordering import with_running_totals, with_bucket

# Weight of each load in the dot product; the row count has weight 1. Bytes take priority when loads conflict.
DOCUMENT_LOADS = MappingProxyType({"size": 128.0, "n_tokens": 1.0})
GROUPS_PER_LANE_AND_SHARD = 2048

# Maximum number of parts to split a group into when it exceeds a shard's capacity.
_PARTS = 1 << 20
# Size ratio between the largest and smallest group in a wave. The first wave spans this ratio squared.
_WAVE_RATIO = 32
# Maximum number of candidate shards per lane (a panel), so per-lane work does not grow with the shard count.
_PANEL_SHARDS = 64


def with_load_metrics(
    documents: DataFrame, text_column: str = "text", tokens: Column | None = None
) -> DataFrame:
    """Add or replace ``text_digest``, ``size`` (UTF-8 bytes plus 1) and ``n_tokens`` (word count by default).

    Null text is treated as empty.
    """
    text = text_or_empty(text_column)
    size = octet_length(text).cast("long") + 1
    n_tokens = word_count(text) if tokens is None else tokens
    return documents.withColumns(
        {"text_digest": digest(text), "size": size, "n_tokens": n_tokens}
    )


def pack_shards(
    rows: DataFrame,
    num_shards: int,
    group_column: str = "text_digest",
    load_weights: Mapping[str, float] = DOCUMENT_LOADS,
    id_column: str = "doc_id",
    seed: int = 0,
    groups_per_lane_and_shard: int = GROUPS_PER_LANE_AND_SHARD,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous shuffled index within the shard. Both are zero-based.

    ``load_weights`` maps each column to balance to its weight; the row count is always balanced too. A group's rows
    are co-located unless one of its loads exceeds a shard's capacity, in which case it is split by ID. Null group
    keys form one group and null loads count as 0. Duplicate rows get distinct slots, and ties are broken by hash,
    so results depend on the seed but not on the partitioning. The exception is a row duplicated over 100,000
    times, which may swap slots with other rows in its group and shard. With fewer groups than shards, some shards
    stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    load_columns = [f"load{index}" for index in range(len(load_weights))] + ["rows"]
    load_exprs = [
        coalesce(column(name).cast("long"), lit(0)) for name in load_weights
    ] + [lit(1)]
    part = pmod(xxhash64(column(id_column)), lit(_PARTS))
    unit_key = struct(
        struct(column(group_column).alias("value")).alias("group"), part.alias("part")
    )
    keyed_df = nest_row(rows, unit=unit_key, **dict(zip(load_columns, load_exprs)))
    units_df = stored(keyed_df.groupBy("unit").agg(*_sum_columns(load_columns)))

    assigned_df = _place(
        units_df,
        load_columns,
        np.array([*load_weights.values(), 1.0]),
        num_shards,
        seed,
        groups_per_lane_and_shard,
    )
    shuffled_df = assigned_df.withColumn(
        "order", hashed_fraction(col("unit"), lit(seed))
    )
    running_totals_df = with_running_totals(
        shuffled_df,
        ["shard"],
        "order",
        compute_uniform_bounds(rows.sparkSession),
        ["rows"],
    )
    offsets_df = stored(
        running_totals_df.select("unit", "rows", "shard", "rows_before")
    )
    joined_df = join_with_copy_index(
        keyed_df.select("row", "unit"),
        offsets_df,
        "unit",
        "rows",
        col("row")[id_column],
    )
    return unnest_row(
        joined_df.withColumn("slot", col("rows_before") + col("copy")),
        ["shard", "slot"],
    )


def _sum_columns(names: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _place(
    units_df: DataFrame,
    load_columns: list[str],
    weights: np.ndarray,
    num_shards: int,
    seed: int,
    groups_per_lane_and_shard: int,
) -> DataFrame:
    """Assign each unit to a shard, returning the columns ``unit``, ``rows`` and ``shard``."""
    capacity = (
        np.array(
            [
                max(load or 0, 1)
                for load in units_df.agg(*_sum_columns(load_columns)).first()
            ]
        )
        / num_shards
    )

    def max_utilization(loads: list[Column]) -> Column:
        return greatest(
            lit(0.0), *(load / float(limit) for load, limit in zip(loads, capacity))
        )

    is_oversize = (max_utilization([F.sum(name) for name in load_columns]) > 1).alias(
        "oversize"
    )
    flagged_df = with_group_aggregates(
        units_df.withColumn("group", col("unit.group")), "group", "unit", [is_oversize]
    )
    # An item is assigned to a shard as a whole: either an entire group or one part of an oversized group.
    item_units_df = stored(
        flagged_df.selectExpr(
            "xxhash64(group, IF(oversize, unit.part, NULL)) AS item", *units_df.columns
        )
    )
    relative_size = max_utilization([col(name) for name in load_columns])
    wave = greatest(floor(-log(float(_WAVE_RATIO), relative_size)) - 1, lit(0))
    items_df = stored(
        item_units_df.groupBy("item")
        .agg(*_sum_columns(load_columns))
        .withColumn("wave", wave)
    )

    residual = np.ones((num_shards, len(load_columns)))
    assignment_dfs = []
    for wave_id, num_items in sorted(items_df.groupBy("wave").count().collect()) or [
        (0, 0)
    ]:
        wave_df = items_df.filter(col("wave") == wave_id).drop("wave")
        assignment_dfs.append(
            stored(
                _pack_wave(
                    wave_df,
                    num_items,
                    capacity,
                    residual,
                    weights,
                    seed,
                    groups_per_lane_and_shard,
                )
            )
        )
        for shard, *shard_loads in (
            assignment_dfs[-1]
            .groupBy("shard")
            .agg(*_sum_columns(load_columns))
            .collect()
        ):
            residual[shard] -= shard_loads / capacity
    shard_lookup_df = reduce(DataFrame.union, assignment_dfs).select("item", "shard")
    return stored(
        salted_lookup_join(
            item_units_df, shard_lookup_df, "item", spread_by="unit"
        ).select("unit", "rows", "shard")
    )


def _pack_wave(
    items_df: DataFrame,
    num_items: int,
    capacity: np.ndarray,
    residual: np.ndarray,
    weights: np.ndarray,
    seed: int,
    groups_per_lane_and_shard: int,
) -> DataFrame:
    """Assign a ``shard`` to each item in a wave. ``residual`` has one row per shard, as a fraction of ``capacity``."""
    load_columns = items_df.columns[1:]
    panels = np.array_split(
        np.arange(len(residual)), math.ceil(len(residual) / _PANEL_SHARDS)
    )
    free_capacity = np.array(
        [max((residual[panel] @ weights).sum(), 1e-9) for panel in panels]
    )
    shares = free_capacity / free_capacity.sum()
    lane_counts = [
        max(1, math.ceil(num_items * share / (groups_per_lane_and_shard * len(panel))))
        for share, panel in zip(shares, panels)
    ]
    panels_broadcast = items_df.sparkSession.sparkContext.broadcast(
        [
            (panel, residual[panel] / lane_count)
            for panel, lane_count in zip(panels, lane_counts)
        ]
    )

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        panel, lane_residual = panels_broadcast.value[key[0].as_py()]
        # Rotate the shard order per lane so that ties do not always favour the same shard.
        shard_order = np.roll(np.arange(len(panel)), -key[1].as_py())
        lane = lane.select(["item", *load_columns]).sort_by("item")
        vectors = (
            np.column_stack([lane[name].to_numpy() for name in load_columns]) / capacity
        )
        shard_ids = panel[shard_order][
            pack_by_dot_product(vectors, lane_residual[shard_order], weights)
        ]
        return lane.append_column("shard", pa.array(shard_ids, pa.int32()))

    hashed_df = items_df.withColumn("draw", hashed_fraction(lit(seed), col("item")))
    bucketed_df = with_bucket(
        hashed_df, "draw", np.cumsum(shares)[:-1].tolist()
    ).withColumnRenamed("_bucket", "panel")
    lanes_df = bucketed_df.withColumn(
        "lane", pmod("item", get(array_literal(lane_counts, "long"), "panel"))
    )
    return lanes_df.groupBy("panel", "lane").applyInArrow(
        pack_lane, f"item long, {' long, '.join(load_columns)} long, shard int"
    )


def pack_by_dot_product(
    vectors: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Greedily assign each load vector to a bin and return the bin indices. Ties go to the earlier vector or bin.

    Vectors are processed largest first, with sizes bucketed by powers of 2. An exact sort would make vectors of
    the same direction consecutive, leaving the dot product nothing to discriminate on.
    """
    residual = residual.copy()
    weighted_vectors = vectors * weights
    bins = np.empty(len(vectors), np.int64)
    for index in np.argsort(-np.frexp(vectors.max(axis=1))[1], kind="stable").tolist():
        bins[index] = best_bin = (residual @ weighted_vectors[index]).argmax()
        residual[best_bin] -= vectors[index]
    return bins
