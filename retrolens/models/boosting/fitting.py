"""Distributed training of boosted models, with one aggregation over the cached rows per tree level.

Trees are grown sequentially, and all models share the same passes over the data. As in MLlib, the margins (log-odds)
are cached after each tree and checkpointed periodically, so losing an executor only recomputes the last few trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from retrolens.models.boosting.bins import Bins, fit_bins
from retrolens.models.boosting.booster import BoosterConfig
from retrolens.models.boosting.gradients import (
    TreeLevels,
    TrainingPartition,
    PartitionItem,
    add_trees,
    begin,
    from_pieces,
    compute_gradient_histograms,
    in_pieces,
    with_roots,
)
from retrolens.models.boosting.splits import build_ensemble, find_best_splits
from retrolens.models.trees import TreeEnsemble
from retrolens.operators.blocks import Columns, cached_blocks
from retrolens.workspace import get_shared_folder

_MOST_MODELS_AT_ONCE = 256
_TREES_PER_CHECKPOINT = 20
_ROW_MODELS_WORTH_A_TASK = 1_000_000
# Each row holds one value per slot and one per model.
_MOST_VALUES_PER_PART = 50_000_000
# Fixed per-model overhead of building histograms and finding splits, as an equivalent number of rows.
_ROWS_OF_FIXED_COST = 10_000
# Histograms up to this size are collected to the driver, avoiding a shuffle in each of hundreds of passes.
_BYTES_WORTH_A_SHUFFLE = 256 << 10
_BYTES_WORTH_A_REDUCER = 2 << 20

# A model ID paired with its histogram or its splits.
ModelArray = tuple[int, np.ndarray]


def fit_boosters(
    packed_df: DataFrame,
    row_count: int,
    boosters: Sequence[BoosterConfig],
    cores: int | None = None,
) -> list[TreeEnsemble]:
    """Fit all ``boosters`` on materialized blocks of values (NaN for missing), labels, folds and 64-bit row hashes.

    When models differ only in ``n_estimators``, the largest is fitted and then truncated to produce the others.
    The work is partitioned for ``cores``, which defaults to all cores in the cluster.
    """
    get_shared_folder(packed_df.sparkSession)
    cores = cores or packed_df.sparkSession.sparkContext.defaultParallelism
    sorted_boosters = sorted(boosters, key=lambda booster: booster.n_estimators)
    largest_by_config = {
        replace(booster, n_estimators=1): booster for booster in sorted_boosters
    }
    fitted: dict[BoosterConfig, TreeEnsemble] = {}
    for max_bin in sorted({booster.max_bin for booster in boosters}):
        group = [
            booster
            for booster in largest_by_config.values()
            if booster.max_bin == max_bin
        ]
        fitted |= _fit_on_bins(
            packed_df, row_count, group, fit_bins(packed_df, max_bin), cores
        )
    return [
        fitted[largest_by_config[replace(booster, n_estimators=1)]].first(
            booster.n_estimators
        )
        for booster in boosters
    ]


def _fit_on_bins(
    packed_df: DataFrame,
    row_count: int,
    boosters: Sequence[BoosterConfig],
    bins: Bins,
    cores: int,
) -> dict[BoosterConfig, TreeEnsemble]:
    # Models are assigned to tasks round-robin, so sorting by depth balances the deep ones across tasks.
    sorted_boosters = sorted(boosters, key=lambda booster: booster.max_depth)
    fitted = {}
    with cached_blocks(packed_df, partial(_bin_partition, bins)) as binned_rdd:
        for start in range(0, len(sorted_boosters), _MOST_MODELS_AT_ONCE):
            batch = sorted_boosters[start : start + _MOST_MODELS_AT_ONCE]
            num_shards, num_groups = _layout(
                binned_rdd, row_count, len(bins.edges), len(batch), cores
            )
            blocks, trees = _assign_models_to_partitions(
                binned_rdd, num_shards, num_groups, batch, bins.first_cells()
            ), defaultdict(list)
            for model_id, splits in _run_boosting(
                blocks, num_shards, batch, bins.first_cells()
            ):
                trees[model_id].append(splits)
            fitted |= {
                booster: build_ensemble(booster, np.stack(trees[model_id]), bins)
                for model_id, booster in enumerate(batch)
            }
    return fitted


def _bin_partition(bins: Bins, partition: Iterable[Columns]) -> Iterator[Columns]:
    return (
        (bins.assign(values), *other_columns) for values, *other_columns in partition
    )


def _layout(
    binned_rdd: RDD[Columns], row_count: int, slots: int, models: int, cores: int
) -> tuple[int, int]:
    """Return the number of row shards and model groups. Each task handles one (shard, group) pair.

    Every extra shard adds histograms to merge in each pass and an extra group does not, so cores go to groups first.
    """
    if binned_rdd.getNumPartitions() == 1:
        return 1, min(models, cores)
    # Reading the cached rows costs about as much as one additional model.
    estimated_cost = (row_count + _ROWS_OF_FIXED_COST) * models + row_count
    num_tasks = min(cores, math.ceil(estimated_cost / _ROW_MODELS_WORTH_A_TASK))
    num_shards = max(2, math.ceil(row_count * (slots + models) / _MOST_VALUES_PER_PART))
    if num_shards >= num_tasks:
        # Round up to full task waves: a partial wave leaves cores idle in every pass, unless concurrent fits use them.
        return (
            num_shards
            if cores < binned_rdd.context.defaultParallelism
            else num_tasks * math.ceil(num_shards / num_tasks)
        ), 1
    num_groups = min(models, num_tasks // num_shards)
    return num_tasks // num_groups, num_groups


def _assign_models_to_partitions(
    binned_rdd: RDD[Columns],
    num_shards: int,
    num_groups: int,
    boosters: Sequence[BoosterConfig],
    cell_offsets: np.ndarray,
) -> RDD[TrainingPartition]:
    """Replicate each row shard once per model group and initialize the margins of that group's models."""
    num_input_partitions = binned_rdd.getNumPartitions()
    model_groups = [
        dict(list(enumerate(boosters))[group_id::num_groups])
        for group_id in range(num_groups)
    ]

    def replicate_batches(
        partition_id: int, batches: Iterable[Columns]
    ) -> Iterator[tuple[int, Columns]]:
        for batch_index, batch in enumerate(batches):
            shard_id = (partition_id + batch_index * num_input_partitions) % num_shards
            yield from (
                (shard_id * num_groups + group_id, batch)
                for group_id in range(num_groups)
            )

    shuffled_rdd = (
        binned_rdd.mapPartitionsWithIndex(replicate_batches)
        .partitionBy(num_shards * num_groups, int)
        .values()
    )
    return shuffled_rdd.mapPartitionsWithIndex(
        lambda task_id, batches: begin(
            model_groups[task_id % num_groups], cell_offsets, batches
        )
    )


class _LevelPass(NamedTuple):
    """One pass over the data, which adds a level to the ``growing`` trees of boosting round ``tree``."""

    boosters: Sequence[BoosterConfig]
    first_cells: np.ndarray
    tree: int
    growing: Mapping[int, TreeLevels]

    def sums(self, part: TrainingPartition) -> Iterator[ModelArray]:
        return compute_gradient_histograms(
            self.boosters, self.tree, self.growing, self.first_cells[-1], part
        )

    def choose(self, model_histogram: ModelArray) -> ModelArray:
        model_id, histogram = model_histogram
        return model_id, find_best_splits(
            self.boosters[model_id], self.tree, self.first_cells, histogram
        )


def _run_boosting(
    blocks: RDD[TrainingPartition],
    num_shards: int,
    boosters: Sequence[BoosterConfig],
    cell_offsets: np.ndarray,
) -> list[ModelArray]:
    """Train on rows split into ``num_shards`` and return the splits of each model's trees in boosting order."""
    if num_shards == 1:
        return blocks.flatMap(
            partial(_boost_single_partition, boosters, cell_offsets)
        ).collect()

    def cache_for_tree(
        tree_index: int, rdd: RDD[TrainingPartition]
    ) -> RDD[PartitionItem]:
        items_rdd = rdd.map(
            partial(with_roots, boosters, tree_index, cell_offsets[-1])
        ).flatMap(in_pieces)
        # Cache deserialized: codes, hashes and margins compress poorly, and every pass would have to decompress them.
        return items_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    cached_rdds = [cache_for_tree(0, blocks)]
    tree_splits = []
    try:
        for tree_index in range(max(booster.n_estimators for booster in boosters)):
            run_pass = partial(_aggregate, cached_rdds[-1], num_shards)
            trees = _grow_trees(
                boosters, range(len(boosters)), cell_offsets, tree_index, run_pass
            )
            tree_splits += [
                (model_id, np.concatenate(levels)) for model_id, levels in trees.items()
            ]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            cached_rdds.append(
                cache_for_tree(
                    tree_index + 1,
                    cached_rdds[-1]
                    .mapPartitions(from_pieces)
                    .map(partial(add_trees, trees)),
                )
            )
            if (tree_index + 1) % _TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return tree_splits


def _aggregate(
    blocks: RDD[PartitionItem], num_shards: int, step: _LevelPass
) -> list[ModelArray]:
    """Run one pass as a Spark job. Small histograms are merged on the driver to avoid a shuffle."""
    histograms_rdd = blocks.mapPartitions(from_pieces).flatMap(step.sums)
    num_nodes = sum(1 << len(levels) for levels in step.growing.values())
    total_bytes = (
        num_shards * num_nodes * step.first_cells[-1] * np.dtype(complex).itemsize
    )
    if total_bytes <= _BYTES_WORTH_A_SHUFFLE:
        return list(map(step.choose, histograms_rdd.reduceByKeyLocally(np.add).items()))
    num_reducers = min(
        len(step.growing),
        blocks.context.defaultParallelism,
        math.ceil(total_bytes / _BYTES_WORTH_A_REDUCER),
    )
    splits_rdd = histograms_rdd.reduceByKey(np.add, num_reducers).map(step.choose)
    splits = splits_rdd.collect()
    # Clean up eagerly: shuffle files from hundreds of passes could fill executor disks before garbage collection runs.
    splits_rdd.cleanShuffleDependencies()
    return splits


def _boost_single_partition(
    boosters: Sequence[BoosterConfig], cell_offsets: np.ndarray, part: TrainingPartition
) -> Iterator[ModelArray]:
    """Train within one task. A single row shard has no histograms to merge, so no job per pass is needed."""

    def run_pass(step: _LevelPass) -> Iterator[ModelArray]:
        return map(step.choose, step.sums(part))

    for tree_index in range(max(booster.n_estimators for booster in boosters)):
        part = with_roots(boosters, tree_index, cell_offsets[-1], part)
        trees = _grow_trees(boosters, part.models(), cell_offsets, tree_index, run_pass)
        part = add_trees(trees, part)
        yield from (
            (model_id, np.concatenate(levels)) for model_id, levels in trees.items()
        )


def _grow_trees(
    boosters: Sequence[BoosterConfig],
    models: Iterable[int],
    cell_offsets: np.ndarray,
    tree_index: int,
    run_pass: Callable[[_LevelPass], Iterable[ModelArray]],
) -> dict[int, TreeLevels]:
    """Grow tree ``tree_index`` level by level for each of the ``models`` that is still training."""
    trees = {
        model_id: []
        for model_id in models
        if tree_index < boosters[model_id].n_estimators
    }
    while growing := {
        model_id: levels
        for model_id, levels in trees.items()
        if len(levels) < boosters[model_id].max_depth
    }:
        for model_id, splits in run_pass(
            _LevelPass(boosters, cell_offsets, tree_index, growing)
        ):
            trees[model_id].append(splits)
    return trees
