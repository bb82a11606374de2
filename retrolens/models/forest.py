"""Shallow random forests for large datasets, trained with one aggregation per level across all trees.

The algorithm follows MLlib: Poisson bootstrap, per-node feature sampling, Gini splits at quantiles, and pruning of
sibling leaves that predict the same class. MLlib caches several values per row and tree. Here bootstrap counts are
derived from the row hash, so the cache does not grow with the tree count and the model is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from retrolens.models.boosting.bins import LOWEST_BIN, MAX_BINS, Bins, fit_bins
from retrolens.models.boosting.gradients import TreeLevels, node_places
from retrolens.models.trees import BoostedTreesModel, Node, TreeEnsemble
from retrolens.operators.blocks import Columns, cached_blocks, take_unchecked

# ``weights`` is indexed by ``[side, label]``. A node whose ``gain`` is 0 is not split.
_SPLIT_DTYPE = [
    ("slot", "i4"),
    ("bin", "u2"),
    ("missing_right", "?"),
    ("gain", "f8"),
    ("weights", "f8", (2, 2)),
]
_ROWS_PER_BLOCK = 100_000
# A joint histogram over this many node and bin combinations still fits in the CPU cache.
_MAX_BIN_COMBINATIONS = 20_000
# Up to this many nodes, masking whole columns once per node is faster than gathering bins per row.
_MAX_NODES_FOR_MASKING = 16
_MIN_GAIN = 1e-6
# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Bin indices as ``[slot, row]``, the label shared by all rows in the block, and the row hashes.
_Block = tuple[np.ndarray, int, np.ndarray]


class ForestConfig(NamedTuple):
    """Forest hyperparameters. Each node samples ``slots_per_node`` of the ``slots`` as split candidates."""

    trees: int
    depth: int
    slots: int
    slots_per_node: int
    least_leaf_rows: int = 1
    max_bin: int = 32
    class_weights: tuple[float, float] = (1.0, 1.0)
    seed: int = 0

    def copies(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        multiplier = (
            np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
                1, np.uint64
            )
            | 1
        )
        bits = row_hashes.view(np.uint64) * multiplier
        bits >>= 48
        return take_unchecked(_POISSON_LOOKUP, bits.view(np.int64))

    def drawn_slots(self, tree: int, level: int) -> np.ndarray:
        """Return the candidate split slots for one level of the tree, indexed by ``[node, candidate]``."""
        sort_keys = np.random.default_rng(
            [self.seed % 2**64, tree, level + 1]
        ).random((1 << level, self.slots))
        return sort_keys.argsort(axis=1)[:, : self.slots_per_node]


class ForestModel(BoostedTreesModel):
    """Adds ``y_prob`` using an ensemble that outputs probabilities directly."""

    def block_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        ensemble = self.ensemble()
        return lambda values: ensemble.output(values).clip(0, 1)


def fit_forest(
    blocks_df: DataFrame, forest: ForestConfig, max_tasks: int | None = None
) -> TreeEnsemble:
    """Fit ``forest`` on materialised blocks of values (none missing), labels, folds and 64-bit row hashes.

    Tasks are long-running. ``max_tasks`` caps the tasks per level so that they do not starve short concurrent jobs.
    """
    # The missing-value bin stays empty and does not count towards ``max_bin``.
    bins, trees = fit_bins(blocks_df, forest.max_bin + LOWEST_BIN), [
        [] for _ in range(forest.trees)
    ]
    with cached_blocks(blocks_df, partial(_build_binned_blocks, bins)) as cached_rdd:
        blocks = cached_rdd.coalesce(max_tasks) if max_tasks else cached_rdd
        num_reducers = min(forest.trees, blocks.getNumPartitions())
        for level in range(forest.depth):
            histograms = blocks.mapPartitions(
                partial(_compute_label_histograms, forest, trees)
            ).reduceByKey(np.add, num_reducers)
            best_splits = dict(
                histograms.map(partial(_find_best_splits, forest, level)).collect()
            )
            trees = [[*levels, best_splits[tree]] for tree, levels in enumerate(trees)]
    roots, nodes = [], []
    for levels in trees:
        roots.append(len(nodes))
        tree_nodes = _build_subtree(
            bins, levels, 0, levels[0]["weights"][0].sum(axis=0), len(nodes)
        )
        # Normalise so that every tree contributes equally to the probability and the feature importances.
        total_gain = sum(node.gain for node in tree_nodes) or 1.0
        nodes += [
            node._replace(value=node.value / forest.trees, gain=node.gain / total_gain)
            for node in tree_nodes
        ]
    return TreeEnsemble.of(0.0, roots, nodes)


def _build_binned_blocks(bins: Bins, partition: Iterable[Columns]) -> Iterator[_Block]:
    """Bin the rows of a partition and group them into single-label blocks."""
    batches = [
        (bins.assign(values), labels, row_hashes)
        for values, labels, _, row_hashes in partition
    ]
    if batches:
        binned, labels, row_hashes = map(np.concatenate, zip(*batches))
        for label in np.unique(labels).tolist():
            label_rows = np.flatnonzero(labels == label)
            for block_rows in np.array_split(
                label_rows, math.ceil(len(label_rows) / _ROWS_PER_BLOCK)
            ):
                yield np.ascontiguousarray(binned[block_rows].T), int(
                    label
                ), row_hashes[block_rows]


def _compute_label_histograms(
    forest: ForestConfig, trees: Sequence[TreeLevels], partition: Iterable[_Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Count bootstrapped rows by ``[candidate, node, label, bin]`` for the next level of each tree."""
    candidate_slots = [
        forest.drawn_slots(tree, len(levels)) for tree, levels in enumerate(trees)
    ]
    histograms = [
        np.zeros((*slots.T.shape, 2, forest.max_bin + LOWEST_BIN), np.int64)
        for slots in candidate_slots
    ]
    # Process all trees while a block is in the CPU cache, and hold only one block in memory at a time.
    for binned, label, row_hashes in partition:
        num_bins = binned.max(axis=1).astype(int) + 1
        for tree, levels in enumerate(trees):
            # Sort each node's slots by number of bins so that the binary features of all nodes are counted together.
            nodes = np.arange(len(candidate_slots[tree]))
            candidate_order = num_bins[candidate_slots[tree]].argsort(axis=1)
            slots, node_ids = candidate_slots[tree][
                nodes[:, None], candidate_order
            ], node_places(binned.__getitem__, len(row_hashes), levels)
            sampled_bins = _gather_sampled_bins(binned, node_ids, slots)
            bootstrap_counts = forest.copies(tree, row_hashes).astype(float)
            candidate_counts = _compute_bin_counts(
                node_ids,
                len(nodes),
                sampled_bins,
                num_bins[slots].max(axis=0).tolist(),
                bootstrap_counts,
            )
            for candidate, bin_counts in zip(candidate_order.T, candidate_counts):
                histograms[tree][
                    candidate, nodes, label, : bin_counts.shape[1]
                ] += bin_counts.astype(np.int64)
    yield from enumerate(histograms)


def _gather_sampled_bins(
    binned: np.ndarray, node_ids: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Gather each row's bins for its node's slots as ``[candidate, row]``, given ``[node, candidate]`` slots."""
    if len(slots) > _MAX_NODES_FOR_MASKING:
        return take_unchecked(
            binned,
            (slots.T * len(node_ids)).take(node_ids, axis=1) + np.arange(len(node_ids)),
        )
    sampled_bins = np.zeros((slots.shape[1], len(node_ids)), binned.dtype)
    for node, node_slots in enumerate(slots.tolist()):
        node_mask = (node_ids == node).view(np.uint8)
        for bins, slot in zip(sampled_bins, node_slots):
            bins += binned[slot] * node_mask
    return sampled_bins


def _compute_bin_counts(
    node_ids: np.ndarray,
    num_nodes: int,
    sampled_bins: np.ndarray,
    num_bins: Sequence[int],
    bootstrap_counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Sum ``bootstrap_counts`` by ``[node, bin]`` per candidate. Candidates with few bins share one joint histogram."""
    start = 0
    while start < len(num_bins):
        end = start + 1
        while (
            end < len(num_bins)
            and num_nodes * math.prod(num_bins[start : end + 1])
            <= _MAX_BIN_COMBINATIONS
        ):
            end += 1
        size = num_nodes * math.prod(num_bins[start:end])
        flat_indices = node_ids.astype(np.min_scalar_type(size))
        for bins, width in zip(sampled_bins[start:end], num_bins[start:end]):
            flat_indices *= width
            flat_indices += bins
        joint_counts = np.bincount(flat_indices, bootstrap_counts, size)
        for width in num_bins[start:end]:
            joint_counts = joint_counts.reshape(num_nodes, width, -1)
            yield joint_counts.sum(axis=2)
            joint_counts = joint_counts.sum(axis=1)
        start = end


def _find_best_splits(
    forest: ForestConfig, level: int, tree_histogram: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    """Find the split with the largest decrease in weighted Gini impurity for each node in a tree level."""
    tree, counts = tree_histogram
    left_counts = counts.transpose(1, 0, 3, 2).cumsum(axis=2)
    child_counts = np.stack(
        [left_counts, left_counts[:, :, -1:] - left_counts], axis=3
    ).reshape(len(left_counts), -1, 2, 2)
    weights = child_counts * np.array(forest.class_weights)

    def weighted_gini(label_weights: np.ndarray) -> np.ndarray:
        return (
            2
            * label_weights.prod(axis=-1)
            / np.maximum(label_weights.sum(axis=-1), np.finfo(float).tiny)
        )

    gains = weighted_gini(weights.sum(axis=2)) - weighted_gini(weights).sum(axis=2)
    gains[
        (child_counts.sum(axis=3).min(axis=2) < forest.least_leaf_rows)
        | (gains < _MIN_GAIN)
    ] = 0
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    candidates, bins = np.divmod(best, counts.shape[-1])
    splits = np.zeros(len(nodes), _SPLIT_DTYPE)
    splits["gain"], splits["weights"] = gains[nodes, best], weights[nodes, best]
    splits["slot"] = forest.drawn_slots(tree, level)[nodes, candidates]
    splits["bin"] = np.where(splits["gain"] > 0, bins, MAX_BINS)
    return tree, splits


def _build_subtree(
    bins: Bins, levels: TreeLevels, position: int, weights: np.ndarray, index: int
) -> list[Node]:
    """Return the subtree rooted at ``position`` in the first of ``levels``, in pre-order and numbered from ``index``."""
    cover = weights.sum()
    leaf = [Node(index, index, cover, weights[1] / (cover or 1.0))]
    if not levels or not (split := levels[0][position])["gain"]:
        return leaf
    left = _build_subtree(
        bins, levels[1:], 2 * position, split["weights"][0], index + 1
    )
    right = _build_subtree(
        bins, levels[1:], 2 * position + 1, split["weights"][1], index + 1 + len(left)
    )
    if len(left) == len(right) == 1 and (left[0].value > 0.5) == (right[0].value > 0.5):
        return leaf
    slot = split["slot"]
    threshold = bins.edges[split["slot"]][split["bin"] - LOWEST_BIN]
    return [
        Node(
            index + 1,
            index + 1 + len(left),
            cover,
            0.0,
            slot,
            threshold,
            gain=split["gain"],
        ),
        *left,
        *right,
    ]
