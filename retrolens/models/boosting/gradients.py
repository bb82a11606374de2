"""The map side of a boosting pass: route each row to its node in the current tree and build gradient histograms.

A gradient and its hessian are stored as the real and imaginary parts of one complex number, so a single
addition accumulates both. They are scaled by ``GRADIENT_UNITS`` and rounded to integers, which makes their
sums exact and the fitted model independent of row order and partitioning.

Exact sums also allow histogram subtraction. Each task keeps the root histogram of every growing tree and, on deeper
levels, skips the rows of the node with the largest cover: its histogram is the root's minus those of the other nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from retrolens.models.boosting.booster import BoosterConfig
from retrolens.models.boosting.bundles import Codebook, bundle_features
from retrolens.models.trees import sigmoid
from retrolens.operators.blocks import Columns, take_unchecked

GRADIENT_UNITS = 2.0**20

# The splits of a complete or partially grown tree, as one array per level.
TreeLevels = Sequence[np.ndarray]

_ROWS_PER_BLOCK = 50_000
# Larger bundles only help while the histogram has far fewer entries than there are rows and fits in the CPU cache.
_ROWS_PER_SUM = 8
_MOST_CODES = 8192
_MOST_NODES_TESTED_IN_TURN = 32


class Block(NamedTuple):
    """A batch of rows from one fold as ``[bundle, row]`` codes, with margins (log-odds) for each model trained on it.

    Every pass reads the whole block, so ``row_hashes`` is only stored if some model subsamples rows.
    """

    codes: np.ndarray
    labels: np.ndarray
    row_hashes: np.ndarray | None
    margins: Mapping[int, np.ndarray]


class TrainingPartition(NamedTuple):
    """The rows of one task, with the ``[1, cell]`` root histogram of each model's current tree."""

    codebook: Codebook
    blocks: Sequence[Block]
    roots: Mapping[int, np.ndarray]

    def models(self) -> set[int]:
        """Return the IDs of the models that train on any row in this partition."""
        return {model_id for block in self.blocks for model_id in block.margins}


# A partition without its blocks, a block without its margins, or a (model ID, margins) pair for the preceding block.
PartitionItem = TrainingPartition | Block | tuple[int, np.ndarray]


def in_pieces(part: TrainingPartition) -> Iterator[PartitionItem]:
    """Split a partition into records of up to about 1 MB, which Spark transfers much faster than one large record."""
    yield part._replace(blocks=[])
    for block in part.blocks:
        yield block._replace(margins={})
        yield from block.margins.items()


def from_pieces(items: Iterable[PartitionItem]) -> Iterator[TrainingPartition]:
    """Reassemble a partition that was split by ``in_pieces``. An empty partition yields nothing."""
    partitions = []
    for item in items:
        if isinstance(item, TrainingPartition):
            partitions.append(item._replace(blocks=[]))
        elif isinstance(item, Block):
            partitions[-1].blocks.append(item._replace(margins={}))
        else:
            partitions[-1].blocks[-1].margins.update([item])
    return iter(partitions)


class _RowSample(NamedTuple):
    """The ``rows`` of a block that contribute to a histogram, with their codes and labels."""

    rows: np.ndarray
    codes: np.ndarray
    labels: np.ndarray


# A row sample, the margins of its entire block, and the histogram offset of each sampled row's node.
_GradientTerms = tuple[_RowSample, np.ndarray, np.ndarray | int]


def begin(
    boosters: Mapping[int, BoosterConfig],
    cell_offsets: np.ndarray,
    partition: Iterable[Columns],
) -> Iterator[TrainingPartition]:
    """Build a training partition from batches of bins, labels, folds and row hashes.

    Each block holds rows from a single fold, with the initial margins of every model that trains on that fold.
    """
    batches = list(partition)
    if not batches:
        return
    binned, labels, folds, row_hashes = map(np.concatenate, zip(*batches))
    depths = [booster.max_depth for booster in boosters.values()]
    nodes_per_pass = sum(2**depth - 1 for depth in depths) / sum(depths)
    codebook, codes = bundle_features(
        binned,
        cell_offsets,
        min(int(len(binned) / nodes_per_pass / _ROWS_PER_SUM), _MOST_CODES),
    )
    blocks = []
    uses_subsampling = any(booster.subsample < 1 for booster in boosters.values())
    for fold in np.unique(folds).tolist():
        fold_rows = np.flatnonzero(folds == fold)
        fold_boosters = {
            model_id: booster
            for model_id, booster in boosters.items()
            if booster.held_out_fold != fold
        }
        for rows in np.array_split(
            fold_rows, math.ceil(len(fold_rows) / _ROWS_PER_BLOCK)
        ):
            margins = {
                model_id: np.full(
                    len(rows), fold_boosters[model_id].base_margin, np.float32
                )
                for model_id in fold_boosters
            }
            hashes = row_hashes[rows].view(np.uint64) if uses_subsampling else None
            blocks.append(
                Block(codes.take(rows, axis=1), labels[rows] == 1, hashes, margins)
            )
    yield TrainingPartition(codebook, blocks, {})


def add_trees(
    trees: Mapping[int, TreeLevels], part: TrainingPartition
) -> TrainingPartition:
    """Add each model's new tree to its margins. Models without a new tree have finished training and are dropped."""

    def update_margins(block: Block) -> Block:
        get_leaf_indices = partial(
            node_places,
            cache(partial(part.codebook.column, block.codes)),
            len(block.labels),
        )
        margins = {
            model_id: block.margins[model_id]
            + take_unchecked(
                trees[model_id][-1]["values"], get_leaf_indices(trees[model_id])
            )
            for model_id in block.margins.keys() & trees.keys()
        }
        return block._replace(margins=margins)

    return part._replace(blocks=list(map(update_margins, part.blocks)))


def node_places(
    get_column: Callable[[int], np.ndarray], size: int, levels: TreeLevels
) -> np.ndarray:
    """Return each row's node index on the level below ``levels``, numbered left to right."""
    node_indices = np.zeros(size, np.min_scalar_type(2 ** len(levels) - 1))
    for splits in levels:
        # Bins are unsigned, so subtracting 1 wraps the missing bin around to the highest value.
        slots = splits["slot"]
        shifts = splits["missing_right"]
        thresholds = splits["bin"] - shifts
        if len(splits) <= _MOST_NODES_TESTED_IN_TURN:
            goes_right = np.zeros(size, bool)
            for node in np.flatnonzero(splits["gain"]).tolist():
                goes_right |= (node_indices == node) & (
                    get_column(int(slots[node])) - int(shifts[node])
                    > int(thresholds[node])
                )
        else:
            unique_slots, column_indices = np.unique(slots, return_inverse=True)
            columns = np.stack(list(map(get_column, unique_slots.tolist())))
            row_bins = take_unchecked(
                columns,
                take_unchecked(column_indices * size, node_indices) + np.arange(size),
            )
            goes_right = row_bins - take_unchecked(
                shifts, node_indices
            ) > take_unchecked(thresholds, node_indices)
        node_indices += node_indices + goes_right.view(np.uint8)
    return node_indices


def with_roots(
    boosters: Sequence[BoosterConfig],
    tree_index: int,
    num_cells: int,
    part: TrainingPartition,
) -> TrainingPartition:
    """Return ``part`` with the root histogram of tree ``tree_index`` for each model that is still training."""
    roots = {}
    for models, sample_masks in _iter_subsamples(
        boosters, tree_index, part.models(), part
    ):
        samples = list(zip(part.blocks, map(_sample_block, part.blocks, sample_masks)))
        for model_id in models:
            terms = (
                (sample, block.margins[model_id], 0)
                for block, sample in samples
                if model_id in block.margins
            )
            roots[model_id] = part.codebook.by_cell(
                _compute_code_histogram(
                    part.codebook, boosters[model_id], tree_index, 1, terms
                ),
                num_cells,
            )
    return part._replace(roots=roots)


def compute_gradient_histograms(
    boosters: Sequence[BoosterConfig],
    tree_index: int,
    growing: Mapping[int, TreeLevels],
    num_cells: int,
    part: TrainingPartition,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each growing model's ``[node, cell]`` histogram over ``part`` for the next level of its tree."""
    codebook = part.codebook
    models_below_root = {model_id for model_id in part.roots if growing.get(model_id)}
    yield from (
        (model_id, part.roots[model_id])
        for model_id in (growing.keys() & part.roots.keys()) - models_below_root
    )
    column_getters = [
        cache(partial(codebook.column, block.codes)) for block in part.blocks
    ]

    def iter_terms_excluding(
        node: int,
        model_id: int,
        sample_masks: Sequence[np.ndarray],
        offsets: np.ndarray,
    ) -> Iterator[_GradientTerms]:
        for block, get_column, is_sampled in zip(
            part.blocks, column_getters, sample_masks
        ):
            if model_id in block.margins:
                node_indices = node_places(
                    get_column, len(block.labels), growing[model_id]
                )
                sample = _sample_block(block, is_sampled & (node_indices != node))
                yield sample, block.margins[model_id], take_unchecked(
                    offsets, take_unchecked(node_indices, sample.rows)
                )

    for models, sample_masks in _iter_subsamples(
        boosters, tree_index, models_below_root, part
    ):
        for model_id in models:
            build_mask = _get_reachable_mask(growing[model_id])
            largest_node = int(growing[model_id][-1]["covers"].argmax())
            build_mask[largest_node] = False
            terms = iter_terms_excluding(
                largest_node,
                model_id,
                sample_masks,
                (build_mask.cumsum() - 1) * codebook.size,
            )
            histogram = np.zeros((len(build_mask), num_cells), complex)
            histogram[build_mask] = codebook.by_cell(
                _compute_code_histogram(
                    codebook, boosters[model_id], tree_index, build_mask.sum(), terms
                ),
                num_cells,
            )
            histogram[largest_node] = part.roots[model_id][0] - histogram.sum(axis=0)
            yield model_id, histogram


def _get_reachable_mask(levels: TreeLevels) -> np.ndarray:
    """Return a mask of the nodes that rows can reach on the level below ``levels``."""
    reachable = np.ones(1, bool)
    for splits in levels:
        reachable = np.column_stack([reachable, splits["gain"] != 0]).ravel()
    return reachable


def _iter_subsamples(
    boosters: Sequence[BoosterConfig],
    tree_index: int,
    models: Iterable[int],
    part: TrainingPartition,
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Group the ``models`` that share a row subsample for this tree, and yield each group with a row mask per block."""
    groups = {}
    for model_id in models:
        if tree_index < boosters[model_id].n_estimators:
            groups.setdefault(
                (boosters[model_id].seed, boosters[model_id].subsample), []
            ).append(model_id)
    for (_, subsample), group in groups.items():
        if subsample == 1:
            yield group, [np.ones_like(block.labels) for block in part.blocks]
        else:
            is_sampled = boosters[group[0]].row_sample(tree_index)
            yield group, [is_sampled(block.row_hashes) for block in part.blocks]


def _sample_block(block: Block, mask: np.ndarray) -> _RowSample:
    rows = np.flatnonzero(mask)
    if len(rows) == len(mask):
        return _RowSample(rows, block.codes, block.labels)
    return _RowSample(
        rows,
        block.codes.take(rows, axis=1, mode="wrap"),
        take_unchecked(block.labels, rows),
    )


def _compute_code_histogram(
    codebook: Codebook,
    booster: BoosterConfig,
    tree_index: int,
    nodes: int,
    seen: Iterable[_GradientTerms],
) -> np.ndarray:
    """Accumulate one model's gradients and hessians into a ``[node, code]`` histogram."""
    histogram = np.zeros(nodes * codebook.size, complex)
    class_weights = np.float32(booster.class_weights) * GRADIENT_UNITS
    usable_bundles = codebook.bundles[
        booster.usable_slots(tree_index, len(codebook.bundles))
    ]
    bundles = {codebook.bundles[0], *usable_bundles}
    for sample, margins, offsets in seen:
        weights = take_unchecked(class_weights, sample.labels)
        probabilities = sigmoid(take_unchecked(margins, sample.rows))
        grad_hess = np.empty(len(weights), complex)
        grad_hess.real = np.rint(weights * (probabilities - sample.labels))
        grad_hess.imag = np.rint(weights * probabilities * (1 - probabilities))
        for bundle in bundles:
            indices = sample.codes[bundle].astype(np.intp)
            if nodes > 1:
                indices += offsets
            np.add.at(histogram, indices, grad_hess)
    return histogram.reshape(nodes, codebook.size)
