"""The reduce side of a boosting pass: find the best splits from gradient histograms and assemble them into trees."""

from __future__ import annotations

import numpy as np

from retrolens.models.boosting.bins import MAX_BINS, MISSING_BIN, Bins
from retrolens.models.boosting.booster import BoosterConfig, get_level_slice
from retrolens.models.boosting.gradients import GRADIENT_UNITS
from retrolens.models.trees import NODE_DTYPE, TreeEnsemble

# Rows whose bin in ``slot`` exceeds ``bin`` go right. ``values`` and ``covers`` hold one entry per child.
# A node whose ``gain`` is 0 is not split: all its rows go left.
SPLIT_DTYPE = [
    ("slot", "i4"),
    ("bin", "u2"),
    ("missing_right", "?"),
    ("gain", "f4"),
    ("values", "f4", 2),
    ("covers", "f4", 2),
]

_MIN_GAIN = 1e-6


def find_best_splits(
    booster: BoosterConfig,
    tree_index: int,
    cell_offsets: np.ndarray,
    histogram: np.ndarray,
) -> np.ndarray:
    """Return the split that most reduces the regularized loss for each node of a ``[node, cell]`` histogram."""
    l2_penalty = max(booster.reg_lambda * GRADIENT_UNITS, 1.0)
    min_cover = booster.min_child_weight * GRADIENT_UNITS

    def compute_score(grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess.real**2 / (grad_hess.imag + l2_penalty)

    totals = histogram[:, : cell_offsets[1]].sum(axis=1)
    nodes = np.flatnonzero((totals != 0) & (totals.imag >= 2 * min_cover))
    candidates, right_sums = _get_split_candidates(cell_offsets, histogram[nodes])
    left_sums = totals[nodes, None] - right_sums
    is_valid = np.minimum(left_sums.imag, right_sums.imag) >= min_cover
    if booster.slots is not None or booster.colsample_bytree < 1:
        is_valid &= booster.usable_slots(tree_index, len(cell_offsets) - 1)[
            candidates["slot"]
        ]
    scores = (compute_score(left_sums) + compute_score(right_sums)) * is_valid
    gains = (scores.max(axis=1) - compute_score(totals[nodes])) / GRADIENT_UNITS
    has_gain = gains > _MIN_GAIN
    best_indices = scores.argmax(axis=1)[has_gain]
    nodes = nodes[has_gain]

    splits = np.zeros(len(histogram), SPLIT_DTYPE)
    child_sums = np.column_stack([totals, np.zeros_like(totals)])
    splits["bin"] = MAX_BINS
    splits[nodes] = candidates[best_indices]
    splits["gain"][nodes] = gains[has_gain]
    child_sums[nodes] = np.column_stack(
        [left_sums[has_gain, best_indices], right_sums[has_gain, best_indices]]
    )
    splits["values"] = (
        -booster.learning_rate * child_sums.real / (child_sums.imag + l2_penalty)
    )
    splits["covers"] = child_sums.imag / GRADIENT_UNITS
    return splits


def _get_split_candidates(
    cell_offsets: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate split per bin and missing-value direction, with its right-child sums for each node."""
    slots = np.repeat(np.arange(len(cell_offsets) - 1), np.diff(cell_offsets))
    bins = np.arange(len(slots)) - cell_offsets[slots]
    prefix_sums = histogram.cumsum(axis=1)
    missing_sums = histogram[:, cell_offsets[:-1]]
    has_missing = missing_sums.any(axis=0)[slots]
    missing_right, cells = np.nonzero(
        [bins != MISSING_BIN, (bins != MISSING_BIN) & has_missing]
    )
    candidates = np.zeros(len(cells), SPLIT_DTYPE)
    candidates["slot"], candidates["bin"], candidates["missing_right"] = (
        slots[cells],
        bins[cells],
        missing_right,
    )

    slot_end_sums = prefix_sums[:, cell_offsets[1:] - 1]
    end_sums = np.hstack([slot_end_sums, slot_end_sums + missing_sums]).take(
        slots[cells] + missing_right * missing_sums.shape[1], axis=1
    )
    return candidates, end_sums - prefix_sums.take(cells, axis=1)


def build_ensemble(
    booster: BoosterConfig, splits: np.ndarray, bins: Bins
) -> TreeEnsemble:
    """Build a tree ensemble from ``[tree, node]`` splits."""
    num_internal_nodes = 2**booster.max_depth - 1
    heaps = np.zeros((booster.n_estimators, 2 * num_internal_nodes + 1), NODE_DTYPE)
    for field in ("slot", "missing_right", "gain"):
        heaps[field][:, :num_internal_nodes] = splits[field]
    cells = bins.first_cells()[splits["slot"]] + splits["bin"]
    heaps["threshold"][:, :num_internal_nodes] = bins.upper_limits()[
        np.where(splits["gain"] > 0, cells, 0)
    ]
    last_level = splits[:, get_level_slice(booster.max_depth - 1)]
    heaps["value"][:, num_internal_nodes:] = last_level["values"].reshape(
        len(heaps), -1
    )
    heaps["cover"][:, num_internal_nodes:] = last_level["covers"].reshape(
        len(heaps), -1
    )
    return _prune_unsplit_nodes(booster, heaps)


def _prune_unsplit_nodes(booster: BoosterConfig, heaps: np.ndarray) -> TreeEnsemble:
    """Link complete binary trees bottom-up, replacing each unsplit node with its left child."""
    resolved_ids = np.arange(heaps.size).reshape(heaps.shape)
    heaps["left"] = heaps["right"] = resolved_ids
    for level in reversed(range(booster.max_depth)):
        parents = heaps[:, get_level_slice(level)]
        children = get_level_slice(level + 1)
        parents["cover"] = (
            heaps["cover"][:, children].reshape(len(heaps), -1, 2).sum(axis=2)
        )
        parents["left"], parents["right"] = (
            resolved_ids[:, children][:, 0::2],
            resolved_ids[:, children][:, 1::2],
        )
        np.copyto(
            resolved_ids[:, get_level_slice(level)],
            parents["left"],
            where=parents["gain"] == 0,
        )
    roots = resolved_ids[:, 0]
    split_nodes = heaps[heaps["gain"] > 0]
    retained_ids = np.sort(
        np.concatenate([roots, split_nodes["left"], split_nodes["right"]])
    )
    nodes = heaps.ravel()[retained_ids]
    for side in ("left", "right"):
        nodes[side] = np.searchsorted(retained_ids, nodes[side])
    return TreeEnsemble(
        booster.base_margin, np.searchsorted(retained_ids, roots), nodes
    )
