"""Hyperparameters of a boosted model, and per-tree row and feature subsampling."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 12


@dataclass(frozen=True)
class BoosterConfig:
    """Configuration of one model. Training excludes ``held_out_fold`` and is restricted to ``slots`` if given."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_bin: int = 256
    seed: int = 0
    class_weights: tuple[float, float] = (1.0, 1.0)
    base_margin: float = 0.0
    held_out_fold: int | None = None
    slots: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.n_estimators < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree and a depth from 1 to {MAX_DEPTH}."
            )
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError(
                "subsample and colsample_bytree must be above 0 and at most 1."
            )

    def row_sample(self, tree_index: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate on row hashes that selects a tree's ``subsample``, deterministically across tasks."""
        multiplier = (
            np.random.SeedSequence([self.seed, tree_index]).generate_state(1, np.uint64)
            | 1
        )
        return (
            lambda row_hashes: row_hashes * multiplier
            <= int(self.subsample * 2**64) - 1
        )

    def usable_slots(self, tree_index: int, slot_count: int) -> np.ndarray:
        """Return a boolean mask of the slots that a tree may split on."""
        slots = np.arange(slot_count) if self.slots is None else np.array(self.slots)
        if self.colsample_bytree < 1:
            sample_size = math.ceil(self.colsample_bytree * len(slots))
            slots = np.random.default_rng([self.seed, tree_index]).permutation(slots)[
                :sample_size
            ]
        return np.bincount(slots, minlength=slot_count) > 0


def get_level_slice(level: int) -> slice:
    """Return the slice of a level's nodes in heap order, where the children of ``n`` are ``2n + 1`` and ``2n + 2``."""
    return slice((1 << level) - 1, (2 << level) - 1)
