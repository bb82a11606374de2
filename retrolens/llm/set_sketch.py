"""Vectorised SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws one exponential random variable per register. A register holds the minimum over the set,
quantised to a power of ``BASE`` and stored as the exponent. The sketch of a union is the register-wise maximum,
and the probability that two sketches match in a register is at least the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

import numpy as np

from retrolens.llm.words import GOLDEN_GAMMA, counts_to_run_ids, splitmix64_mix

# The paper's parameters for 16-bit registers, valid for cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0

_MAX_POINTS_PER_BATCH = 32


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, registers: int
) -> np.ndarray:
    """Return one row of registers per set, given the concatenated 64-bit ``elements``. Empty sets get all zeros.

    Each element generates increasing points with exponential spacing, each assigned to a random register. It stops
    early once its points can no longer lower any minimum of its set, usually after one or two points.
    """
    minima = np.full((len(sizes), registers), np.inf)
    set_ids = counts_to_run_ids(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = (
            np.arange(
                num_drawn,
                num_drawn + np.clip(num_drawn // 2, 1, _MAX_POINTS_PER_BATCH),
                dtype=np.uint64,
            )
            + 1
        )
        random_bits = splitmix64_mix(elements + (steps * GOLDEN_GAMMA)[:, None])
        uniform = ((random_bits >> 32).astype(np.uint32) + 0.5) / (1 << 32)
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (RATE * registers)
        register_indices = set_ids * registers + (
            (random_bits & 0xFFFFFFFF) * registers >> 32
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn = num_drawn + len(steps)
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, 0xFFFF).astype(
        np.uint16
    )


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of their union."""
    return sketches.max(axis=0)


def choose_rows_per_band(
    registers: int, similarity: float, max_miss_rate: float
) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    valid_sizes = [
        rows
        for rows in range(1, registers + 1)
        if (1 - similarity**rows) ** (registers // rows) <= max_miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"{registers} registers are too few to find pairs of similarity {similarity} that surely."
        )
    return max(valid_sizes)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity between one set and several others, given their cardinalities.

    Uses the counts of higher, lower and equal registers, which are more informative than the equal count alone.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self.higher = (registers > other_sketches).sum(axis=1)
        self.lower = (registers < other_sketches).sum(axis=1)
        self.equal = len(registers) - self.higher - self.lower
        self.own_share = size / (size + other_sizes)
        self.other_share = 1 - self.own_share

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, using the closed form that holds for a base near 1."""
        u, v = self.own_share, self.other_share
        u_term = u * u * (self.equal + self.lower)
        v_term = v * v * (self.equal + self.higher)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self.lower * self.higher * (u * v) ** 2
        )
        return (u_term + v_term - root) / (
            2 * (self.equal + self.higher + self.lower) * u * v
        )

    def log_likelihood(self, similarity: float | np.ndarray) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity, up to an additive constant."""
        u, v = self.own_share, self.other_share
        difference_fractions = np.maximum([u - v * similarity, v - u * similarity], 0)
        p_higher, p_lower = -np.log1p(
            -difference_fractions * (BASE - 1) / BASE
        ) / math.log(BASE)
        probabilities = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-12)
        return (np.log(probabilities) * [self.higher, self.lower, self.equal]).sum(
            axis=0
        )

    def could_reach(self, similarity: float, max_miss_rate: float) -> np.ndarray:
        """Return False only where the likelihood ratio of ``similarity`` to a lower estimate is below ``max_miss_rate``."""
        capped_estimate = np.minimum(self.estimate(), similarity)
        return self.log_likelihood(similarity) - self.log_likelihood(
            capped_estimate
        ) >= math.log(max_miss_rate)
