"""Candidate split thresholds from equal-frequency binning of each feature slot."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from retrolens.functions.scalars import nan_as_null
from retrolens.operators.blocks import Columns, map_blocks
from retrolens.operators.ordering import with_running_totals, compute_bucket_bounds
from retrolens.workspace import checkpoint

MISSING_BIN, LOWEST_BIN = 0, 1
MAX_BINS = 2**16 - 1


@dataclass(frozen=True)
class Bins:
    """The inclusive upper edges of each slot's bins, except the last. Missing values get a separate bin.

    A cell is a bin's global index when the bins of all slots are concatenated.
    """

    edges: Sequence[np.ndarray]

    def first_cells(self) -> np.ndarray:
        """Return the index of each slot's first cell, followed by the total number of cells."""
        return np.cumsum([0, *(len(slot_edges) + 2 for slot_edges in self.edges)])

    def upper_limits(self) -> np.ndarray:
        """Return the inclusive upper bound of each cell."""
        return np.concatenate(
            [[0.0, *slot_edges, np.finfo(float).max] for slot_edges in self.edges]
        )

    def assign(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of every value in a ``[row, slot]`` matrix."""
        indices = [
            np.searchsorted(slot_edges, values[:, slot])
            for slot, slot_edges in enumerate(self.edges)
        ]
        bins = np.where(
            np.isnan(values), MISSING_BIN, np.column_stack(indices) + LOWEST_BIN
        )
        return bins.astype(np.min_scalar_type(max(map(len, self.edges)) + LOWEST_BIN))


def fit_bins(blocks: DataFrame, max_bin: int) -> Bins:
    """Fit at most ``max_bin`` bins per slot of the blocks' first column, using exact quantiles."""
    if not 3 <= max_bin <= MAX_BINS:
        raise ValueError(f"max_bin must be from 3 to {MAX_BINS}, not {max_bin}.")
    value_counts = checkpoint(
        map_blocks(blocks, _count_values, "slot bigint, value double, n bigint")
        .groupBy("slot", nan_as_null("value").alias("value"))
        .agg(expr("sum(IF(isnan(value), 0, n)) AS n"))
    )
    # Reserve two bins: one for missing values and one for the minimum, often the 0 of a binary feature.
    num_quantiles = max_bin - 2
    crosses_quantile = f"(n_before + n) * {num_quantiles} DIV n_total > n_before * {num_quantiles} DIV n_total"
    candidate_edges = (
        with_running_totals(
            value_counts,
            ["slot"],
            "value",
            compute_bucket_bounds(value_counts, "value"),
            ["n"],
        )
        .filter(f"n_before = 0 OR {crosses_quantile}")
        .selectExpr("slot", "value", "n > 0 AND n_before + n < n_total AS divides_rows")
    )
    edges = defaultdict(list)
    for slot, value, divides_rows in candidate_edges.collect():
        edges[slot] += [value] if divides_rows else []
    return Bins([np.sort(edges[slot]) for slot in sorted(edges)])


def _count_values(values: np.ndarray, *_: np.ndarray) -> Iterator[Columns]:
    unique_values, counts = zip(
        *(np.unique(column, return_counts=True) for column in values.T)
    )
    slots = np.repeat(np.arange(len(unique_values)), list(map(len, unique_values)))
    yield slots, np.concatenate(unique_values), np.concatenate(counts)
