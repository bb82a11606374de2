"""DirectLiNGAM (Shimizu et al., JMLR 2011) with the pairwise measure of Hyvärinen and Smith (JMLR 2013).

Residuals are linear functions of the original variables, so the rows are never rewritten. The first pass
computes the covariances. Each later pass aggregates two statistics per pair of variables and appends one
variable to the causal order. All bootstrap replicates share these passes by weighting the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from retrolens.causal.priors import PriorKnowledge
from retrolens.functions.columns import as_double, create_local_df, quoted
from retrolens.operators.blocks import (
    Columns,
    to_list_array,
    cached_blocks,
    pack_blocks,
    estimate_num_partitions,
    sum_over,
)
from retrolens.operators.preprocessing import summarise_columns
from retrolens.operators.sampling import with_bootstrap_draws
from retrolens.workspace import ensure_min_partitions, run_concurrently

# The published constants of the maximum-entropy approximation (Hyvärinen, NIPS 1997).
_LOG_COSH_WEIGHT = 79.047
_ODD_WEIGHT = 7.4129
_GAUSSIAN_LOG_COSH = 0.37457

# A standardised variable with residual variance below this threshold is fully explained by its predecessors.
_VARIANCE_EPSILON = 1e-12
_MIN_ROW_REPLICATES_PER_TASK = 5_000

# Standardised values indexed by ``[row, variable]``, and bootstrap draw counts indexed by ``[replicate, row]``.
_Block = tuple[np.ndarray, np.ndarray]

WEIGHTS_SCHEMA = (
    "replicate int, source_feature string, target_feature string, "
    "source_position int, target_position int, weight double"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for fitting one graph per resample. ``key`` is a unique column that makes resampling reproducible."""

    replicates: int = 300
    seed: int = 0
    key: str = "row_id"

    def __post_init__(self) -> None:
        if self.replicates < 1 or self.seed < 0:
            raise ValueError(
                "A bootstrap needs at least one replicate and a seed that is not negative."
            )


class _ResidualTransform(NamedTuple):
    """Per-replicate state sent to executors. A row's standardised residuals are ``loadings @ (row - mean)``."""

    mean: np.ndarray
    loadings: np.ndarray
    correlation: np.ndarray
    eligible: np.ndarray


class _OrderingState:
    """Search state for one replicate: the partial causal order and the residuals of the remaining variables."""

    def __init__(self, moments: np.ndarray, forbidden_edges: np.ndarray) -> None:
        self.size = moments[0, 0]
        self.mean = moments[0, 1:] / self.size
        self.covariance = moments[1:, 1:] / self.size - np.outer(self.mean, self.mean)
        self.placed: list[int] = []
        self.remaining = list(range(len(self.mean)))
        self._forbidden = forbidden_edges
        self._standardise(np.eye(len(self.mean)))

    def eligible(self) -> np.ndarray:
        """Return a mask of candidates for the next position: remaining variables allowed to cause all the others."""
        is_eligible = ~self._forbidden[np.ix_(self.remaining, self.remaining)].any(
            axis=1
        )
        if not is_eligible.any():
            raise ValueError(
                "The prior contradicts itself: no order of the variables satisfies it."
            )
        return is_eligible

    def most_exogenous(self, entropy_sums: np.ndarray) -> int:
        """Return the index of the eligible variable with the least evidence of being caused by a remaining one."""
        log_cosh, odd_term = entropy_sums / self.size
        entropy = (
            -_LOG_COSH_WEIGHT * (log_cosh - _GAUSSIAN_LOG_COSH) ** 2
            - _ODD_WEIGHT * odd_term**2
        )
        pair_entropy = entropy + np.diag(entropy)
        evidence = np.minimum(0.0, pair_entropy - pair_entropy.T) ** 2 * np.outer(
            self.varies, self.varies
        )
        return int(np.argmin(np.where(self.eligible(), evidence.sum(axis=1), np.inf)))

    def place(self, index: int) -> None:
        """Append the remaining variable at ``index`` to the causal order and regress it out of the others."""
        self.placed.append(self.remaining.pop(index))
        residual_loadings = self.loadings - np.outer(
            self.correlation[:, index], self.loadings[index]
        )
        self._standardise(np.delete(residual_loadings, index, axis=0))

    def weights(self) -> np.ndarray:
        """Return least-squares coefficients of each variable on its predecessors, indexed by ``[source, target]``."""
        weights = np.zeros_like(self.covariance)
        non_constant = [
            index
            for index in self.placed
            if self.covariance[index, index] > _VARIANCE_EPSILON
        ]
        for position, target in enumerate(non_constant[1:], 1):
            predecessors = non_constant[:position]
            predecessor_cov = self.covariance[np.ix_(predecessors, predecessors)]
            weights[predecessors, target] = np.linalg.lstsq(
                predecessor_cov,
                self.covariance[predecessors, target],
                _VARIANCE_EPSILON,
            )[0]
        return weights

    def _standardise(self, loadings: np.ndarray) -> None:
        variance = np.einsum("ij,jk,ik->i", loadings, self.covariance, loadings)
        self.varies = variance > _VARIANCE_EPSILON
        self.loadings = (
            loadings
            * (self.varies / np.sqrt(np.maximum(variance, _VARIANCE_EPSILON)))[:, None]
        )
        self.correlation = self.loadings @ self.covariance @ self.loadings.T


def fit_graphs(
    df: DataFrame,
    variables: Sequence[str],
    prior: PriorKnowledge = PriorKnowledge(),
    bootstrap: BootstrapConfig | None = None,
    standardise: bool = True,
) -> DataFrame:
    """Fit DirectLiNGAM and return one ``WEIGHTS_SCHEMA`` row per replicate and ordered pair of variables.

    Rows with a null in any variable are dropped, as are constant variables. Weights are in standard
    deviations of the whole dataset, or in the variables' original units if ``standardise`` is false.
    """
    non_null_df = df.filter(
        " AND ".join(f"{as_double(name)} IS NOT NULL" for name in variables) or "true"
    )
    summaries, row_count = run_concurrently(
        lambda: summarise_columns(non_null_df, variables), non_null_df.count
    )
    names = [
        name for name in variables if summaries[name].minimum < summaries[name].maximum
    ]
    if len(names) < 2:
        return create_local_df(df.sparkSession, [], WEIGHTS_SCHEMA)
    means, stddevs = np.array(
        [(summaries[name].mean, summaries[name].deviation) for name in names]
    ).T
    forbidden_edges = np.array(
        [
            [source != target and prior.forbids(source, target) for target in names]
            for source in names
        ]
    )

    def standardise_partition(partition: Iterable[Columns]) -> Iterator[_Block]:
        return (
            ((values - means) / stddevs, draws.T.astype(np.int16))
            for values, draws in partition
        )

    with cached_blocks(
        pack_blocks(_add_bootstrap_weights(non_null_df, names, row_count, bootstrap)),
        standardise_partition,
    ) as blocks:
        orderings = _estimate_causal_order(blocks, forbidden_edges)

    scale = 1.0 if standardise else np.outer(1 / stddevs, stddevs)
    weights = np.stack([ordering.weights() * scale for ordering in orderings])
    positions = np.argsort([ordering.placed for ordering in orderings]) + 1
    return _build_edges_df(df.sparkSession, names, weights, positions)


def _build_edges_df(
    spark: SparkSession,
    names: Sequence[str],
    weights: np.ndarray,
    positions: np.ndarray,
) -> DataFrame:
    """Explode ``[replicate, source, target]`` weights and ``[replicate, variable]`` positions into edge rows."""
    graph_columns = {
        "replicate": np.arange(len(weights), dtype=np.int32),
        "weights": to_list_array(weights.reshape(len(weights), -1)),
        "positions": to_list_array(positions.astype(np.int32)),
    }
    exploded_df = spark.createDataFrame(pa.table(graph_columns)).selectExpr(
        "*", "posexplode(weights) AS (cell, weight)"
    )
    endpoints = {
        "source": expr(f"int(cell DIV {len(names)})"),
        "target": col("cell") % len(names),
    }
    return exploded_df.filter(endpoints["source"] != endpoints["target"]).select(
        "replicate",
        *(
            get(lit(list(names)), index).alias(f"{endpoint}_feature")
            for endpoint, index in endpoints.items()
        ),
        *(
            get("positions", index).alias(f"{endpoint}_position")
            for endpoint, index in endpoints.items()
        ),
        "weight",
    )


def _add_bootstrap_weights(
    df: DataFrame,
    names: Sequence[str],
    row_count: int,
    bootstrap: BootstrapConfig | None,
) -> DataFrame:
    values_expr = f"array({', '.join(map(as_double, names))}) AS values"
    replicates = bootstrap.replicates if bootstrap else 1
    num_partitions = estimate_num_partitions(
        df, row_count, max(_MIN_ROW_REPLICATES_PER_TASK // replicates, 500)
    )
    if bootstrap is None:
        return ensure_min_partitions(df, num_partitions).selectExpr(
            values_expr, "array(1) AS draws"
        )
    keyed_df = df.selectExpr(*map(quoted, [bootstrap.key, *names]))
    draws_df = with_bootstrap_draws(keyed_df, bootstrap.key, replicates, bootstrap.seed)
    return draws_df.repartition(num_partitions, quoted(bootstrap.key)).selectExpr(
        values_expr, "draws"
    )


def _estimate_causal_order(
    blocks: RDD, forbidden_edges: np.ndarray
) -> list[_OrderingState]:
    orderings = [
        _OrderingState(moments, forbidden_edges)
        for moments in sum_over(blocks, _compute_moments)
    ]
    while orderings[0].remaining:
        # Skip the pass over the data when the prior leaves only one candidate in every replicate.
        if all(ordering.eligible().sum() == 1 for ordering in orderings):
            next_indices = [int(ordering.eligible().argmax()) for ordering in orderings]
        else:
            transforms = [
                _ResidualTransform(
                    ordering.mean,
                    ordering.loadings,
                    ordering.correlation,
                    ordering.eligible(),
                )
                for ordering in orderings
            ]
            entropy_sums = sum_over(blocks, partial(_compute_entropy_sums, transforms))
            next_indices = [
                ordering.most_exogenous(replicate_sums)
                for ordering, replicate_sums in zip(orderings, entropy_sums)
            ]
        for ordering, next_index in zip(orderings, next_indices):
            ordering.place(next_index)
    return orderings


def _compute_moments(block: _Block) -> np.ndarray:
    """Return each replicate's weighted Gram matrix of the variables, with an intercept column prepended."""
    values, draws = block
    design_matrix = np.column_stack([np.ones(len(values)), values])
    return np.stack([(design_matrix.T * weights) @ design_matrix for weights in draws])


def _compute_entropy_sums(
    replicates: Sequence[_ResidualTransform], block: _Block
) -> np.ndarray:
    """Sum both entropy statistics per replicate: ``[i, j]`` for the residual of i on j, ``[i, i]`` for i itself."""
    (values, draws), num_variables = block, len(replicates[0].loadings)
    sums = np.zeros((len(replicates), 2, num_variables, num_variables))
    for replicate, (mean, loadings, correlation, eligible) in enumerate(replicates):
        is_sampled = draws[replicate] > 0
        weights = draws[replicate, is_sampled].astype(float)
        current_residuals = loadings @ (values[is_sampled] - mean).T
        for index in range(num_variables):
            is_self = np.arange(num_variables) == index
            regressors = np.flatnonzero(eligible | eligible[index] | is_self)
            slope = np.where(is_self, 0.0, correlation[index])[regressors, None]
            residual = (
                current_residuals[index] - slope * current_residuals[regressors]
            ) * np.maximum(1 - slope**2, _VARIANCE_EPSILON) ** -0.5
            abs_residual = np.abs(residual)
            # Use the numerically stable form of log(cosh(x)) to avoid overflow.
            sums[replicate, 0, index, regressors] = (
                abs_residual + np.log(0.5 + 0.5 * np.exp(-2 * abs_residual))
            ) @ weights
            sums[replicate, 1, index, regressors] = (
                residual * np.exp(-0.5 * abs_residual * abs_residual)
            ) @ weights
    return sums
