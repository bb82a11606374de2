"""Batched Newton solver that fits many penalised logistic regressions in shared passes over the data.

MLlib makes about 20 passes per fit, or 1,600 for 16 hyperparameter sets on 5 folds. Here one pass
aggregates the loss, gradient and Hessian of every regression, and all converge in about six passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from retrolens.models.trees import sigmoid
from retrolens.operators.blocks import Columns, cached_blocks, sum_over

# The Hessian grows quadratically with the number of slots; above this limit, gradient methods are cheaper.
MAX_SLOTS = 512

_MOST_SUMS_AT_ONCE = 1 << 21
_ROUNDING = 1e-12


@dataclass(frozen=True)
class StandardizationStats:
    """The mean and standard deviation of each slot over a regression's training rows."""

    means: np.ndarray
    deviations: np.ndarray

    def design(self, values: np.ndarray) -> np.ndarray:
        """Build the standardised design matrix, with 0 for missing values and a trailing intercept column of 1s."""
        standardised = np.where(
            np.isnan(values), 0.0, (values - self.means) / self.deviations
        )
        return np.column_stack([standardised, np.ones(len(values))])


@dataclass(frozen=True)
class RegressionSpec:
    """A regression that minimises the weighted log loss outside ``held_out_fold`` plus ``0.5 * sum(penalties * w^2)``.

    Only ``slots`` get a coefficient. The fit stops once a step's predicted improvement per row is below ``tolerance``.
    If rows have an array of labels, ``target`` is the index of the label to predict.
    """

    held_out_fold: int | None
    standardiser: StandardizationStats
    class_weights: tuple[float, float]
    slots: Sequence[int]
    penalties: np.ndarray
    max_iterations: int
    tolerance: float
    target: int = 0


@dataclass(frozen=True)
class FittedRegression:
    """The coefficients and standardisation statistics of a fitted logistic regression."""

    standardiser: StandardizationStats
    coefficients: np.ndarray

    def output(self, values: np.ndarray) -> np.ndarray:
        """Return log-odds for a ``[row, slot]`` matrix. Avoids a matrix product so that identical rows tie exactly."""
        return (self.standardiser.design(values) * self.coefficients).sum(axis=1)


def fit_regressions(
    blocks_df: DataFrame, row_count: int, regressions: Sequence[RegressionSpec]
) -> list[FittedRegression]:
    """Fit all ``regressions`` on blocks that start with values (NaN for missing), labels and folds."""
    solvers = [_NewtonSolver(regression, row_count) for regression in regressions]
    batch_size = max(1, _MOST_SUMS_AT_ONCE // len(solvers[0].proposal) ** 2)
    with cached_blocks(blocks_df) as blocks:
        while active_solvers := [solver for solver in solvers if not solver.finished][
            :batch_size
        ]:
            _run_newton_step(blocks, active_solvers)
    return [
        FittedRegression(solver.regression.standardiser, solver.proposal)
        for solver in solvers
    ]


class _NewtonSolver:
    """Optimiser state for one regression. Backtracks by halving any step that increases the objective."""

    def __init__(self, regression: RegressionSpec, row_count: int) -> None:
        self.regression, self.finished = regression, False
        self.proposal = self._accepted = np.zeros(len(regression.penalties) + 1)
        self._objective, self._steps = np.inf, 0
        self._close_enough = regression.tolerance * row_count

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        penalties = np.append(self.regression.penalties, 0.0)
        free_indices = [*self.regression.slots, -1]
        objective = loss + penalties @ self.proposal**2 / 2
        self._steps += 1
        self.finished = self._steps >= self.regression.max_iterations
        if objective > self._objective * (1 + _ROUNDING):
            self.proposal = (self.proposal + self._accepted) / 2
            return
        penalised_gradient = gradient + penalties * self.proposal
        penalised_hessian = hessian + np.diag(penalties + _ROUNDING)
        step = np.zeros_like(penalised_gradient)
        step[free_indices] = np.linalg.solve(
            penalised_hessian[np.ix_(free_indices, free_indices)],
            penalised_gradient[free_indices],
        )
        self._objective, self._accepted, self.proposal = (
            objective,
            self.proposal,
            self.proposal - step,
        )
        self.finished |= not penalised_gradient @ step > self._close_enough


def _run_newton_step(blocks: RDD, solvers: Sequence[_NewtonSolver]) -> None:
    iterates = [(solver.regression, solver.proposal) for solver in solvers]
    for solver, sums in zip(
        solvers, sum_over(blocks, partial(_compute_derivatives, iterates))
    ):
        solver.update(sums[0, 0], sums[1], sums[2:])


def _compute_derivatives(
    iterates: Sequence[tuple[RegressionSpec, np.ndarray]], block: Columns
) -> np.ndarray:
    """Return the loss (row 0), gradient (row 1) and Hessian (remaining rows) for each regression."""
    values, labels, folds, *_ = block
    sums = np.empty((len(iterates), values.shape[1] + 3, values.shape[1] + 1))
    design_cache = {}
    for regression_sums, (regression, coefficients) in zip(sums, iterates):
        fold = regression.held_out_fold
        if fold not in design_cache:
            design_cache[fold] = (
                regression.standardiser.design(values[folds != fold]),
                labels[folds != fold],
            )
        design, targets = design_cache[fold]
        y_true = targets if targets.ndim == 1 else targets[:, regression.target]
        margins = design @ coefficients
        weights = np.take(regression.class_weights, y_true)
        probabilities = sigmoid(margins)
        regression_sums[0] = weights @ (
            np.log1p(np.exp(-np.abs(margins)))
            + np.maximum(margins, 0)
            - y_true * margins
        )
        regression_sums[1] = (weights * (probabilities - y_true)) @ design
        regression_sums[2:] = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design
    return sums
