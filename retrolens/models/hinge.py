"""Linear SVM trained in a few dozen passes with Newton's method (Chapelle, Neural Computation 2007).

Gradient methods need many hundreds of passes because the hinge loss is not smooth. This solver uses a smoothed
hinge loss and reduces the smoothing until the duality gap shows that the exact objective has converged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasRawPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from retrolens.models.linear import LinearModel
from retrolens.models.trees import sigmoid
from retrolens.operators.blocks import Columns, cached_blocks, sum_over

_NARROWING = 4
# Smoothing is reduced once a step's predicted improvement falls below this fraction of the duality gap.
_SHARE_OF_GAP = 0.01
_ROUNDING = 1e-12


class HingeModel(LinearModel, HasRawPredictionCol):
    """Adds the decision scores for both classes, like MLlib's ``LinearSVCModel``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getRawPredictionCol()
        scored_df = dataset.withColumn(output_col, expr(self._margin()))
        return scored_df.withColumn(
            output_col, array_to_vector(array(-col(output_col), col(output_col)))
        )


def fit_hinge(
    blocks_df: DataFrame,
    slots: int,
    class_weights: tuple[float, float],
    c: float,
    max_passes: int,
    tolerance: float,
) -> HingeModel:
    """Minimise ``0.5 * ||w||^2 + c * sum(weighted hinge loss)`` to a relative ``tolerance``.

    Each block must start with values (none missing) and labels. Both classes must be present in the data.
    """
    penalties = np.append(np.full(slots, 1 / c), 0.0)
    proposal = accepted = np.zeros(slots + 1)
    smoothing, best_objective = 1.0, np.inf
    with cached_blocks(blocks_df) as blocks:
        for _ in range(max_passes):
            sums = sum_over(
                blocks,
                partial(_compute_derivatives, class_weights, smoothing, proposal),
            )
            objective, duality_gap = (
                sums[0, 0] + penalties @ proposal**2 / 2,
                sums[1, 0],
            )
            if objective > best_objective * (1 + _ROUNDING):
                proposal = (proposal + accepted) / 2
                continue
            gradient = sums[2] + penalties * proposal
            step = np.linalg.solve(sums[3:] + np.diag(penalties + _ROUNDING), gradient)
            best_objective, accepted, proposal = objective, proposal, proposal - step
            if max(gradient @ step, duality_gap) <= tolerance * objective:
                break
            if gradient @ step <= _SHARE_OF_GAP * duality_gap:
                smoothing /= _NARROWING
    return HingeModel()._set(terms=accepted.tolist())


def _compute_derivatives(
    class_weights: tuple[float, float],
    smoothing: float,
    terms: np.ndarray,
    block: Columns,
) -> np.ndarray:
    """Return the smoothed loss (row 0), duality gap (row 1), gradient (row 2) and Hessian (remaining rows)."""
    values, labels, *_ = block
    design = np.column_stack([values, np.ones(len(values))])
    signs = 2 * labels - 1
    margin_violations = 1 - signs * (design @ terms)
    weights = np.take(class_weights, labels)
    hinge_losses = np.maximum(margin_violations, 0)
    slopes = sigmoid(margin_violations / smoothing)
    sums = np.empty((len(terms) + 3, len(terms)))
    sums[0] = weights @ (
        hinge_losses
        + smoothing * np.log1p(np.exp(-np.abs(margin_violations) / smoothing))
    )
    sums[1] = weights @ (hinge_losses - slopes * margin_violations)
    sums[2] = -(weights * slopes * signs) @ design
    sums[3:] = (design.T * (weights * slopes * (1 - slopes) / smoothing)) @ design
    return sums
