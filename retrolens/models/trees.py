"""Array-based representation of a fitted tree ensemble, and the pipeline stage that scores rows with it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from retrolens.models.encoding import ENCODED
from retrolens.operators.blocks import as_numpy, take_unchecked
from retrolens.workspace import make_temp_path

_TREE_BATCH_SIZE = 8


class Node(NamedTuple):
    """A decision tree node. A row goes right if its feature at index ``slot`` exceeds ``threshold``.

    A leaf's child indices point to itself. ``cover`` is the total training weight that reached the node.
    """

    left: int
    right: int
    cover: float
    value: float = 0.0
    slot: int = 0
    threshold: float = 0.0
    missing_right: bool = False
    gain: float = 0.0


NODE_DTYPE = list(zip(Node._fields, ("i8", "i8", "f8", "f8", "i8", "f8", "?", "f8")))


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble whose output is ``base`` plus one leaf value per tree.

    Each tree is stored contiguously in ``nodes``, starting at its index in ``roots``.
    """

    base: float
    roots: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(
        cls, base: float, roots: Sequence[int], nodes: Iterable[Sequence]
    ) -> TreeEnsemble:
        """Build an ensemble from ``nodes``, each given as a sequence of ``Node`` field values."""
        return cls(
            base,
            np.array(roots),
            np.array([tuple(node) for node in nodes], dtype=NODE_DTYPE),
        )

    def first(self, num_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to its first ``num_trees`` trees."""
        end = self.roots[num_trees] if num_trees < len(self.roots) else None
        return replace(self, roots=self.roots[:num_trees], nodes=self.nodes[:end])

    def narrowed(self, feature_indices: Sequence[int]) -> TreeEnsemble:
        """Reindex the ensemble for inputs that contain only the features in ``feature_indices``.

        The indices must be in ascending order and include every feature used in a split.
        """
        nodes = self.nodes.copy()
        nodes["slot"] = np.searchsorted(feature_indices, nodes["slot"])
        return replace(self, nodes=nodes)

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row of an encoded ``[row, feature]`` matrix."""
        # Store each feature twice, with NaN as -inf and as +inf, so a split can send missing values either way.
        filled = np.hstack(
            [np.where(np.isnan(features), fill, features) for fill in (-np.inf, np.inf)]
        ).ravel()
        row_offsets = np.arange(0, filled.size, 2 * features.shape[1])
        columns = self.nodes["slot"] + self.nodes["missing_right"] * features.shape[1]
        children = np.column_stack([self.nodes["left"], self.nodes["right"]])
        thresholds = self.nodes["threshold"].copy()
        leaf_values = self.nodes["value"].copy()
        predictions = np.full(len(features), self.base)
        depth = self._depth()
        for batch_start in range(0, len(self.roots), _TREE_BATCH_SIZE):
            node_ids = self.roots[batch_start : batch_start + _TREE_BATCH_SIZE, None]
            for _ in range(depth):
                goes_right = take_unchecked(
                    filled, take_unchecked(columns, node_ids) + row_offsets
                ) > take_unchecked(thresholds, node_ids)
                node_ids = take_unchecked(children, 2 * node_ids + goes_right)
            # Accumulate one tree at a time so that identical rows get identical sums regardless of batch size.
            for tree_output in take_unchecked(leaf_values, node_ids):
                predictions += tree_output
        return predictions

    def gain_shares(self, num_features: int) -> np.ndarray:
        """Return gain-based feature importances: each feature's share of the total loss reduction."""
        gains = np.bincount(self.nodes["slot"], self.nodes["gain"], num_features)
        return gains / (gains.sum() or 1.0)

    def _depth(self) -> int:
        depth, level = 0, self.roots
        while len(internal := level[self.nodes["left"][level] != level]):
            depth = depth + 1
            level = np.concatenate(
                [self.nodes["left"][internal], self.nodes["right"][internal]]
            )
        return depth


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds ``y_prob`` using an ensemble whose output is the log-odds of label 1."""

    trees = Param(
        Params._dummy(), "trees", "base value, roots and nodes of the ensemble"
    )

    @classmethod
    def of(cls, ensemble: TreeEnsemble) -> BoostedTreesModel:
        """Create a model that scores rows with ``ensemble``."""
        return cls()._set(
            trees=[ensemble.base, ensemble.roots.tolist(), ensemble.nodes.tolist()]
        )

    def ensemble(self) -> TreeEnsemble:
        """Return the model's tree ensemble."""
        return TreeEnsemble.of(*self.getOrDefault(self.trees))

    def block_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``y_prob`` from a ``[row, feature]`` matrix."""
        ensemble = self.ensemble()
        return lambda features: sigmoid(ensemble.output(features))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorer = self.block_scorer()

        @arrow_udf("double")
        def predict_probability(encoded: pa.Array) -> pa.Array:
            return pa.array(scorer(as_numpy(encoded)))

        return dataset.withColumn("y_prob", predict_probability(ENCODED))


def forest_to_ensemble(forest: RandomForestClassificationModel) -> TreeEnsemble:
    """Convert an MLlib random forest to an ensemble whose output is the probability of label 1.

    MLlib only exposes its nodes in the saved model, so the forest is written to shared storage and read back.
    """
    spark = SparkSession.active()
    path = make_temp_path(spark, "forest")
    forest.save(path)
    # MLlib numbers each tree's nodes from 0, so a child can be located by its row offset from the parent.
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "greatest(leftChild - id, 0) AS left",
            "greatest(rightChild - id, 0) AS right",
            "impurityStats[0] + impurityStats[1] AS cover",
            "IF(leftChild < 0, coalesce(try_divide(impurityStats[1], cover), 0D), 0D) AS value",
            "greatest(split.featureIndex, 0) AS slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        )
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    roots = np.flatnonzero(table["id"].to_numpy() == 0)
    nodes = np.zeros(len(table), NODE_DTYPE)
    for name in table.column_names[2:]:
        nodes[name] = table[name].to_numpy()
    for side in ("left", "right"):
        nodes[side] += np.arange(len(nodes))
    nodes["value"] /= len(roots)
    return TreeEnsemble(0.0, roots, nodes)
