"""Training data and its feature, key and label columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from retrolens.functions.columns import column
from retrolens.operators.blocks import estimate_num_partitions
from retrolens.operators.sampling import DEFAULT_SEED

# "balanced" gives both classes the same total weight; "ratio" weights each positive row by negatives / positives.
CLASS_WEIGHTS = (None, "balanced", "ratio")


@dataclass(frozen=True)
class TrainingSet:
    """Materialised training data with its column roles and row counts by fold and label.

    ``core_share`` is the fraction of the cluster available to this set while other sets are fitted concurrently.
    """

    rows: DataFrame
    features: Sequence[str]
    key: str
    label: str
    seed: int
    sizes: Mapping[tuple[int, int], int]
    core_share: float = 1.0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str = "row_id",
        label: str = "label",
        seed: int = DEFAULT_SEED,
    ) -> TrainingSet:
        """Build a training set, counting rows by fold and label. Cross-validation requires a ``fold`` column."""
        if "fold" not in df.columns:
            df = df.withColumn("fold", lit(0))
        counts = df.groupBy("fold", column(label).try_cast("double")).count().collect()
        if not counts or not features:
            raise ValueError("Training needs at least one row and one feature.")
        if any(value not in (0, 1) for _, value, _ in counts):
            raise ValueError(f"The label column {label!r} may only hold 0 and 1.")
        return cls(
            df,
            list(features),
            key,
            label,
            seed,
            {(fold, int(value)): size for fold, value, size in counts},
        )

    def folds(self) -> list[int]:
        """Return the non-empty folds in ascending order."""
        return sorted({fold for fold, _ in self.sizes})

    def without(self, fold: int | None) -> TrainingSet:
        """Return the training split with ``fold`` held out, or the full set if ``fold`` is None."""
        if fold is None:
            return self
        sizes = {
            fold_and_label: size
            for fold_and_label, size in self.sizes.items()
            if fold_and_label[0] != fold
        }
        return replace(self, rows=self.rows.filter(f"fold != {fold}"), sizes=sizes)

    def using(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy that uses only ``features`` as model inputs."""
        return replace(self, features=list(features))

    def sharing(self, core_share: float) -> TrainingSet:
        """Return a copy whose fits are allocated ``core_share`` of the cluster."""
        return replace(self, core_share=core_share)

    def cores(self) -> int:
        """Return the number of cores available to a fit on this set."""
        return math.ceil(
            self.core_share * self.rows.sparkSession.sparkContext.defaultParallelism
        )

    def spread(self, rows_per_task: int, num_cores: int | None = None) -> DataFrame:
        """Hash-partition the rows evenly by key, sized for ``num_cores`` (by default, the cluster's core count)."""
        return self.rows.repartition(
            estimate_num_partitions(self.rows, self.size(), rows_per_task, num_cores),
            column(self.key),
        )

    def seed_of(self, params: Mapping[str, Any]) -> int:
        """Return the model's ``random_state`` if set, otherwise the job seed."""
        return (
            self.seed if params.get("random_state") is None else params["random_state"]
        )

    def size(self, label: int | None = None) -> int:
        """Return the row count, optionally for a single label."""
        return sum(
            size for (_, value), size in self.sizes.items() if label in (None, value)
        )

    def class_weights(self, strategy: str | None) -> tuple[float, float]:
        """Return the weights for labels 0 and 1 under ``strategy``, one of ``CLASS_WEIGHTS``."""
        negatives, positives = self.size(0), self.size(1)
        if strategy is None or not (negatives and positives):
            return 1.0, 1.0
        if strategy == "ratio":
            return 1.0, negatives / positives
        return self.size() / (2 * negatives), self.size() / (2 * positives)
