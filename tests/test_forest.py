"""Test the random forest for large datasets against a brute-force reference and as a pipeline stage."""

import weakref

import numpy as np
import pytest
from pyspark import RDD
from retrolens.models.families import mllib
from retrolens.models.forest import ForestConfig, _compute_label_histograms, fit_forest
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec
from retrolens.operators.blocks import pack_blocks

SPEC = ModelSpec(
    "forest",
    "random_forest",
    {"n_estimators": 100, "max_depth": 3, "class_weight": "balanced"},
)


@pytest.fixture(scope="module")
def training(spark):
    feature_exprs = (
        "id % 17 AS age",
        "id % 7 AS visits",
        "id % 2 AS flag",
        "1 AS constant",
    )
    label_expr = "int(id % 17 + id % 7 + pmod(hash(id), 9) > 17) AS label"
    df = spark.range(0, 900, 1, 3).selectExpr(
        "id AS row_id", *feature_exprs, label_expr
    )
    return TrainingSet.of(df, ["age", "visits", "flag", "constant"])


@pytest.fixture(scope="module")
def model(training):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mllib, "_MOST_CACHED_ROW_TREES", 0)
        return SPEC.fit(training)


def brute_force_tree(config, tree_index, values, labels, row_hashes):
    """Return per-row probabilities from a tree that tries every threshold of each node's sampled features."""
    bootstrap_counts = config.copies(tree_index, row_hashes)
    weights = bootstrap_counts * np.take(config.class_weights, labels)

    def positive_rate(mask):
        return np.average(labels[mask], weights=weights[mask])

    def gini_impurity(*masks):
        return round(
            sum(
                2
                * positive_rate(mask)
                * (1 - positive_rate(mask))
                * weights[mask].sum()
                for mask in masks
            ),
            8,
        )

    def build_leaves(mask, level, node_index):
        columns = (
            values.T[config.drawn_slots(tree_index, level)[node_index]]
            if level < config.depth
            else []
        )
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in columns
            for threshold in np.unique(column)
        ]
        valid_splits = [
            split
            for split in splits
            if min(bootstrap_counts[child].sum() for child in split)
            >= config.least_leaf_rows
        ]
        best_split = min(
            valid_splits, key=lambda split: gini_impurity(*split), default=None
        )
        if not best_split or gini_impurity(*best_split) >= gini_impurity(mask):
            return [mask]
        leaves = build_leaves(best_split[0], level + 1, 2 * node_index) + build_leaves(
            best_split[1], level + 1, 2 * node_index + 1
        )
        return (
            leaves
            if len({positive_rate(leaf) > 0.5 for leaf in leaves}) > 1
            else [mask]
        )

    return sum(
        leaf * positive_rate(leaf)
        for leaf in build_leaves(np.ones(len(labels), bool), 0, 0)
    )


def test_forest_matches_mean_of_brute_force_trees(training):
    features_expr = (
        f"CAST(array({', '.join(training.features)}) AS array<double>) AS features"
    )
    df = training.rows.selectExpr(
        features_expr, "label", "fold", "xxhash64(row_id) AS row_hash"
    )
    config = ForestConfig(
        4, 8, 4, 2, least_leaf_rows=3, class_weights=(0.75, 1.5), seed=5
    )
    pdf = df.toPandas()
    columns = np.stack(pdf.features), pdf.label.to_numpy(), pdf.row_hash.to_numpy()
    expected = np.mean(
        [brute_force_tree(config, tree_index, *columns) for tree_index in range(4)],
        axis=0,
    )
    assert fit_forest(pack_blocks(df), config).output(columns[0]) == pytest.approx(
        expected
    )


def test_bootstrap_samples_are_independent_across_trees():
    row_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    bootstrap_counts = np.array(
        [
            ForestConfig(3, 1, 1, 1).copies(tree_index, row_hashes)
            for tree_index in range(3)
        ]
    )
    assert bootstrap_counts.mean(axis=1) == pytest.approx(1, abs=0.01) and np.cov(
        bootstrap_counts
    ) == pytest.approx(np.eye(3), abs=0.02)


def test_half_core_share_limits_tasks_without_changing_forest(
    training, model, monkeypatch
):
    reduce_by_key = RDD.reduceByKey
    partition_counts = []

    def spy_reduce_by_key(rdd, *args):
        partition_counts.append(rdd.getNumPartitions())
        return reduce_by_key(rdd, *args)

    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    monkeypatch.setattr(mllib, "_MOST_CACHED_ROW_TREES", 0)
    monkeypatch.setattr(mllib.RandomForest, "rows_worth_a_task", 100)
    half_core_model = SPEC.fit(training.sharing(1 / 2))
    assert partition_counts == [2, 2, 2]
    assert (
        half_core_model.stages[-1].ensemble().nodes.tolist()
        == model.stages[-1].ensemble().nodes.tolist()
    )


@pytest.mark.parametrize(
    "highest", [(1, 2, 2, 32, 32), (2, 255, 255, 255, 7), (2, 1, 300, 1000, 2)]
)
def test_label_histograms_are_exact_without_keeping_all_blocks_in_memory(highest):
    config = ForestConfig(1, 1, 5, 5, max_bin=max(highest))
    rng = np.random.default_rng(1)
    block_refs = []
    expected = np.zeros((5, 1, 2, config.max_bin + 1), int)

    def generate_blocks():
        for label in (0, 1, 1, 0):
            assert sum(ref() is not None for ref in block_refs) <= 1
            binned = rng.integers(1, highest, (500, 5), endpoint=True).T.astype(
                np.min_scalar_type(max(highest))
            )
            row_hashes = rng.integers(-(2**63), 2**63, 500)
            for draw_index, slot in enumerate(config.drawn_slots(0, 0)[0]):
                np.add.at(
                    expected[draw_index, 0, label],
                    binned[slot],
                    config.copies(0, row_hashes),
                )
            block_refs.append(weakref.ref(binned))
            yield binned, label, row_hashes

    ((_, counts),) = _compute_label_histograms(config, [[]], generate_blocks())
    assert counts.tolist() == expected.tolist()
