"""Tests for distributed gradient boosting, including parity with a brute-force reference."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from retrolens.functions.columns import create_local_df
from retrolens.models.boosting import fitting, gradients
from retrolens.models.boosting.bins import fit_bins
from retrolens.models.boosting.booster import BoosterConfig
from retrolens.models.boosting.bundles import bundle_features
from retrolens.models.boosting.fitting import fit_boosters
from retrolens.models.boosting.splits import find_best_splits
from retrolens.operators.blocks import pack_blocks
from retrolens.workspace import checkpoint
from tests.support import pairwise_auc

NUM_ROWS = 600


@pytest.fixture(scope="module")
def sample():
    """Return features, labels and folds. The features are continuous, often missing, binary, constant and all missing."""
    rng = np.random.default_rng(3)
    age = rng.integers(0, 60, NUM_ROWS)
    lab = rng.normal(size=NUM_ROWS).round(1)
    flag = rng.integers(0, 2, NUM_ROWS)
    missing = rng.random(NUM_ROWS) < 0.3
    labels = (
        age / 20 + np.where(missing, 2, lab) * flag + rng.logistic(size=NUM_ROWS) > 2
    ).astype(int)
    values = np.column_stack(
        [
            age,
            np.where(missing, np.nan, lab),
            flag,
            np.ones(NUM_ROWS),
            np.full(NUM_ROWS, np.nan),
        ]
    )
    return values, labels, np.arange(NUM_ROWS) % 3


def fit(spark, sample, *boosters, partitions=1):
    values, labels, folds = sample
    rows = zip(values.tolist(), labels, folds, range(NUM_ROWS))
    df = create_local_df(
        spark, rows, "values array<double>, label int, fold int, id bigint"
    )
    hashed_df = df.repartition(partitions, "id").selectExpr(
        "* EXCEPT (id)", "xxhash64(id) AS row_hash"
    )
    return fit_boosters(checkpoint(pack_blocks(hashed_df)), NUM_ROWS, boosters)


def brute_force_margins(values, labels, booster):
    """Compute margins with exact greedy boosting, trying every threshold and both directions for missing values."""
    weights = np.take(booster.class_weights, labels)
    margins = np.full(len(labels), booster.base_margin)

    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + booster.reg_lambda)

    def grow_tree(mask, depth):
        splits = [
            (mask & ~right, mask & right)
            for missing_right in (False, True)
            for column in values.T
            for right in (
                (column > threshold) | (np.isnan(column) & missing_right)
                for threshold in np.unique(column)
            )
        ]
        valid_splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= booster.min_child_weight
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if depth and best_split and sum(map(node_score, best_split)) > node_score(mask):
            return sum(grow_tree(child, depth - 1) for child in best_split)
        return (
            mask
            * -booster.learning_rate
            * gradient[mask].sum()
            / (hessian[mask].sum() + booster.reg_lambda)
        )

    for _ in range(booster.n_estimators):
        probability = 1 / (1 + np.exp(-margins))
        gradient, hessian = weights * (probability - labels), weights * probability * (
            1 - probability
        )
        margins = margins + grow_tree(np.ones(len(labels), bool), booster.max_depth)
    return margins


@pytest.mark.parametrize("partitions", [1, 3])
def test_booster_matches_brute_force_reference(spark, sample, partitions):
    values, labels, folds = sample
    baseline = BoosterConfig(n_estimators=4, max_depth=3)
    tuned = replace(
        baseline,
        max_depth=2,
        reg_lambda=3.0,
        min_child_weight=20,
        class_weights=(1.0, 1.7),
        held_out_fold=1,
    )
    for booster, ensemble in zip(
        (baseline, tuned), fit(spark, sample, baseline, tuned, partitions=partitions)
    ):
        train_mask = folds != booster.held_out_fold
        expected = brute_force_margins(values[train_mask], labels[train_mask], booster)
        assert ensemble.output(values[train_mask]) == pytest.approx(expected, abs=1e-4)


def test_leaf_values_are_newton_steps_from_previous_margins(spark, sample):
    values, labels, folds = sample
    (ensemble,) = fit(
        spark,
        sample,
        BoosterConfig(n_estimators=12, max_depth=3, learning_rate=0.2, held_out_fold=0),
    )
    assert pairwise_auc(labels[folds == 0], ensemble.output(values[folds == 0])) > 0.7

    values = values[folds != 0]
    labels = labels[folds != 0]
    previous_margins = ensemble.first(11).output(values)
    steps = (ensemble.output(values) - previous_margins).round(9)
    probability = 1 / (1 + np.exp(-previous_margins))
    for step in np.unique(steps):
        p = probability[steps == step]
        y = labels[steps == step]
        assert step == pytest.approx(
            -0.2 * (p - y).sum() / ((p * (1 - p)).sum() + 1), abs=1e-5
        )


SUBSAMPLED_BOOSTER = BoosterConfig(
    n_estimators=9, max_depth=3, subsample=0.8, colsample_bytree=0.6
)


@pytest.fixture(scope="module")
def fitted_alone(spark, sample):
    return fit(spark, sample, replace(SUBSAMPLED_BOOSTER, n_estimators=5))[0]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_BYTES_WORTH_A_SHUFFLE": 0, "_ROW_MODELS_WORTH_A_TASK": 1},
        {"_BYTES_WORTH_A_SHUFFLE": 0, "_MOST_MODELS_AT_ONCE": 1},
    ],
    ids=["sums added directly", "sums shuffled", "models one by one"],
)
def test_fit_is_independent_of_partitioning(
    spark, sample, fitted_alone, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(fitting, name, value)
    _, ensemble = fit(
        spark,
        sample,
        BoosterConfig(n_estimators=2, max_depth=1),
        SUBSAMPLED_BOOSTER,
        partitions=3,
    )
    assert ensemble.first(5).nodes.tolist() == fitted_alone.nodes.tolist()
    assert ensemble.nodes["cover"][0] == pytest.approx(0.8 * NUM_ROWS / 4, rel=0.1)


def test_fit_tolerates_cache_eviction_on_every_pass(
    spark, sample, fitted_alone, monkeypatch
):
    original_aggregate = fitting._aggregate

    def unpersist_and_aggregate(*args):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return original_aggregate(*args)

    monkeypatch.setattr(fitting, "_aggregate", unpersist_and_aggregate)
    monkeypatch.setattr(fitting, "_TREES_PER_CHECKPOINT", 2)
    (ensemble,) = fit(
        spark, sample, replace(SUBSAMPLED_BOOSTER, n_estimators=5), partitions=2
    )
    assert ensemble.nodes.tolist() == fitted_alone.nodes.tolist()


def test_deep_tree_fits_training_data_with_more_than_256_bins(spark):
    values = np.arange(NUM_ROWS, dtype=float)[:, None]
    labels = (np.arange(NUM_ROWS) // 75 % 2).astype(int)
    booster = BoosterConfig(
        n_estimators=1, max_depth=9, min_child_weight=0, reg_lambda=0, max_bin=1024
    )
    (ensemble,) = fit(spark, (values, labels, labels), booster)
    assert ((ensemble.output(values) > 0) == labels).all()


def test_bins_are_equal_frequency_and_preserve_rare_flags(spark):
    df = spark.range(1000).selectExpr(
        "array(double(id), double(id = 7), 1D, double('NaN')) AS values"
    )
    continuous, flag, constant, missing = (
        edges.tolist() for edges in fit_bins(pack_blocks(df), max_bin=6).edges
    )
    assert (continuous, flag, constant, missing) == ([0, 249, 499, 749], [0], [], [])


def test_bundled_flags_share_one_code_and_preserve_per_feature_sums():
    rng = np.random.default_rng(1)
    binned = rng.integers(1, 3, (NUM_ROWS, 6)).astype(np.uint8)
    weights = rng.integers(1, 9, NUM_ROWS)
    codebook, codes = bundle_features(binned, np.arange(7) * 3, most_codes=64)
    assert len(codes) == 1
    assert [
        codebook.column(codes, slot).tolist() for slot in range(6)
    ] == binned.T.tolist()
    (sums,) = codebook.by_cell(np.bincount(codes[0], weights)[None], 18)
    assert (
        sums[2::3].tolist() == (weights @ (binned == 2)).tolist()
        and sums[:3].sum() == weights.sum()
    )


def test_input_partitions_are_coalesced_before_aggregation(
    spark, sample, fitted_alone, monkeypatch
):
    original_aggregate = fitting._aggregate
    partition_counts = []

    def record_partition_counts(blocks, num_partitions, step):
        partition_counts.append((blocks.getNumPartitions(), num_partitions))
        return original_aggregate(blocks, num_partitions, step)

    monkeypatch.setattr(fitting, "_aggregate", record_partition_counts)
    (ensemble,) = fit(
        spark, sample, replace(SUBSAMPLED_BOOSTER, n_estimators=5), partitions=8
    )
    assert (
        set(partition_counts) == {(2, 2)}
        and ensemble.nodes.tolist() == fitted_alone.nodes.tolist()
    )


def test_large_histograms_are_reduced_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.RDD.reduceByKeyLocally",
        lambda *_: pytest.fail("The sums were collected."),
    )
    values = np.random.default_rng(1).random((NUM_ROWS, 128))
    labels = (values[:, 5] > 0.5).astype(int)
    (ensemble,) = fit(
        spark,
        (values, labels, labels),
        BoosterConfig(n_estimators=1, max_depth=1),
        partitions=2,
    )
    assert ensemble.nodes["slot"][0] == 5


def test_largest_node_histogram_is_derived_by_subtraction(monkeypatch):
    is_rare = np.arange(NUM_ROWS) % 10 == 0
    boosters = [BoosterConfig(max_depth=2)]
    bin_offsets = np.array([0, 3])
    columns = (
        (1 + is_rare[:, None]).astype(np.uint8),
        is_rare.astype(int),
        np.zeros(NUM_ROWS, int),
        np.arange(NUM_ROWS),
    )
    (block,) = gradients.begin(dict(enumerate(boosters)), bin_offsets, [columns])
    block = gradients.with_roots(boosters, 0, 3, block)
    root = find_best_splits(boosters[0], 0, bin_offsets, block.roots[0])

    original_sigmoid = gradients.sigmoid
    row_counts = []
    monkeypatch.setattr(
        gradients,
        "sigmoid",
        lambda margins: row_counts.append(len(margins)) or original_sigmoid(margins),
    )
    ((_, histograms),) = gradients.compute_gradient_histograms(
        boosters, 0, {0: [root]}, 3, block
    )
    assert row_counts == [60]
    assert (histograms / gradients.GRADIENT_UNITS).tolist() == [
        [0, 270 + 135j, 0],
        [0, 0, -30 + 15j],
    ]


def test_row_hashes_are_stored_only_when_subsampling():
    columns = (
        np.ones((NUM_ROWS, 1), np.uint8),
        np.arange(NUM_ROWS) % 2,
        np.zeros(NUM_ROWS, int),
        np.arange(NUM_ROWS),
    )
    baseline_size, subsampled_size = (
        len(
            pickle.dumps(
                list(
                    gradients.begin(
                        dict(enumerate(boosters)), np.array([0, 2]), [columns]
                    )
                )
            )
        )
        for boosters in (
            [BoosterConfig(), BoosterConfig()],
            [BoosterConfig(), BoosterConfig(subsample=0.8)],
        )
    )
    assert subsampled_size - baseline_size >= 8 * NUM_ROWS


def test_cached_record_size_is_bounded_for_large_partitions(spark, monkeypatch):
    original_aggregate, sizes = fitting._aggregate, []

    def record_block_sizes(blocks, num_partitions, step):
        sizes.extend(blocks.map(cloudpickle.dumps).map(len).collect())
        return original_aggregate(blocks, num_partitions, step)

    monkeypatch.setattr(fitting, "_aggregate", record_block_sizes)
    df = spark.range(0, 400_000, 1, 2).selectExpr(
        "array(double(id % 2))", "int(id % 2)", "0", "xxhash64(id)"
    )
    booster = BoosterConfig(n_estimators=1, max_depth=1, subsample=0.5)
    (ensemble,) = fit_boosters(
        pack_blocks(df.toDF("values", "label", "fold", "row_hash")), 400_000, [booster]
    )
    assert max(sizes) < 1 << 20
    assert ensemble.nodes["cover"][0] == pytest.approx(0.5 * 400_000 / 4, rel=0.01)
