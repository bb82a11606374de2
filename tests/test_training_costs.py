"""Tests that training optimizations reduce data passes and memory usage without changing results."""

import numpy as np
import pytest

from retrolens.models.boosting import fitting
from retrolens.models.families import boosted_trees, mllib
from retrolens.models.training_set import TrainingSet
from retrolens.models.tuning import ModelSpec, tune
from retrolens.operators.blocks import cached_blocks, pack_blocks
from retrolens.queries.training import rank_feature_importance


@pytest.fixture(scope="module")
def cases(spark):
    return spark.range(0, 240, 1, 2).selectExpr(
        "id AS row_id",
        "id % 17 AS age",
        "id % 7 AS visits",
        "int(id % 17 + id % 7 + id % 5 > 13) AS label",
    )


@pytest.fixture(scope="module")
def training(cases):
    return TrainingSet.of(
        cases.selectExpr("*", "int(row_id % 2) AS fold"), ["age", "visits"]
    )


def test_limits_concurrent_forest_fits_to_two_when_one_saturates_cores(
    training, monkeypatch
):
    original_fit = mllib.MllibFamily._pipeline
    active_fits = []
    concurrency_samples = []

    def fit_spy(*args, **kwargs):
        active_fits.append(None)
        concurrency_samples.append(len(active_fits))
        model = original_fit(*args, **kwargs)
        active_fits.pop()
        return model

    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr(mllib.RandomForest, "rows_worth_a_task", 15)
    monkeypatch.setattr(mllib.MllibFamily, "_pipeline", fit_spy)
    tuned = tune(
        training,
        ModelSpec(
            "forest", "random_forest", {"n_estimators": 3}, {"max_depth": [1, 2]}
        ),
        "accuracy",
    )
    assert len(concurrency_samples) == 5 and max(concurrency_samples) == 2
    assert [candidate.tested_rows for candidate in tuned.candidates] == [240, 240]


@pytest.fixture
def layouts(monkeypatch):
    """Record the (row_count, cores) pairs used to plan boosted-tree fits on a simulated eight-core cluster."""
    original_layout = fitting._layout
    recorded_args = set()

    def layout_spy(binned, row_count, slots, models, cores):
        recorded_args.add((row_count, cores))
        return original_layout(binned, row_count, slots, models, cores)

    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    monkeypatch.setattr(fitting, "_layout", layout_spy)
    return recorded_args


def test_boosted_tree_tuning_fits_best_model_without_extra_passes(
    training, monkeypatch
):
    spec = ModelSpec(
        "trees",
        "boosted_trees",
        {"n_estimators": 2, "subsample": 0.8},
        {"max_depth": [1, 2]},
    )
    baseline = tune(training, spec, "accuracy")
    original_aggregate = fitting._aggregate
    aggregate_calls = []
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr(boosted_trees, "_ROWS_WORTH_A_TASK", 120)
    monkeypatch.setattr(
        fitting,
        "_aggregate",
        lambda *args: aggregate_calls.append(None) or original_aggregate(*args),
    )
    tuned = tune(training, spec, "accuracy")
    assert len(aggregate_calls) == 4 and tuned.candidates == baseline.candidates
    assert (
        tuned.model.stages[-1].ensemble().nodes.tolist()
        == baseline.model.stages[-1].ensemble().nodes.tolist()
    )


def test_packed_blocks_compress_flags_and_counts_losslessly(spark):
    features_expr = "array(double(id % 2), double(id % 40), IF(id % 3 = 0, double('NaN'), id % 70 / 10), -0D)"
    features_df = spark.range(0, 5000, 1, 1).selectExpr(f"{features_expr} AS features")
    expected = np.array([row.features for row in features_df.collect()])
    packed_df = pack_blocks(features_df)
    with cached_blocks(packed_df) as blocks:
        assert (
            np.concatenate(
                [block_features for (block_features,) in blocks.collect()]
            ).tobytes()
            == expected.tobytes()
        )
    assert sum(len(row.block) for row in packed_df.collect()) < expected.nbytes / 4
