"""Test that splits, folds, samples and resamples are exactly sized, unbiased and independent of partitioning."""

import math
from fractions import Fraction

import numpy as np
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.operators import ordering, sampling
from retrolens.queries import preparation
from tests.support import assert_rows


def cases(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "id", f"int(id >= {negatives}) AS label"
    )


def count_range(counts):
    return counts.max() - counts.min()


@pytest.mark.parametrize(
    "negatives, positives, share",
    [(7, 1, "0.2"), (11, 11, "0.2"), (0, 5, "0.2"), (63, 37, "0.07")],
)
def test_stratified_split_has_exact_sizes(spark, negatives, positives, share):
    df = cases(spark, negatives, positives)
    split = sampling.stratified_split(
        df, "id", test_size=float(share), folds=3
    ).toPandas()
    assert split.in_test.sum() == math.ceil(len(split) * Fraction(share))
    for _, group in split.groupby("label"):
        assert abs(group.in_test.sum() - len(group) * Fraction(share)) < 1
    assert (split.fold.isna() == split.in_test).all()
    assert count_range(split.fold.value_counts()) <= 1


def test_stratified_split_is_independent_of_id_order(spark, medium):
    split = preparation.stratified_split(spark, medium).toPandas().sort_values("row_id")
    assert (
        np.abs(split.in_test.to_numpy().reshape(10, -1).mean(axis=1) - 0.2).max() < 0.06
    )


def test_nested_folds_are_balanced_at_both_levels(spark):
    folds = sampling.assign_nested_folds(cases(spark, 68, 29), "id").toPandas()
    held_out = folds[folds.inner_fold.isna()]
    assert len(folds) == 5 * 97 and sorted(held_out.id) == list(range(97))
    for pdf, fold_col in [
        (held_out, "outer_fold"),
        *((group, "inner_fold") for _, group in folds.groupby("outer_fold")),
    ]:
        for subset in (pdf, pdf[pdf.label == 0], pdf[pdf.label == 1]):
            sizes = subset[fold_col].value_counts()
            assert sorted(sizes.index) == [1, 2, 3, 4, 5] and count_range(sizes) <= 1


def test_sample_per_class_keeps_all_rows_of_small_class(spark, small):
    flags = preparation.sample_per_class(spark, small).toPandas()
    for (max_per_class, _), group in flags.groupby(["max_per_class", "label"]):
        assert group.kept.sum() == min(max_per_class, len(group))


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, seed: sampling.stratified_split(df, "id", seed=seed),
        lambda df, seed: sampling.assign_nested_folds(df, "id", seed=seed),
        lambda df, seed: sampling.sample_per_class(df, "id", 20, seed=seed),
        lambda df, seed: sampling.with_bootstrap_draws(df, "id", 3, seed),
    ],
    ids=["split", "folds", "sample", "bootstrap"],
)
def test_sampling_depends_on_seed_not_partitioning(spark, choose):
    df = cases(spark, 150, 50)
    baseline = sorted(choose(df, 1).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert_rows(
            choose(df.repartition(5).sortWithinPartitions("id", ascending=False), 1),
            baseline,
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(choose(df, 2).collect()) != baseline


def test_labels_must_be_binary(spark):
    with pytest.raises(ValueError, match="0 to 1"):
        sampling.stratified_split(spark.range(3).selectExpr("id", "id AS label"), "id")


def test_resamples_are_full_sized_uniform_and_independent(spark, medium, monkeypatch):
    monkeypatch.setattr(sampling, "_ROWS_PER_DRAW_BUCKET", 100)
    resampled = preparation.bootstrap_resample(spark, medium).toPandas()
    draws = resampled.pivot(index="row_id", columns="replicate").to_numpy()
    assert draws.shape == (5000, 10) and (draws.sum(axis=0) == 5000).all()
    assert np.abs((draws == 0).mean(axis=0) - math.exp(-1)).max() < 2 / math.sqrt(5000)
    assert abs(draws.var() - 1) < 0.03
    assert np.abs(np.corrcoef(draws.T) - np.eye(10)).max() < 0.06


def test_bootstrap_draws_single_row_once_per_replicate(spark):
    assert_rows(
        sampling.with_bootstrap_draws(spark.range(1), "id", 3), [(0, [1, 1, 1])]
    )


def test_quantiles_match_numpy_with_ties_and_tiny_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(size=500),
        "tied": rng.integers(-1, 2, 301),
        "one": [4.0],
        None: [1.0, 2.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    probabilities = {"least": 0.0, "low": 0.05, "third": 0.333, "most": 1.0}
    counts_df = (
        create_local_df(spark, rows, "name string, value double")
        .groupBy("name", "value")
        .count()
    )
    quantiles_df = ordering.compute_exact_quantiles(
        counts_df.withColumnRenamed("count", "n"), ["name"], probabilities
    )
    expected = [
        (name, len(set(values)), *np.quantile(values, [*probabilities.values()]))
        for name, values in groups.items()
    ]
    assert_rows(quantiles_df, expected)
