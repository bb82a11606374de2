"""Tests that feature attributions and importances match their mathematical definitions."""

import hashlib
import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from retrolens.queries import explanation
from retrolens.queries.study import DRUG_FEATURE, read_labelled_dataset
from tests.support import pairwise_auc


def brute_force_shapley(value_fn, num_players):
    """Compute exact Shapley values by summing each player's weighted marginal contribution over all coalitions."""
    value_fn = cache(value_fn)
    return np.array(
        [
            sum(
                (
                    value_fn(frozenset({*coalition, player}))
                    - value_fn(frozenset(coalition))
                )
                / (num_players * math.comb(num_players - 1, size))
                for size in range(num_players)
                for coalition in combinations(set(range(num_players)) - {player}, size)
            )
            for player in range(num_players)
        ]
    )


def predict_risk(model, pdf):
    terms = (
        weight * pdf[list(names)].fillna(0).prod(axis=1)
        for names, weight in model.terms.items()
    )
    return 1 / (1 + np.exp(-model.intercept - sum(terms)))


def test_stored_tree_attributions_reconstruct_held_out_predictions(spark, small):
    per_row = explanation.tree_attributions(spark, small).toPandas().groupby("row_id")
    margins = per_row.attribution.sum() + per_row.base_value.first()
    assert len(per_row) == 100 and np.allclose(
        1 / (1 + np.exp(-margins)), per_row.y_prob.first()
    )


def test_attribution_profile_identifies_harmful_drug(spark, medium):
    profile = explanation.attribution_profile(spark, medium).toPandas()
    assert set(profile.groupby("feature").cases.sum()) == {1000}
    unexposed, exposed = (
        profile[profile.feature == DRUG_FEATURE]
        .sort_values("min_value")
        .mean_attribution
    )
    assert unexposed < 0 < exposed


def test_permutation_importance_approximates_expected_auc_drop(spark, medium):
    pdf = pd.read_parquet(f"{medium}/labelled_dataset.parquet")
    rng = np.random.default_rng(0)

    def auc(**permuted_columns):
        return pairwise_auc(
            pdf.label,
            predict_risk(explanation.RISK_MODEL, pdf.assign(**permuted_columns)),
        )

    importances = explanation.permutation_importance(spark, medium).collect()
    for row in importances:
        expected = auc() - np.mean(
            [auc(**{row.feature: rng.permutation(pdf[row.feature])}) for _ in range(5)]
        )
        assert row.baseline_auc == pytest.approx(auc(), abs=1e-4)
        assert len(row.drops) == 10 and row.importance == pytest.approx(
            expected, abs=0.008
        )
    assert {row.feature: row.drops for row in importances}["exposure_tembrazane"] == [
        0.0
    ] * 10
