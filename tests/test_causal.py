"""Tests for causal discovery against a single-machine reference and synthetic ground truth, and for edge pruning."""

import numpy as np
import pandas as pd
import pytest

from retrolens.causal import effects
from retrolens.causal.lingam import BootstrapConfig, fit_graphs
from retrolens.causal.priors import PriorKnowledge
from retrolens.causal.stability import (
    IntervalRule,
    StabilityRule,
    get_graph_variables,
    select_stable_effects,
)
from retrolens.functions.columns import create_local_df
from retrolens.operators.sampling import with_bootstrap_draws
from retrolens.plans.causal import estimate_bootstrap_effects, select_causal_variables
from retrolens.queries import graphs
from retrolens.queries.study import read_labelled_dataset
from retrolens.sources.schemas import get_schema_ddl
from tests.support import assert_rows

EFFECTS_SCHEMA = "graph_id bigint, source_feature string, target_feature string, pruned_effect double"


def standardised(values):
    return (values - values.mean(axis=0)) / values.std(axis=0, ddof=0)


def reference_direct_lingam(pdf, prior):
    """Run DirectLiNGAM as published, residualising the data at every step. Return rows in the ``fit_graphs`` format."""

    def entropy(values):
        u = standardised(values)
        return (
            -79.047 * (np.log(np.cosh(u)).mean() - 0.37457) ** 2
            - 7.4129 * (u * np.exp(-(u**2) / 2)).mean() ** 2
        )

    def residual(x, regressor):
        return standardised(x) - np.corrcoef(x, regressor)[0, 1] * standardised(
            regressor
        )

    def likelihood_ratio(x, y):
        return (
            entropy(y) + entropy(residual(x, y)) - entropy(x) - entropy(residual(y, x))
        )

    def exogeneity_penalty(name):
        others = (values for other, values in remaining.items() if other != name)
        return sum(
            min(0, likelihood_ratio(remaining[name], values)) ** 2 for values in others
        )

    remaining, order = {name: pdf[name].to_numpy(float) for name in pdf}, []
    while remaining:
        candidates = [
            a
            for a in remaining
            if not any(prior.forbids(a, b) for b in remaining if b != a)
        ]
        order.append(min(candidates, key=exogeneity_penalty))
        exogenous = remaining.pop(order[-1])
        remaining = {
            name: residual(values, exogenous) for name, values in remaining.items()
        }
    rows = []
    for target_idx, target in enumerate(order):
        coefficients = np.linalg.lstsq(
            pdf[order[:target_idx]].assign(intercept=1.0), pdf[target]
        )[0][:-1]
        weights = np.pad(coefficients, (0, len(order) - target_idx))
        rows += [
            (source, target, source_idx + 1, target_idx + 1, weights[source_idx])
            for source_idx, source in enumerate(order)
        ]
    return [row for row in rows if row[0] != row[1]]


@pytest.fixture(scope="module")
def complete_cases(spark, medium):
    variables = select_causal_variables(read_labelled_dataset(spark, medium))
    pdf = (
        pd.read_parquet(f"{medium}/labelled_dataset.parquet")
        .set_index("row_id")[variables]
        .dropna()
    )
    return pdf.loc[:, pdf.nunique() > 1]


def test_minimal_graph_matches_reference(spark, medium, complete_cases):
    expected = reference_direct_lingam(
        standardised(complete_cases), PriorKnowledge.minimal("label")
    )
    assert_rows(graphs.causal_graph_minimal(spark, medium), expected)


def test_tiered_graph_matches_reference(spark, medium, complete_cases):
    assert_rows(
        graphs.causal_graph_tiered(spark, medium),
        reference_direct_lingam(complete_cases, PriorKnowledge.tiered("label")),
    )


def test_weighted_bootstrap_matches_explicit_resampling(spark, complete_cases):
    pdf = complete_cases.iloc[:800, :7]
    df = spark.createDataFrame(pdf.reset_index())
    draws = np.array(
        [
            row.draws
            for row in sorted(with_bootstrap_draws(df, "row_id", 3, seed=4).collect())
        ]
    )
    resamples = [
        standardised(pdf).loc[pdf.index.sort_values().repeat(counts)]
        for counts in draws.T
    ]
    expected = [
        (replicate, *row)
        for replicate, resample in enumerate(resamples)
        for row in reference_direct_lingam(resample, PriorKnowledge())
    ]
    assert_rows(
        fit_graphs(df, list(pdf), bootstrap=BootstrapConfig(3, seed=4)), expected
    )


def test_recovers_synthetic_causal_chain(spark):
    noise = np.random.default_rng(0).uniform(-1, 1, (3, 5000))
    pdf = pd.DataFrame(
        {
            "z": -3 * noise[0] - 1.5 * noise[1] + noise[2],
            "y": 2 * noise[0] + noise[1],
            "x": noise[0],
        }
    )
    graph_df = fit_graphs(
        spark.createDataFrame(pdf.assign(constant=0.1)),
        [*pdf, "constant"],
        standardise=False,
    )
    strong_edges = {
        row[1:3]: row.weight for row in graph_df.where("abs(weight) > 0.1").collect()
    }
    assert strong_edges == pytest.approx({("x", "y"): 2.0, ("y", "z"): -1.5}, abs=0.05)


def test_collinear_and_rare_variables_give_finite_weights(spark):
    variables = ["id % 7 AS a", "2 * (id % 7) AS b", "int(id = 3) AS c", "id % 3 AS d"]
    df = spark.range(40).selectExpr("id AS row_id", *variables)
    weights = (
        fit_graphs(df, list("abcd"), bootstrap=BootstrapConfig(8)).toPandas().weight
    )
    assert len(weights) == 8 * 12 and weights.abs().max() < 10


def test_supports_special_characters_in_variable_names(spark, tmp_path):
    names = ["exposure_2.5 MG", "condition_`a`, b", "label"]
    df = spark.range(60).selectExpr("id % 2", "id % 3", "int(id % 6 > 3)").toDF(*names)
    ranked_df = estimate_bootstrap_effects(
        df, str(tmp_path), bootstrap=BootstrapConfig(2)
    )
    assert {row.source_feature for row in ranked_df.collect()} == set(names)


def test_bootstrap_recovers_known_risk_factors(spark, medium):
    edges = (
        graphs.causal_bootstrap_effects(spark, medium).toPandas().sort_values("rank")
    )
    causes = (
        edges[edges.target_feature == "label"].set_index("source_feature").pruned_effect
    )
    assert (
        causes[["exposure_loravide", "condition_nephrodrosis"]].between(0.1, 0.35).all()
    )
    assert edges.pruned_effect.is_monotonic_decreasing
    for weights, effect in zip(edges.weights, edges.pruned_effect):
        strong_weights = weights[np.abs(weights) >= 0.02]
        is_stable = (
            len(strong_weights) >= 8
            and max((strong_weights > 0).mean(), (strong_weights < 0).mean()) >= 0.8
        )
        assert len(weights) == 10 and effect == (np.median(weights) if is_stable else 0)


def test_tiered_prior_constraints_can_be_disabled():
    edges = [
        ("visits", "age_at_outcome"),
        ("y", "exposure_a"),
        ("exposure_a", "condition_b"),
        ("y", "visits"),
    ]

    def get_forbidden_mask(prior):
        return [prior.forbids(*edge) for edge in edges]

    assert get_forbidden_mask(PriorKnowledge.tiered("y")) == [True, True, True, False]
    assert get_forbidden_mask(PriorKnowledge.tiered("y", outcome_comes_last=False)) == [
        True,
        False,
        True,
        False,
    ]
    assert get_forbidden_mask(
        PriorKnowledge.tiered("y", drugs_follow_conditions=False)
    ) == [True, True, False, False]
    assert get_forbidden_mask(PriorKnowledge.minimal("y")) == [True, True, False, True]


@pytest.mark.parametrize(
    "rule, kept",
    [
        (StabilityRule(), {"always", "at_the_limit", "two_zeros"}),
        (StabilityRule(min_weight=0.1, min_frequency=1.0), {"always"}),
        (IntervalRule(), {"always", "at_the_limit", "too_weak"}),
    ],
)
def test_pruning_boundary_conditions(spark, rule, kept):
    samples = {
        "always": [0.5] * 41,
        "at_the_limit": [-0.02] * 41,
        "too_weak": [0.019] * 41,
        "flipping": [0.5, -0.5] * 20,
        "two_zeros": [0.5] * 39,
    }
    rows = [
        (1, replicate, name, "y", weight)
        for name in samples
        for replicate, weight in enumerate(samples[name])
    ]
    weights_df = create_local_df(spark, rows, get_schema_ddl("edge_weights"))
    assert {
        row.source_feature for row in select_stable_effects(weights_df, rule).collect()
    } == kept


def test_find_ancestors_handles_cycles_and_uses_shortest_paths(spark):
    edges = ["ay", "ba", "cb", "dc", "ed", "ae", "yb", "ca", "aa", "xz"]
    rows = [
        *((1, *edge, 0.5) for edge in edges),
        (1, "q", "y", 0.0),
        (2, "b", "a", 0.5),
    ]
    ancestors_df = effects.find_ancestors(
        create_local_df(spark, rows, EFFECTS_SCHEMA), "y"
    )
    assert_rows(
        ancestors_df, [(1, "a", 1), (1, "b", 2), (1, "c", 2), (1, "d", 3), (1, "e", 4)]
    )


def test_drop_zeros_excludes_zero_effects(spark):
    effects_df = create_local_df(
        spark,
        [(1, "a", "y", 0.0), (1, "b", "y", -0.5), (1, "c", "y", 0.25)],
        EFFECTS_SCHEMA,
    )
    assert_rows(
        effects.rank_effects(effects_df, drop_zeros=True).select(
            "source_feature", "rank"
        ),
        [("c", 1), ("b", 2)],
    )
    causes_df = effects.rank_causes(
        effects_df, get_graph_variables(effects_df), "y", drop_zeros=True
    )
    assert_rows(causes_df.select("feature", "rank"), [("b", 1), ("c", 2)])


def test_to_dot_omits_zero_edges_and_escapes_names(spark):
    rows = [(1, 'say "b"', "y", -0.5), (1, "a\\", "y", 0.256), (1, "c", "y", 0.0)]
    lines = (
        effects.to_dot(create_local_df(spark, rows, EFFECTS_SCHEMA))
        .first()
        .dot.splitlines()
    )
    assert lines == [
        "digraph {",
        r'  "a\\" -> "y" [label="0.26"];',
        r'  "say \"b\"" -> "y" [label="-0.50"];',
        "}",
    ]
