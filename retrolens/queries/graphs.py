"""Queries that fit causal graphs on the labelled dataset or evaluate them from stored bootstrap weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from retrolens.causal import effects
from retrolens.causal.lingam import BootstrapConfig
from retrolens.causal.priors import DRUG_VARIABLES, PriorKnowledge
from retrolens.causal.stability import (
    EDGE_KEY,
    IntervalRule,
    aggregate_edge_weights,
    get_graph_variables,
    evaluate_all_edges,
    get_possible_edges,
    select_stable_effects,
)
from retrolens.plans.causal import (
    estimate_bootstrap_effects,
    report_on_drug,
    fit_single_graph,
    write_effects,
)
from retrolens.queries.study import read_labelled_dataset
from retrolens.sources.files import write_csv
from retrolens.sources.tables import ParquetTables
from retrolens.workspace import checkpoint, make_temp_path

# Variable names of the outcome and the study drug in the stored graphs.
OUTCOME = "outcome"
GRAPH_DRUG = "exposure_ferrozane"


def edge_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return every possible edge per graph, flagging those forbidden by the minimal and tiered priors."""
    priors = {
        "forbidden_minimal": PriorKnowledge.minimal(OUTCOME),
        "forbidden_tiered": PriorKnowledge.tiered(OUTCOME),
    }
    edges_df = get_possible_edges(_load_edge_weights(spark, folder))
    return edges_df.withColumns(
        {name: prior.forbids_edge() for name, prior in priors.items()}
    )


def edge_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge's selection frequency, sign consistency and median effect across replicates."""
    return evaluate_all_edges(_load_edge_weights(spark, folder))


def edge_interval_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge's 95% bootstrap confidence interval and keep its effect only if the interval excludes 0."""
    return evaluate_all_edges(_load_edge_weights(spark, folder), IntervalRule()).drop(
        "median_effect"
    )


def all_effects_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all direct effects in each graph from most positive to most negative."""
    return effects.rank_effects(
        edge_stability(spark, folder).select(*EDGE_KEY, "pruned_effect")
    )


def effects_to_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each graph's variables by absolute direct effect on the outcome, and also write the ranking to CSV."""
    weights_df = aggregate_edge_weights(_load_edge_weights(spark, folder))
    stable_effects_df = select_stable_effects(
        weights_df, edges_where=col("target_feature") == OUTCOME
    )
    causes_df = checkpoint(
        effects.rank_causes(stable_effects_df, get_graph_variables(weights_df), OUTCOME)
    )
    write_csv(causes_df, f"{make_temp_path(spark, 'effects')}/effects_on_outcome.csv")
    return causes_df


def shared_parents(spark: SparkSession, folder: str) -> DataFrame:
    """For each drug, return the outcome's direct causes along with their effect on that drug."""
    weights_df = aggregate_edge_weights(_load_edge_weights(spark, folder))
    stable_effects_df = select_stable_effects(
        weights_df, edges_where=_targets_drug_or_outcome()
    )
    return effects.find_confounders(
        stable_effects_df, get_graph_variables(weights_df), OUTCOME
    )


def drug_only_parents(spark: SparkSession, folder: str) -> DataFrame:
    """For each drug, return its direct causes that have no direct effect on the outcome."""
    stable_effects_df = select_stable_effects(
        _load_edge_weights(spark, folder), edges_where=_targets_drug_or_outcome()
    )
    return effects.find_drug_only_parents(stable_effects_df, OUTCOME)


def outcome_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and indirect causes of the outcome, with their shortest path length to it."""
    return effects.find_ancestors(
        select_stable_effects(_load_edge_weights(spark, folder)), OUTCOME
    )


def drug_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all effects to CSV and build the study drug's report from that file."""
    path = f"{make_temp_path(spark, 'effects')}/all_effects.csv"
    write_effects(all_effects_ranked(spark, folder), path)
    return report_on_drug(spark, path, GRAPH_DRUG, OUTCOME)


def causal_graph_minimal(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a single graph on standardised data, assuming only that age is first in causal order and the label last."""
    return fit_single_graph(
        read_labelled_dataset(spark, folder),
        make_temp_path(spark, "graph"),
        PriorKnowledge.minimal("label"),
    )


def causal_graph_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a single graph in original units, assuming diagnoses precede drugs and both precede the label."""
    df = read_labelled_dataset(spark, folder)
    output_dir = make_temp_path(spark, "graph")
    return fit_single_graph(
        df, output_dir, PriorKnowledge.tiered("label"), standardise=False
    )


def causal_bootstrap_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit tiered graphs on ten bootstrap resamples and rank the effects that are stable across them."""
    df = read_labelled_dataset(spark, folder)
    output_dir = make_temp_path(spark, "effects")
    ranked_df = estimate_bootstrap_effects(
        df, output_dir, bootstrap=BootstrapConfig(replicates=10)
    )
    return ranked_df.select(
        "source_feature", "target_feature", "weights", "pruned_effect", "rank"
    )


def _load_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetTables(spark, folder)["edge_weights"]


def _targets_drug_or_outcome() -> Column:
    target = col("target_feature")
    return DRUG_VARIABLES.include(target) | (target == OUTCOME)
