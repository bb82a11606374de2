"""Estimate and rank causal effects from a labelled dataset, and build drug reports from saved effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from retrolens.causal.effects import (
    RANKED_EFFECTS_SCHEMA,
    to_dot,
    build_drug_report,
    rank_causes,
    rank_effects,
)
from retrolens.causal.lingam import BootstrapConfig, fit_graphs
from retrolens.causal.priors import PriorKnowledge
from retrolens.causal.stability import (
    EDGE_KEY,
    PruningRule,
    StabilityRule,
    get_graph_variables,
    evaluate_all_edges,
)
from retrolens.functions.columns import (
    drop_by_prefix,
    get_numeric_columns,
    require_columns,
)
from retrolens.operators.dataset import with_row_ids
from retrolens.sources.files import read_csv, write_csv, write_report
from retrolens.workspace import checkpoint, run_concurrently


def select_causal_variables(
    dataset: DataFrame,
    key: str = "row_id",
    drop_prefixes: Sequence[str] = ("measurement_",),
) -> list[str]:
    """Return the numeric columns to use as graph variables.

    Lab values are excluded by default because too few rows have all of them.
    """
    return [
        name
        for name in get_numeric_columns(drop_by_prefix(dataset, drop_prefixes))
        if name != key
    ]


def fit_single_graph(
    dataset: DataFrame,
    output_folder: str,
    prior: PriorKnowledge,
    standardise: bool = True,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Fit one causal graph on the full dataset and write its edge weights in CSV and Graphviz DOT format."""
    weights = fit_graphs(
        dataset, variables or select_causal_variables(dataset), prior, None, standardise
    ).drop("replicate")
    run_concurrently(
        lambda: write_report(
            weights,
            f"{output_folder}/graph.csv",
            ["target_position", "source_position"],
        ),
        lambda: _write_dot_graph(weights, "weight", output_folder),
    )
    return weights


def estimate_bootstrap_effects(
    dataset: DataFrame,
    output_folder: str,
    outcome: str = "label",
    bootstrap: BootstrapConfig = BootstrapConfig(),
    rule: PruningRule = StabilityRule(),
    prior: PriorKnowledge | None = None,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Fit a graph per bootstrap resample, prune unstable edges, and write all effects and those on the outcome.

    Returns every edge with its per-replicate ``weights``, the rule's statistics, ``pruned_effect`` and ``rank``.
    """
    require_columns(dataset.columns, [outcome], "The dataset")
    variables = variables or select_causal_variables(dataset, bootstrap.key)
    if bootstrap.key not in dataset.columns:
        dataset = checkpoint(with_row_ids(dataset, bootstrap.key))
    weights = fit_graphs(
        dataset, variables, prior or PriorKnowledge.tiered(outcome), bootstrap
    )
    weights = weights.selectExpr("0L AS graph_id", "*")
    replicate_weights = expr(
        "sort_array(collect_list(struct(replicate, weight))).weight AS weights"
    )
    edge_samples = weights.groupBy(*EDGE_KEY).agg(replicate_weights)
    effects = checkpoint(
        rank_effects(edge_samples.join(evaluate_all_edges(weights, rule), EDGE_KEY))
    )
    causes = rank_causes(effects, get_graph_variables(effects), outcome)
    run_concurrently(
        lambda: write_effects(effects, f"{output_folder}/all_effects.csv"),
        lambda: write_report(
            effects.drop("weights"), f"{output_folder}/edge_statistics.csv", ["rank"]
        ),
        lambda: write_report(
            causes, f"{output_folder}/effects_on_outcome.csv", ["rank"]
        ),
        lambda: _write_dot_graph(effects, "pruned_effect", output_folder),
    )
    return effects


def _write_dot_graph(edges: DataFrame, weight_col: str, output_folder: str) -> None:
    to_dot(edges, weight_col).write.mode("overwrite").text(f"{output_folder}/graph.dot")


def write_effects(ranked_effects: DataFrame, path: str) -> None:
    """Write ranked effects to CSV with the schema that ``read_effects`` expects."""
    write_csv(ranked_effects.select(*EDGE_KEY, "pruned_effect", "rank"), path)


def read_effects(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved effects table, restoring empty names that the CSV reader parses as null."""
    return read_csv(spark, path, RANKED_EFFECTS_SCHEMA).fillna("")


def report_on_drug(
    spark: SparkSession, effects_path: str, drug: str, outcome: str
) -> DataFrame:
    """Report a drug's effects, its causes and the common causes it shares with the outcome."""
    return build_drug_report(read_effects(spark, effects_path), drug, outcome)
