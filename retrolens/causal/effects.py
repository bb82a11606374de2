"""Queries on an effect table with columns ``graph_id, source_feature, target_feature, pruned_effect``.

Zero effects may be omitted from the table unless a function states otherwise. Ranks are computed per graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    desc,
    expr,
    format_string,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from retrolens.causal.priors import DRUG_PREFIX
from retrolens.causal.stability import EDGE_KEY
from retrolens.operators.ordering import with_rank
from retrolens.workspace import checkpoint

RANKED_EFFECTS_SCHEMA = "graph_id bigint, source_feature string, target_feature string, pruned_effect double, rank int"

_VARIABLE_KEY = ["graph_id", "feature"]


def rank_effects(effects: DataFrame, drop_zeros: bool = False) -> DataFrame:
    """Add a ``rank`` column ordered by signed effect, descending."""
    if drop_zeros:
        effects = effects.filter("pruned_effect != 0")
    return with_rank(
        effects, ["graph_id"], desc("pruned_effect"), "source_feature", "target_feature"
    )


def get_incoming_effects(
    effects: DataFrame, target: str, effect_col: str = "pruned_effect"
) -> DataFrame:
    """Return ``graph_id, feature`` and each feature's effect on ``target``, aliased as ``effect_col``."""
    incoming = effects.filter(col("target_feature") == target)
    return incoming.selectExpr(
        "graph_id", "source_feature AS feature", f"pruned_effect AS {effect_col}"
    )


def get_outgoing_effects(
    effects: DataFrame, source: str, effect_col: str = "pruned_effect"
) -> DataFrame:
    """Return ``graph_id, feature`` and the effect of ``source`` on each feature, aliased as ``effect_col``."""
    outgoing = effects.filter(col("source_feature") == source)
    return outgoing.selectExpr(
        "graph_id", "target_feature AS feature", f"pruned_effect AS {effect_col}"
    )


def rank_causes(
    effects: DataFrame, variables: DataFrame, target: str, drop_zeros: bool = False
) -> DataFrame:
    """Rank the other ``variables`` by their absolute effect on ``target``, in each graph that contains it."""
    causes = get_incoming_effects(effects, target).filter("pruned_effect != 0")
    if not drop_zeros:
        is_target = col("feature") == target
        candidates = variables.filter(~is_target).join(
            variables.filter(is_target), "graph_id", "left_semi"
        )
        causes = candidates.join(causes, _VARIABLE_KEY, "left").fillna(
            {"pruned_effect": 0.0}
        )
    scored = causes.withColumn("rank_score", F.abs("pruned_effect"))
    return with_rank(scored, ["graph_id"], desc("rank_score"), "feature")


def find_confounders(
    effects: DataFrame, variables: DataFrame, outcome: str
) -> DataFrame:
    """Return candidate confounders per drug: the outcome's direct causes and their effect on that drug."""
    drugs = variables.filter(col("feature").startswith(DRUG_PREFIX)).withColumnRenamed(
        "feature", "drug"
    )
    candidates = (
        _get_outcome_parents(effects, outcome)
        .join(drugs, "graph_id")
        .filter("feature != drug")
        .join(_get_drug_parents(effects), ["graph_id", "drug", "feature"], "left")
        .selectExpr(
            "graph_id",
            "drug",
            "feature",
            "coalesce(to_drug, 0D) AS to_drug",
            "to_outcome",
        )
        .selectExpr(
            "*", "abs(to_drug) AS abs_to_drug", "abs(to_outcome) AS abs_to_outcome"
        )
    )
    return with_rank(
        candidates, ["graph_id", "drug"], desc("abs_to_outcome"), "feature"
    )


def find_drug_only_parents(effects: DataFrame, outcome: str) -> DataFrame:
    """Return each drug's direct causes that have no direct effect on the outcome."""
    drug_only = _get_drug_parents(effects).join(
        _get_outcome_parents(effects, outcome), _VARIABLE_KEY, "left_anti"
    )
    scored = drug_only.selectExpr(
        "graph_id", "drug", "feature", "to_drug", "abs(to_drug) AS abs_to_drug"
    )
    return with_rank(scored, ["graph_id", "drug"], desc("abs_to_drug"), "feature")


def _get_outcome_parents(effects: DataFrame, outcome: str) -> DataFrame:
    return get_incoming_effects(effects, outcome, "to_outcome").filter(
        "to_outcome != 0"
    )


def _get_drug_parents(effects: DataFrame) -> DataFrame:
    incoming = effects.filter(col("target_feature").startswith(DRUG_PREFIX)).filter(
        "pruned_effect != 0"
    )
    return incoming.selectExpr(
        "graph_id",
        "target_feature AS drug",
        "source_feature AS feature",
        "pruned_effect AS to_drug",
    )


def find_ancestors(effects: DataFrame, target: str) -> DataFrame:
    """Return ``graph_id, feature, hops`` for every variable with a path of non-zero effects to ``target``.

    Runs a breadth-first search over all graphs at once, one hop per iteration, until no new variables are found.
    """
    edges = checkpoint(
        effects.filter(
            (col("pruned_effect") != 0) & (col("source_feature") != target)
        ).select(*EDGE_KEY)
    )
    source_exprs = ["graph_id", "source_feature AS feature"]
    levels = [
        edges.filter(col("target_feature") == target).selectExpr(
            *source_exprs, "1 AS hops"
        )
    ]
    while True:
        visited = reduce(DataFrame.union, levels)
        frontier = levels[-1].selectExpr("graph_id", "feature AS target_feature")
        parents = edges.join(frontier, ["graph_id", "target_feature"], "left_semi")
        hops = len(levels) + 1
        grouped = (
            parents.selectExpr(*source_exprs, f"{hops} AS hops")
            .union(visited)
            .groupBy(*_VARIABLE_KEY)
        )
        next_level = checkpoint(
            grouped.agg(F.min("hops").alias("hops")).filter(col("hops") == hops)
        )
        if next_level.isEmpty():
            return visited
        levels.append(next_level)


def build_drug_report(effects: DataFrame, drug: str, outcome: str) -> DataFrame:
    """Build a report with five ranked sections for one drug. ``effects`` must include zero effects.

    ``from_drug`` and ``into_drug`` list every other variable. ``into_outcome`` lists the outcome's
    causes, ``shared`` adds their ``drug_effect``, and ``drug_only`` lists the drug's remaining causes.
    """
    source = col("source_feature")
    target = col("target_feature")
    roles = {
        "from_drug": (source == drug, target),
        "into_drug": (target == drug, source),
        "into_outcome": (target == outcome, source),
    }
    role_structs = [
        when(condition, struct(feature.alias("feature"), lit(role).alias("role")))
        for role, (condition, feature) in roles.items()
    ]
    matching_graphs = effects.filter((source == drug) & (target == outcome)).select(
        "graph_id"
    )
    per_feature = (
        effects.filter((source == drug) | target.isin(drug, outcome))
        .select(
            "graph_id", "pruned_effect", inline(array_compact(array(*role_structs)))
        )
        .groupBy(*_VARIABLE_KEY)
        .agg(
            *(
                expr(f"max(IF(role = '{role}', pruned_effect, NULL)) AS {role}")
                for role in roles
            )
        )
        .join(matching_graphs, "graph_id", "left_semi")
    )
    # Section name -> SQL expressions for (filter predicate, effect, effect on the drug, rank score).
    sections = {
        "from_drug": ("from_drug IS NOT NULL", "from_drug", "NULL", "from_drug"),
        "into_drug": ("into_drug IS NOT NULL", "into_drug", "NULL", "into_drug"),
        "into_outcome": ("into_outcome != 0", "into_outcome", "NULL", "into_outcome"),
        "shared": (
            "into_outcome != 0 AND into_drug IS NOT NULL",
            "into_outcome",
            "into_drug",
            "abs(into_outcome)",
        ),
        "drug_only": (
            "into_drug != 0 AND coalesce(into_outcome, 0) = 0",
            "into_drug",
            "NULL",
            "abs(into_drug)",
        ),
    }
    section_structs = ", ".join(
        f"struct('{name}' AS section, {predicate} AS listed, {effect} AS effect, "
        f"double({drug_effect}) AS drug_effect, {score} AS score)"
        for name, (predicate, effect, drug_effect, score) in sections.items()
    )
    report_rows = per_feature.selectExpr(
        *_VARIABLE_KEY, f"inline(array({section_structs}))"
    ).filter("listed")
    ranked = with_rank(report_rows, ["graph_id", "section"], desc("score"), "feature")
    return ranked.select(
        "graph_id", "section", "feature", "effect", "drug_effect", "rank"
    )


def to_dot(edges: DataFrame, weight_col: str = "pruned_effect") -> DataFrame:
    """Render the non-zero edges of a single graph as one row of Graphviz DOT text."""
    escaped_nodes = (
        regexp_replace(name, r'["\\]', r"\\$0")
        for name in ("source_feature", "target_feature")
    )
    edge_line = format_string(
        '  "%s" -> "%s" [label="%.2f"];\n', *escaped_nodes, weight_col
    )
    edge_lines = array_join(sort_array(collect_list(edge_line)), "")
    return edges.filter(col(weight_col) != 0).agg(
        format_string("digraph {\n%s}", edge_lines).alias("dot")
    )
