"""Concept name lookups for concept id values and feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, concat_ws, count, explode, when

from retrolens.functions.columns import create_local_df
from retrolens.functions.scalars import ascii_lower, sanitize_name
from retrolens.operators.features import ConceptLists
from retrolens.operators.lookback import FEATURE_DOMAINS, get_clinical_events
from retrolens.operators.skew import broadcast_if_small, is_broadcastable
from retrolens.sources.tables import Tables
from retrolens.workspace import checkpoint


class ConceptNameLookup:
    """Looks up concept names while avoiding a shuffle of events on concept id, which is heavily skewed.

    A small concept table is broadcast. A large one is first filtered to the ids in use, and falls back
    to a shuffle join only if it is still too large to broadcast.
    """

    def __init__(self, concept: DataFrame) -> None:
        self._names = concept.selectExpr(
            "concept_id AS _concept_id", "concept_name AS _concept_name"
        )
        self._small = is_broadcastable(self._names)

    def add(
        self,
        df: DataFrame,
        id_columns: Sequence[str],
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``<column>_name`` for each id column. ``source_df`` is a cheaper DataFrame to scan for the ids in use."""
        if not id_columns:
            return df
        lookup = self._names_for(df if source_df is None else source_df, id_columns)
        for id_column in id_columns:
            joined = df.join(lookup, col(id_column) == col("_concept_id"), "left")
            df = joined.withColumnRenamed("_concept_name", f"{id_column}_name").drop(
                "_concept_id"
            )
        return df

    def _names_for(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        if self._small:
            return broadcast(self._names)
        used_ids = df.select(
            explode(array(*id_columns)).alias("_concept_id")
        ).distinct()
        return broadcast_if_small(
            checkpoint(self._names.join(used_ids, "_concept_id", "left_semi"))
        )


def with_demographic_names(df: DataFrame, concept: DataFrame) -> DataFrame:
    """Replace the gender and race concept ids with their names, placed right after the first column."""
    demographics = [
        name for name in ("gender", "race") if f"{name}_concept_id" in df.columns
    ]
    id_columns = [f"{name}_concept_id" for name in demographics]
    first_col, *other_cols = (name for name in df.columns if name not in id_columns)
    enriched = ConceptNameLookup(concept).add(df, id_columns)
    return enriched.select(
        first_col,
        *(col(f"{name}_concept_id_name").alias(name) for name in demographics),
        *other_cols,
    )


def get_feature_concepts(tables: Tables) -> DataFrame:
    """Return the distinct ``domain, concept_id`` pairs that are candidate features."""
    return (
        get_clinical_events(tables, FEATURE_DOMAINS)
        .select("domain", "concept_id")
        .distinct()
    )


def build_feature_names(features: DataFrame, concept: DataFrame) -> DataFrame:
    """Build ``feature, concept_id, readable_name, safe_name`` from distinct ``domain, concept_id`` rows.

    Spark resolves columns case-insensitively, so names that collide ignoring ASCII case get a concept id suffix.
    """
    name_sql = """concat(domain, '_', CASE WHEN listed IS NULL THEN concat('concept_', concept_id)
                                       WHEN concept_name IS NULL THEN CAST(concept_id AS string)
                                       ELSE replace(concept_name, ' ', '_') END)"""
    is_duplicate = count("*").over(Window.partitionBy(ascii_lower("name"))) > 1
    readable_name = when(is_duplicate, concat_ws("_", "name", "concept_id")).otherwise(
        col("name")
    )
    return (
        features.join(
            concept.selectExpr("concept_id", "concept_name", "true AS listed"),
            "concept_id",
            "left",
        )
        .selectExpr(
            "concat(domain, '_', concept_id) AS feature",
            "concept_id",
            f"{name_sql} AS name",
        )
        .select("feature", "concept_id", readable_name.alias("readable_name"))
        .withColumn("safe_name", sanitize_name("readable_name"))
    )


def build_readable_column_map(
    concept_lists: ConceptLists, concept: DataFrame
) -> dict[str, str]:
    """Map each feature column to a readable name that is unique ignoring case."""
    columns = concept_lists.columns()
    if not columns:
        return {}
    features = create_local_df(
        concept.sparkSession, columns.values(), "domain string, concept_id bigint"
    )
    used_concepts = concept.filter(
        col("concept_id").isin([concept_id for _, concept_id in columns.values()])
    )
    candidate_names = dict(
        build_feature_names(features, used_concepts)
        .select("feature", "readable_name")
        .collect()
    )
    column_map: dict[str, str] = {}
    used_names: set[str] = set()
    for feature, (_, concept_id) in columns.items():
        name = candidate_names[feature]
        while name.casefold() in used_names:
            name = f"{name}_{concept_id}"
        used_names.add(name.casefold())
        column_map[feature] = name
    return column_map
