"""Queries for lookback features, exposure-outcome pairs and concept name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators import features, lookback, naming, pairs, screening
from retrolens.operators.cohorts import build_outcome_cohort, build_threshold_cohort
from retrolens.queries.study import (
    DIAGNOSIS_OUTCOME,
    DRUG_CONCEPT_ID,
    ELEVATED_LAB_OUTCOME,
)
from retrolens.sources.tables import ParquetTables
from retrolens.workspace import checkpoint

CANDIDATE_WINDOWS = (30, 90, 180, 365)

RECURRENCE_CONCEPTS = features.ConceptLists(
    exposure=[1100001, 1100002],
    measurement=[3016723, 3100001],
    procedure=[2100001],
    condition=[4100001, 4100002],
)


def lookback_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all clinical events in the year before each case's first diagnosis."""
    tables = ParquetTables(spark, folder)
    cohort = build_outcome_cohort(tables["condition_occurrence"], DIAGNOSIS_OUTCOME)
    return lookback.list_lookback_events(
        cohort, lookback.get_clinical_events(tables, list(lookback.DOMAINS))
    )


def burden_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits, distinct drugs, distinct diagnoses and days observed before each threshold cohort index date."""
    tables = ParquetTables(spark, folder)
    return features.with_lookback_features(
        checkpoint(build_threshold_cohort(tables["measurement"], ELEVATED_LAB_OUTCOME)),
        tables,
    )


def latest_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's latest value for every lab test before the diagnosis."""
    tables = ParquetTables(spark, folder)
    cohort = build_outcome_cohort(tables["condition_occurrence"], DIAGNOSIS_OUTCOME)
    window_events = lookback.lookback_join(
        cohort, lookback.get_domain_events(tables, "measurement")
    )
    return lookback.get_latest_values(window_events).drop("results")


def features_every_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Build concept features for every date on which the diagnosis occurs, each with its own lookback window."""
    tables = ParquetTables(spark, folder)
    occurrences = build_outcome_cohort(
        tables["condition_occurrence"], DIAGNOSIS_OUTCOME, first_only=False
    )
    cohort = checkpoint(features.with_demographics(occurrences, tables["person"]))
    return features.with_lookback_features(
        cohort, tables, RECURRENCE_CONCEPTS, burden=False
    )


def exposure_prevalence_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drug's prevalence among positives and negatives for each candidate lookback window."""
    tables = ParquetTables(spark, folder)
    cohort = checkpoint(
        build_threshold_cohort(tables["measurement"], ELEVATED_LAB_OUTCOME)
    )
    return features.compute_exposure_prevalence(cohort, tables, CANDIDATE_WINDOWS)


def build_exposure_outcome_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join prescriptions of two drugs to two diagnoses, enriched with visit, labs, drug history and concept names."""
    tables = ParquetTables(spark, folder)
    enriched_df = pairs.join_exposures_to_outcomes(
        tables,
        [DRUG_CONCEPT_ID, 1100020],
        [DIAGNOSIS_OUTCOME.concept_id, 4100050],
        with_names=True,
    )
    return enriched_df.drop("condition_occurrence_id", "drug_era_id")


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build timing and drug-history features for pairs of the study drug and diagnosis."""
    column_groups = ["drug", "condition", "demographics", "visit", "drug_history"]
    pairs_df = pairs.join_exposures_to_outcomes(
        ParquetTables(spark, folder),
        [DRUG_CONCEPT_ID],
        [DIAGNOSIS_OUTCOME.concept_id],
        column_groups,
    )
    id_cols = [
        "person_id",
        "drug_exposure_id",
        "condition_occurrence_id",
        "drug_era_id",
    ]
    return pairs.with_pair_features(pairs_df).drop(
        *(name for name in pairs_df.columns if name not in id_cols)
    )


def drug_outcome_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often and how soon a diagnosis follows a prescription, for all drug-diagnosis pairs."""
    tables = ParquetTables(spark, folder)
    return screening.screen_drugs(
        tables["drug_exposure"], tables["condition_occurrence"]
    )


def lenient_exposure_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-text end dates, returning null for invalid values, and derive exposure durations."""
    return pairs.parse_verbatim_end_dates(ParquetTables(spark, folder)["drug_exposure"])


def feature_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build a human-readable and a sanitized column name for every concept in use."""
    tables = ParquetTables(spark, folder)
    return naming.build_feature_names(
        naming.get_feature_concepts(tables), tables["concept"]
    )


def named_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons with their gender and race concept IDs resolved to names."""
    tables = ParquetTables(spark, folder)
    return naming.with_demographic_names(tables["person"], tables["concept"])
