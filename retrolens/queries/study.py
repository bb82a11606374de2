"""Concept definitions and inputs for the example study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators.cohorts import DiagnosisOutcome, ThresholdOutcome
from retrolens.sources.stores import CatalogStore
from retrolens.workspace import make_temp_path, make_unique_name

ELEVATED_LAB_OUTCOME = ThresholdOutcome(concept_id=3016723, threshold=1.2)
DIAGNOSIS_OUTCOME = DiagnosisOutcome(concept_id=4100001)
DRUG_CONCEPT_ID = 1100001

# Labelled dataset: identifier and demographic columns, numeric features, and the training site filter.
CASE_COLUMNS = {
    "row_id": "bigint",
    "dataset_name": "string",
    "gender": "string",
    "race": "string",
}
NUMERIC_FEATURES = [
    "age_at_outcome",
    "visit_count",
    "distinct_drug_count",
    "distinct_condition_count",
    "days_observed_before_index",
    "exposure_loravide",
    "exposure_tembrazane",
    "exposure_quessifex",
    "exposure_dravotrel",
    "exposure_ulmycor",
    "exposure_zinthovide",
    "measurement_kalexin",
    "measurement_urelate",
    "measurement_hemarase",
    "procedure_velography",
    "procedure_dalplasty",
    "condition_vasorrhosis",
    "condition_glycovoria",
    "condition_pulmoritis",
    "condition_cardiolaxis",
    "condition_nephrodrosis",
]
LAB_FEATURES = [name for name in NUMERIC_FEATURES if name.startswith("measurement_")]
ALL_FEATURES = ["gender", "race", *NUMERIC_FEATURES]
DRUG_FEATURE = "exposure_loravide"
TRAINING_SITE_FILTER = "dataset_name = 'site_a'"

# Key columns that identify a model run, and a fold within a run, in the held-out predictions table.
RUN_KEY = ["model_name", "k"]
RUN_FOLD_KEY = [*RUN_KEY, "fold"]


def read_labelled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the study's labelled dataset with an explicit schema."""
    feature_types = {
        name: "double" if name in LAB_FEATURES else "int" for name in NUMERIC_FEATURES
    }
    column_types = {**CASE_COLUMNS, **feature_types, "label": "int"}
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return spark.read.schema(schema).parquet(f"{folder}/labelled_dataset.parquet")


def create_isolated_store(spark: SparkSession, prefix: str = "results") -> CatalogStore:
    """Create a store in a uniquely named catalog schema, so jobs never overwrite each other's tables."""
    return CatalogStore(spark, make_unique_name(prefix), make_temp_path(spark, prefix))
