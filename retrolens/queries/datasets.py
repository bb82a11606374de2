"""Queries that load source tables and build and export labelled datasets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators.dataset import describe_columns
from retrolens.operators.features import MEMBER_KEY, ConceptLists, unpivot_features
from retrolens.plans.dataset import (
    DEFAULT_DISCOVERY,
    BuiltDataset,
    DatasetSpec,
    build_dataset,
    export_dataset,
)
from retrolens.plans.loading import (
    register_external_tables,
    build_load_report,
    load_tables,
)
from retrolens.queries.study import (
    DIAGNOSIS_OUTCOME,
    DRUG_CONCEPT_ID,
    ELEVATED_LAB_OUTCOME,
    read_labelled_dataset,
    create_isolated_store,
)
from retrolens.sources.files import read_dataset, write_csv
from retrolens.sources.statements import query_schema, store_query
from retrolens.sources.tables import ParquetTables
from retrolens.workspace import ensure_min_partitions, make_temp_path

# Lab test 3016723 defines the threshold outcome, so that dataset excludes it even though it is listed here.
LISTED_CONCEPTS = ConceptLists(
    exposure=[1100001, 1100002, 1100003, 1109999],
    measurement=[3016723, 3100001, 3100002],
    procedure=[2100001],
    condition=[4100002, 4100003],
)

FIRST_ELEVATED_VALUES = f"""
SELECT person_id, min(measurement_date) AS index_date
FROM measurement
WHERE measurement_concept_id = {ELEVATED_LAB_OUTCOME.concept_id}
  AND value_as_number > {ELEVATED_LAB_OUTCOME.threshold} AND NOT isnan(value_as_number)
GROUP BY person_id
"""
VISITS_BEFORE_INDEX = """
WITH earlier AS (
    SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, year(index_date) AS index_year,
           datediff(visit_end_date, visit_start_date) AS days
    FROM {cohort} JOIN visit_occurrence USING (person_id)
    WHERE datediff(index_date, visit_start_date) BETWEEN 1 AND 365
), totals AS (
    SELECT index_year, visit_concept_id, count(*) AS visits, count(DISTINCT person_id) AS persons,
           avg(days) AS mean_visit_days
    FROM earlier GROUP BY index_year, visit_concept_id
)
SELECT index_year, visit_concept_id, concept_name AS visit_name, visits, persons, mean_visit_days
FROM totals LEFT JOIN concept ON concept_id = visit_concept_id
"""


def load_source_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clinical files into a catalog schema and report row counts per table."""
    return build_load_report(
        load_tables(
            ParquetTables(spark, folder), create_isolated_store(spark, "source")
        )
    )


def source_schema_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize a cohort with ad hoc SQL, then summarise its visits in the year before the index date."""
    table_names = ["measurement", "visit_occurrence", "concept"]
    results_store = create_isolated_store(spark)
    source = register_external_tables(
        ParquetTables(spark, folder),
        create_isolated_store(spark, "source"),
        table_names,
    )
    store_query(source.schema, FIRST_ELEVATED_VALUES, results_store, "raised_values")
    return query_schema(
        spark,
        source.schema,
        VISITS_BEFORE_INDEX.format(cohort=f"{results_store.schema}.raised_values"),
    )


def build_threshold_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the elevated-lab dataset from the listed concepts."""
    return _to_wide_format(
        _build_from_spec(
            spark, folder, DatasetSpec(ELEVATED_LAB_OUTCOME, LISTED_CONCEPTS)
        )
    )


def build_threshold_dataset_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the elevated-lab dataset from two listed drugs and the discovered concepts, in long format."""
    spec = DatasetSpec(
        ELEVATED_LAB_OUTCOME,
        ConceptLists(exposure=[DRUG_CONCEPT_ID, 1100040]),
        discovery=DEFAULT_DISCOVERY,
    )
    return _to_long_format(_build_from_spec(spark, folder, spec))


def build_first_reading_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the elevated-lab dataset with both classes indexed on a lab test date and no null imputation."""
    spec = DatasetSpec(
        ELEVATED_LAB_OUTCOME,
        LISTED_CONCEPTS,
        anchor_at_first_reading=True,
        fill_missing="none",
    )
    return _to_wide_format(_build_from_spec(spark, folder, spec))


def build_outcome_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the diagnosis dataset from the listed concepts."""
    concepts = replace(LISTED_CONCEPTS, measurement=[3016723, 3100001])
    return _to_wide_format(
        _build_from_spec(spark, folder, DatasetSpec(DIAGNOSIS_OUTCOME, concepts))
    )


def build_outcome_dataset_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the diagnosis dataset from discovered concepts only, in long format."""
    return _to_long_format(
        _build_from_spec(spark, folder, DatasetSpec(DIAGNOSIS_OUTCOME))
    )


def dataset_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled dataset to CSV and read it back with its schema, dropping the procedure columns."""
    dataset = read_labelled_dataset(spark, folder)
    path = f"{make_temp_path(spark, 'handover')}/dataset.csv"
    write_csv(ensure_min_partitions(dataset), path)
    return read_dataset(spark, path, dataset.schema, drop_prefixes=["procedure_"])


def finalize_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled dataset without private and all-zero columns, and profile the remaining columns."""
    export = export_dataset(
        read_labelled_dataset(spark, folder),
        f"{make_temp_path(spark, 'export')}/dataset.csv",
    )
    return describe_columns(export.rows, export.counts)


def _build_from_spec(
    spark: SparkSession, folder: str, spec: DatasetSpec
) -> BuiltDataset:
    return build_dataset(
        ParquetTables(spark, folder),
        spec,
        make_temp_path(spark, "dataset"),
        create_isolated_store(spark),
    )


def _to_wide_format(dataset: BuiltDataset) -> DataFrame:
    return dataset.features.drop("gender_concept_id", "race_concept_id")


def _to_long_format(dataset: BuiltDataset) -> DataFrame:
    long_df = unpivot_features(
        dataset.features, [*MEMBER_KEY, "label"], list(dataset.concepts.columns())
    )
    return long_df.select(*MEMBER_KEY, "feature", "label", "value")
