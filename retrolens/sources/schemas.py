"""Declared schemas of the clinical tables (OMOP naming) and of the files that studies exchange.

The first column of a clinical table is its row ID.
"""

from __future__ import annotations

CLINICAL_TABLES = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "race_concept_id": "bigint",
        "year_of_birth": "int",
    },
    "observation_period": {
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
    },
    "visit_occurrence": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_concept_id": "bigint",
        "visit_start_date": "date",
        "visit_end_date": "date",
    },
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_start_date": "date",
        "condition_end_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    "drug_exposure": {
        "drug_exposure_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "drug_exposure_end_date": "date",
        "days_supply": "int",
        "visit_occurrence_id": "bigint",
        "visit_detail_id": "bigint",
        "verbatim_end_date": "string",
        "sig": "string",
        "loaded_at": "timestamp_ntz",
    },
    "drug_era": {
        "drug_era_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_era_start_date": "date",
        "drug_era_end_date": "date",
        "drug_exposure_count": "int",
    },
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "procedure_concept_id": "bigint",
        "procedure_date": "date",
    },
    "measurement": {
        "measurement_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "measurement_concept_id": "bigint",
        "measurement_date": "date",
        "value_as_number": "double",
        "value_source_value": "string",
        "loaded_at": "timestamp_ntz",
    },
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
    },
}

# Only read when a job explicitly requests them.
OPTIONAL_TABLES = {
    "observation": {
        "observation_id": "bigint",
        "person_id": "bigint",
        "visit_occurrence_id": "bigint",
        "observation_concept_id": "bigint",
        "observation_date": "date",
    },
}

STUDY_TABLES = {
    "scored_set": {
        "case_id": "bigint",
        "model_name": "string",
        "k": "int",
        "fold": "int",
        "y_true": "int",
        "y_pred": "int",
        "y_prob": "double",
        "decision_score": "double",
    },
    "edge_weights": {
        "graph_id": "bigint",
        "replicate": "int",
        "source_feature": "string",
        "target_feature": "string",
        "weight": "double",
    },
}

# Free-text and ingestion metadata columns that a source may omit; missing ones are read as null.
OPTIONAL_COLUMNS = frozenset(
    {"loaded_at", "verbatim_end_date", "sig", "value_source_value"}
)


def get_column_types(table: str) -> dict[str, str]:
    """Return the mapping of column name to SQL type for a known table."""
    schemas = {**CLINICAL_TABLES, **OPTIONAL_TABLES, **STUDY_TABLES}
    if table not in schemas:
        raise ValueError(
            f"Unknown table {table!r}; known tables are {', '.join(schemas)}."
        )
    return schemas[table]


def get_schema_ddl(table: str) -> str:
    """Return the schema of a known table as a DDL string."""
    return ", ".join(
        f"{name} {sql_type}" for name, sql_type in get_column_types(table).items()
    )


def get_id_column(table: str) -> str:
    """Return the name of a clinical table's row ID column."""
    return next(iter(get_column_types(table)))
