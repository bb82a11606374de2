"""DuckDB SQL equivalents of the loading and dataset queries."""

from retrolens.queries.cohorts_sql import (
    CASES,
    LABELLED_PERSONS,
    OUTCOME_OCCURRENCES,
    OUTCOME_FREE_ANCHORS,
    THRESHOLD_POSITIVES,
    random_index_dates_sql,
    ranked_concepts_sql,
)
from retrolens.queries.features_sql import lookback_join_sql, member_features_sql
from retrolens.queries.study import NUMERIC_FEATURES
from retrolens.sources.schemas import CLINICAL_TABLES, get_id_column


def _members_sql(positives_sql: str, negatives_sql: str) -> str:
    return f"""
    SELECT person_id, index_date, label,
           coalesce(year(index_date) - year_of_birth, nullif(label, 1))::INT AS age_at_outcome
    FROM (SELECT person_id, index_date, 1 AS label FROM ({positives_sql})
          UNION SELECT person_id, index_date, 0 FROM ({negatives_sql}))
    JOIN person USING (person_id)
    """


def _listed_features_sql(members_sql: str, lab_cols: list[str]) -> str:
    drug_cols = [
        "exposure_1100001",
        "exposure_1100002",
        "exposure_1100003",
        "exposure_1109999",
    ]
    return member_features_sql(
        members_sql,
        [
            *drug_cols,
            *lab_cols,
            "procedure_2100001",
            "condition_4100002",
            "condition_4100003",
        ],
    )


def _wide_dataset_sql(members_sql: str, lab_cols: list[str]) -> str:
    fill_exprs = ", ".join(
        f"coalesce({name}, nullif(label, 1)) AS {name}" for name in lab_cols
    )
    return f"SELECT * REPLACE ({fill_exprs}) FROM ({_listed_features_sql(members_sql, lab_cols)})"


def _long_dataset_sql(members_sql: str, concepts_sql: str) -> str:
    return f"""
    WITH seen AS (
        SELECT person_id, index_date, domain, concept_id, 1 AS flag,
               first(value ORDER BY start_date DESC, value DESC NULLS LAST) AS latest
        FROM ({lookback_join_sql(members_sql)}) GROUP BY person_id, index_date, domain, concept_id
    )
    SELECT person_id, index_date, domain || '_' || concept_id AS feature, label,
           if(domain = 'measurement', coalesce(latest, nullif(label, 1)), coalesce(flag, 0))::DOUBLE AS value
    FROM (SELECT * FROM ({members_sql}), ({concepts_sql})) LEFT JOIN seen USING (person_id, index_date, domain, concept_id)
    """


_THRESHOLD_NEGATIVES = f"""
SELECT * FROM ({random_index_dates_sql(25)}) WHERE person_id IN (SELECT person_id FROM ({LABELLED_PERSONS}) WHERE label = 0)
"""
_THRESHOLD_MEMBERS = _members_sql(THRESHOLD_POSITIVES, _THRESHOLD_NEGATIVES)
_OUTCOME_MEMBERS = _members_sql(CASES, OUTCOME_FREE_ANCHORS)

BUILD_THRESHOLD_DATASET = _wide_dataset_sql(
    _THRESHOLD_MEMBERS, ["measurement_3100001", "measurement_3100002"]
)

BUILD_FIRST_READING_DATASET = _listed_features_sql(
    f"""
    SELECT person_id, index_date, label, (year(index_date) - year_of_birth)::INT AS age_at_outcome
    FROM ({LABELLED_PERSONS}) JOIN person USING (person_id)
    """,
    ["measurement_3100001", "measurement_3100002"],
)

BUILD_OUTCOME_DATASET = _wide_dataset_sql(
    _OUTCOME_MEMBERS, ["measurement_3016723", "measurement_3100001"]
)

BUILD_THRESHOLD_DATASET_DISCOVERED = _long_dataset_sql(
    _THRESHOLD_MEMBERS,
    f"""
    SELECT domain, concept_id FROM ({ranked_concepts_sql(THRESHOLD_POSITIVES)})
    WHERE rank <= 5 AND NOT (domain = 'measurement' AND concept_id = 3016723)
    UNION SELECT 'exposure', unnest([1100001, 1100040])
    """,
)

BUILD_OUTCOME_DATASET_DISCOVERED = _long_dataset_sql(
    _OUTCOME_MEMBERS,
    f"SELECT domain, concept_id FROM ({ranked_concepts_sql(OUTCOME_OCCURRENCES)}) WHERE rank <= 5",
)

LOAD_SOURCE_SCHEMA = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {get_id_column(table)}) AS distinct_ids,
           count(*) FILTER ({"false" if table == "concept" else "person_id NOT IN (SELECT person_id FROM person)"})
               AS unknown_person_rows
    FROM {table}
    """ for table in CLINICAL_TABLES)

DATASET_CSV_ROUNDTRIP = """
SELECT * EXCLUDE (procedure_velography, procedure_dalplasty)
         REPLACE (nullif(dataset_name, '') AS dataset_name, nullif(gender, '') AS gender, nullif(race, '') AS race)
FROM labelled_dataset
"""

_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS place, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(nullif({name}, 0)) AS nonzero_count
    FROM labelled_dataset
    """ for position, name in enumerate([*NUMERIC_FEATURES, "label"]))

FINALIZE_DATASET_EXPORT = f"""
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS column_position, row_count, null_count, nonzero_count
FROM ({_COLUMN_COUNTS}) WHERE column_name = 'label' OR null_count + nonzero_count > 0
"""

SOURCE_SCHEMA_SQL = f"""
SELECT year(index_date)::INT AS index_year, visit_concept_id, concept_name AS visit_name, count(*) AS visits,
       count(DISTINCT person_id) AS persons, avg(visit_end_date - visit_start_date) AS mean_visit_days
FROM ({THRESHOLD_POSITIVES}) JOIN (SELECT DISTINCT * FROM visit_occurrence) USING (person_id)
LEFT JOIN concept ON concept_id = visit_concept_id
WHERE index_date - visit_start_date BETWEEN 1 AND 365
GROUP BY ALL
"""
