"""DuckDB SQL equivalents of the feature, exposure-outcome pair and naming queries."""

from retrolens.queries.cohorts_sql import (
    CASES,
    EVENTS,
    LABELLED_PERSONS,
    OUTCOME_OCCURRENCES,
)


def lookback_join_sql(cohort_sql: str) -> str:
    """Build SQL that joins cohort members to their events in the 365-day lookback window."""
    return f"""
    SELECT * FROM ({cohort_sql}) JOIN ({EVENTS}) USING (person_id)
    WHERE start_date < index_date AND end_date >= index_date - 365
    """


def member_features_sql(cohort_sql: str, columns: list[str]) -> str:
    """Build SQL that adds burden counts and the ``<domain>_<concept id>`` feature columns to a cohort."""
    feature_exprs = ""
    for name in columns:
        domain, concept_id = name.split("_")
        filter_clause = f"FILTER (domain = '{domain}' AND concept_id = {concept_id})"
        if domain == "measurement":
            feature_exprs += f", first(value ORDER BY start_date DESC, value DESC NULLS LAST) {filter_clause} AS {name}"
        else:
            feature_exprs += f", (count(*) {filter_clause} > 0)::INT AS {name}"
    return f"""
    WITH members AS (
        SELECT *, coalesce((
            SELECT max(index_date - observation_period_start_date) FROM observation_period period
            WHERE period.person_id = member.person_id
              AND index_date BETWEEN observation_period_start_date AND observation_period_end_date
        ), 0)::INT AS days_observed
        FROM ({cohort_sql}) member
    )
    SELECT members.* EXCLUDE (days_observed),
           count(DISTINCT event_id) FILTER (domain = 'visit') AS visit_count,
           count(DISTINCT concept_id) FILTER (domain = 'exposure') AS distinct_drug_count,
           count(DISTINCT concept_id) FILTER (domain = 'condition') AS distinct_condition_count,
           max(days_observed) AS days_observed_before_index {feature_exprs}
    FROM members LEFT JOIN ({EVENTS}) events
      ON events.person_id = members.person_id AND start_date < index_date AND end_date >= index_date - 365
    GROUP BY ALL
    """


LOOKBACK_EVENTS = f"""
SELECT DISTINCT domain, event_id, person_id, index_date, concept_id,
       (index_date - start_date)::INT AS days_before, value
FROM ({lookback_join_sql(CASES)})
"""

BURDEN_FEATURES = member_features_sql(LABELLED_PERSONS, [])

LATEST_RESULTS = f"""
SELECT person_id, concept_id AS measurement_concept_id, index_date, count(DISTINCT event_id) AS results,
       max(start_date) AS measurement_date, first(value ORDER BY start_date DESC, value DESC NULLS LAST) AS value
FROM ({lookback_join_sql(CASES)}) WHERE domain = 'measurement' GROUP BY ALL
"""

LATEST_MEASUREMENTS = f"SELECT * EXCLUDE (results) FROM ({LATEST_RESULTS})"

_RECURRENCES = f"""
SELECT DISTINCT person_id, index_date, gender_concept_id, race_concept_id,
       (year(index_date) - year_of_birth)::INT AS age_at_outcome
FROM ({OUTCOME_OCCURRENCES}) JOIN person USING (person_id)
"""
_RECURRENCE_COLUMNS = [
    "exposure_1100001",
    "exposure_1100002",
    "measurement_3016723",
    "measurement_3100001",
    "procedure_2100001",
    "condition_4100001",
    "condition_4100002",
]

FEATURES_EVERY_OCCURRENCE = f"""
SELECT * EXCLUDE (visit_count, distinct_drug_count, distinct_condition_count, days_observed_before_index)
FROM ({member_features_sql(_RECURRENCES, _RECURRENCE_COLUMNS)})
"""

EXPOSURE_PREVALENCE_BY_WINDOW = f"""
WITH cohort AS ({LABELLED_PERSONS})
SELECT window_days, drug_concept_id,
       count(DISTINCT person_id) FILTER (label = 1) AS exposed_positives,
       count(DISTINCT person_id) FILTER (label = 0) AS exposed_negatives,
       count(DISTINCT person_id) FILTER (label = 1)
           / (SELECT greatest(count(*), 1) FROM cohort WHERE label = 1) AS positive_share,
       count(DISTINCT person_id) FILTER (label = 0)
           / (SELECT greatest(count(*), 1) FROM cohort WHERE label = 0) AS negative_share
FROM (SELECT *, unnest([30, 90, 180, 365]) AS window_days FROM cohort) JOIN drug_era USING (person_id)
WHERE drug_era_start_date < index_date AND drug_era_end_date >= index_date - window_days
GROUP BY window_days, drug_concept_id
"""

_NAMED_COLUMNS = (
    "drug",
    "condition",
    "gender",
    "race",
    "visit",
    "measurement",
    "prior_drug",
    "procedure",
)
_CONCEPT_NAME_EXPRS = ", ".join(
    f"(SELECT concept_name FROM concept WHERE concept_id = {name}_concept_id) AS {name}_concept_id_name"
    for name in _NAMED_COLUMNS
)

BUILD_EXPOSURE_OUTCOME_PAIRS = f"""
SELECT *, {_CONCEPT_NAME_EXPRS} FROM (
    SELECT person_id, drug_exposure_id, drug_exposure.drug_concept_id, drug_exposure_start_date,
           drug_exposure_end_date, days_supply, visit_occurrence_id, visit_detail_id,
           condition_concept_id, condition_start_date, condition_end_date,
           gender_concept_id, race_concept_id, year_of_birth, visit_concept_id, visit_start_date, visit_end_date,
           measurement_concept_id, measurement_date, value_as_number,
           drug_era_start_date, drug_era_end_date, drug_era.drug_concept_id AS prior_drug_concept_id,
           drug_exposure_count, procedure_concept_id, procedure_date
    FROM drug_exposure
    JOIN condition_occurrence USING (person_id)
    JOIN person USING (person_id)
    LEFT JOIN visit_occurrence USING (person_id, visit_occurrence_id)
    LEFT JOIN measurement USING (person_id, visit_occurrence_id)
    LEFT JOIN procedure_occurrence USING (person_id, visit_occurrence_id)
    LEFT JOIN drug_era USING (person_id)
    WHERE drug_exposure.drug_concept_id IN (1100001, 1100020) AND condition_concept_id IN (4100001, 4100050)
)
"""

PAIR_FEATURES = """
SELECT person_id, drug_exposure_id, condition_occurrence_id, drug_era_id,
       (year(drug_exposure_start_date) - year_of_birth)::INT AS age_at_exposure,
       (drug_exposure_end_date - drug_exposure_start_date)::INT AS exposure_duration_days,
       (condition_start_date - drug_exposure_start_date)::INT AS days_to_outcome,
       (visit_end_date - visit_start_date)::INT AS visit_length,
       days_to_outcome >= 0 AS outcome_after_exposure,
       coalesce(drug_exposure_count > 3, false) AS chronic_use_flag, true AS had_outcome
FROM drug_exposure
JOIN condition_occurrence USING (person_id)
JOIN person USING (person_id)
LEFT JOIN visit_occurrence USING (person_id, visit_occurrence_id)
LEFT JOIN drug_era USING (person_id)
WHERE drug_exposure.drug_concept_id = 1100001 AND condition_concept_id = 4100001
"""

DISTINCT_PAIRS = """
SELECT *, (condition_start_date - drug_exposure_start_date)::INT AS gap
FROM (SELECT DISTINCT drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure)
JOIN (SELECT DISTINCT condition_occurrence_id, person_id, condition_concept_id, condition_start_date
      FROM condition_occurrence) USING (person_id)
"""

DRUG_OUTCOME_SCREEN = f"""
SELECT drug_concept_id, condition_concept_id, count(*) AS pairs, count(DISTINCT person_id) AS persons,
       count(*) FILTER (gap >= 0) AS pairs_after, avg(gap) FILTER (gap >= 0) AS mean_days_to_outcome
FROM ({DISTINCT_PAIRS}) GROUP BY ALL
"""

LENIENT_EXPOSURE_DATES = r"""
WITH typed AS (
    SELECT DISTINCT drug_exposure_id, drug_exposure_start_date, trim(verbatim_end_date, ' ') AS text,
           try_strptime(left(text, 10), '%Y-%m-%d')::DATE AS day
    FROM drug_exposure
)
SELECT drug_exposure_id,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND year(day) BETWEEN 1678 AND 2261 THEN day END AS parsed_end_date,
       (parsed_end_date - drug_exposure_start_date)::INT AS exposure_duration_days
FROM typed
"""

FEATURE_COLUMN_NAMES = f"""
WITH named AS (
    SELECT domain || '_' || concept_id AS feature, concept_id,
           CASE WHEN domain_id IS NULL THEN domain || '_concept_' || concept_id
                ELSE coalesce(domain || '_' || replace(concept_name, ' ', '_'), feature) END AS name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT DISTINCT domain, concept_id FROM ({EVENTS}) WHERE domain != 'visit')
    LEFT JOIN concept USING (concept_id)
)
SELECT *, replace(replace(translate(readable_name, '[],', '()_'), '<', 'lt'), '>', 'gt') AS safe_name
FROM (
    SELECT feature, concept_id,
           if(count(*) OVER (PARTITION BY folded) > 1, name || '_' || concept_id, name) AS readable_name
    FROM named
)
"""

NAMED_DEMOGRAPHICS = """
SELECT person_id, (SELECT concept_name FROM concept WHERE concept_id = gender_concept_id) AS gender,
       (SELECT concept_name FROM concept WHERE concept_id = race_concept_id) AS race, year_of_birth
FROM person
"""
