"""DuckDB SQL equivalents of the cohort queries, plus shared subqueries used by other statements."""

LAB_RESULTS = """
SELECT person_id, measurement_date, value_as_number AS value FROM measurement
WHERE measurement_concept_id = 3016723 AND NOT isnan(value_as_number)
"""

LABELLED_PERSONS = f"""
SELECT person_id, 1 AS label, min(measurement_date) AS index_date FROM ({LAB_RESULTS})
WHERE value > 1.2 GROUP BY person_id
UNION ALL
SELECT person_id, 0, min(measurement_date) FROM ({LAB_RESULTS})
WHERE value < 1.2 AND person_id NOT IN (SELECT person_id FROM ({LAB_RESULTS}) WHERE value > 1.2) GROUP BY person_id
"""

OUTCOME_OCCURRENCES = """
SELECT person_id, condition_start_date AS index_date FROM condition_occurrence WHERE condition_concept_id = 4100001
"""

CASES = f"SELECT person_id, min(index_date) AS index_date FROM ({OUTCOME_OCCURRENCES}) GROUP BY person_id"

ELIGIBLE_PERIODS = """
SELECT *, (observation_period_end_date - observation_period_start_date)::INT AS duration_days
FROM observation_period WHERE duration_days >= 365
"""

EVENTS = """
SELECT 'visit' AS domain, visit_occurrence_id AS event_id, person_id, visit_concept_id AS concept_id,
       visit_start_date AS start_date, visit_start_date AS end_date, NULL::DOUBLE AS value
FROM visit_occurrence
UNION ALL
SELECT 'exposure', drug_era_id, person_id, drug_concept_id, drug_era_start_date, drug_era_end_date, NULL
FROM drug_era
UNION ALL
SELECT 'measurement', measurement_id, person_id, measurement_concept_id, measurement_date, measurement_date,
       CASE WHEN NOT isnan(value_as_number) THEN value_as_number END
FROM measurement
UNION ALL
SELECT 'procedure', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date, procedure_date, NULL
FROM procedure_occurrence
UNION ALL
SELECT 'condition', condition_occurrence_id, person_id, condition_concept_id, condition_start_date,
       condition_start_date, NULL
FROM condition_occurrence
"""


def random_index_dates_sql(seed: int) -> str:
    """Return SQL that assigns a pseudo-random index date to each eligible observation period."""
    hash_bucket = f"('0x' || substr(md5(person_id::VARCHAR || '_{seed}'), 1, 8))::BIGINT % 1000000"
    return f"""
    SELECT observation_period_id, person_id, duration_days,
           observation_period_start_date + (({hash_bucket}) * (duration_days - 365) // 1000000)::INT AS index_date
    FROM ({ELIGIBLE_PERIODS})
    """


def ranked_concepts_sql(cohort_sql: str) -> str:
    """Return SQL that ranks drugs, labs and procedures by event count across the cohort's lookback windows."""
    return f"""
    SELECT domain, concept_id, count(*) AS freq,
           row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, concept_id)::INT AS rank
    FROM ({cohort_sql}) JOIN ({EVENTS}) USING (person_id)
    WHERE end_date >= index_date - 365
      AND (domain = 'exposure' AND start_date < index_date
           OR domain IN ('measurement', 'procedure') AND start_date <= index_date)
    GROUP BY domain, concept_id
    """


THRESHOLD_POSITIVES = (
    f"SELECT person_id, index_date FROM ({LABELLED_PERSONS}) WHERE label = 1"
)

THRESHOLD_COHORTS = (
    f"SELECT *, 9999999::BIGINT AS condition_concept_id FROM ({LABELLED_PERSONS})"
)

THRESHOLD_COHORTS_UPSERT = f"""
WITH early AS (SELECT * FROM measurement WHERE loaded_at < TIMESTAMP '2020-01-01'),
     first_state AS (WITH measurement AS (SELECT * FROM early) SELECT * FROM ({LABELLED_PERSONS}))
SELECT person_id, final.label, final.index_date,
       CASE WHEN first_state.label IS NULL THEN 'new'
            WHEN first_state.label != final.label THEN 'flipped'
            WHEN first_state.index_date != final.index_date THEN 'earlier'
            ELSE 'same' END AS change_kind
FROM ({LABELLED_PERSONS}) final LEFT JOIN first_state USING (person_id)
"""

OUTCOME_COHORT = f"SELECT *, 4100001::BIGINT AS condition_concept_id FROM ({CASES})"

OUTCOME_FREE_ANCHORS = f"SELECT * FROM ({random_index_dates_sql(42)}) ANTI JOIN ({CASES}) USING (person_id)"

COHORT_ATTRITION = f"""
WITH people AS (
    SELECT label, person_id IN (SELECT person_id FROM person) AS registered,
           person_id IN (SELECT person_id FROM ({ELIGIBLE_PERIODS})) AS observed
    FROM ({LABELLED_PERSONS})
)
SELECT 'tested' AS stage, count(DISTINCT person_id) AS persons FROM measurement WHERE measurement_concept_id = 3016723
UNION ALL SELECT 'with_reading', count(DISTINCT person_id) FROM ({LAB_RESULTS})
UNION ALL SELECT 'positive', count(*) FROM people WHERE label = 1
UNION ALL SELECT 'positive_final', count(*) FROM people WHERE label = 1 AND registered
UNION ALL SELECT 'negative', count(*) FROM people WHERE label = 0
UNION ALL SELECT 'negative_observed', count(*) FROM people WHERE label = 0 AND observed
UNION ALL SELECT 'negative_final', count(*) FROM people WHERE label = 0 AND observed AND registered
"""

THRESHOLD_SWEEP = f"""
WITH candidates AS (SELECT unnest([0.9, 1.0, 1.1, 1.2, 1.5, 2.0, 3.0]::DOUBLE[]) AS threshold),
     people AS (
    SELECT threshold, person_id, bool_or(value > threshold) AS above, bool_or(value < threshold) AS below
    FROM candidates, ({LAB_RESULTS}) GROUP BY ALL
)
SELECT threshold, count(*) FILTER (above) AS positives, count(*) FILTER (below AND NOT above) AS negatives,
       count(*) FILTER (NOT below AND NOT above) AS undecided
FROM candidates LEFT JOIN people USING (threshold) GROUP BY threshold
"""

COHORT_SIZES_ALL_OUTCOMES = f"""
WITH diagnosed AS (SELECT DISTINCT condition_concept_id, person_id FROM condition_occurrence),
     periods AS ({ELIGIBLE_PERIODS})
SELECT condition_concept_id, count(DISTINCT diagnosed.person_id) AS positives,
       (SELECT count(DISTINCT person_id) FROM periods) - count(DISTINCT periods.person_id) AS negatives,
       (SELECT count(*) FROM periods) - count(observation_period_id) AS negative_periods
FROM diagnosed LEFT JOIN periods ON diagnosed.person_id = periods.person_id GROUP BY condition_concept_id
"""

TOP_CONCEPTS_OUTCOME = f"""
SELECT * FROM ({ranked_concepts_sql(OUTCOME_OCCURRENCES)}) WHERE rank <= if(domain = 'procedure', 5, 10)
"""

TOP_CONCEPTS_THRESHOLD = f"""
SELECT * FROM ({ranked_concepts_sql(THRESHOLD_POSITIVES)})
WHERE rank <= if(domain = 'procedure', 5, 10) AND NOT (domain = 'measurement' AND concept_id = 3016723)
"""

TOP_EXPOSURES_ALL_OUTCOMES = """
SELECT ranked.*, concept_name AS drug_name
FROM (
    SELECT condition_concept_id, drug_concept_id, count(*) AS freq,
           row_number() OVER (PARTITION BY condition_concept_id ORDER BY count(*) DESC, drug_concept_id)::INT AS rank
    FROM condition_occurrence JOIN drug_era USING (person_id)
    WHERE drug_era_start_date < condition_start_date AND drug_era_end_date >= condition_start_date - 365
    GROUP BY condition_concept_id, drug_concept_id
) ranked LEFT JOIN concept ON concept_id = drug_concept_id
WHERE rank <= 10
"""
