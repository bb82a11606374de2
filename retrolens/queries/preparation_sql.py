"""DuckDB SQL equivalents of the cleaning and encoding queries."""

from retrolens.queries.study import ALL_FEATURES, NUMERIC_FEATURES

UNPIVOTED_FEATURES = f"""
SELECT row_id, dataset_name, unnest({NUMERIC_FEATURES}) AS feature,
       unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS x
FROM labelled_dataset
"""

DEDUPLICATE_DATASET = f"""
SELECT min(row_id) AS row_id, label, count(*) AS copies
FROM labelled_dataset GROUP BY dataset_name, label, {", ".join(ALL_FEATURES)}
"""

MAJORITY_LABEL_ROWS = f"""
SELECT row_id, label, count(*) OVER (PARTITION BY {", ".join(ALL_FEATURES)}) AS group_rows,
       count(*) OVER (PARTITION BY label, {", ".join(ALL_FEATURES)}) AS kept_rows
FROM labelled_dataset
QUALIFY 2 * kept_rows > group_rows OR (2 * kept_rows = group_rows AND label = 0)
"""

CLASS_COUNTS = """
SELECT dataset_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       coalesce(negatives / nullif(positives, 0), 1) AS scale_pos_weight,
       count(*) / nullif(2 * positives, 0) AS balanced_weight_positive,
       count(*) / nullif(2 * negatives, 0) AS balanced_weight_negative
FROM labelled_dataset GROUP BY dataset_name
"""

FEATURE_BALANCE = f"""
WITH sides AS (
    SELECT dataset_name, feature, label, avg(x) AS mean, var_pop(x) AS variance, 1 - count(x) / count(*) AS missing
    FROM ({UNPIVOTED_FEATURES}) JOIN (SELECT row_id, label FROM labelled_dataset) USING (row_id) GROUP BY ALL
)
SELECT dataset_name, feature, positive.mean AS positive_mean, negative.mean AS negative_mean,
       (positive.mean - negative.mean) / nullif(sqrt((positive.variance + negative.variance) / 2), 0)
           AS standardised_difference,
       positive.missing AS positive_missing_share, negative.missing AS negative_missing_share
FROM (FROM sides WHERE label = 1) positive FULL JOIN (FROM sides WHERE label = 0) negative USING (dataset_name, feature)
"""

SCALE_FEATURES = f"""
WITH summaries AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           quantile_cont(x, [0.25, 0.5, 0.75]) AS quartiles
    FROM ({UNPIVOTED_FEATURES}) GROUP BY feature
)
SELECT row_id, feature, (x - mean) / coalesce(nullif(deviation, 0), 1) AS standard,
       (x - low) / coalesce(nullif(high - low, 0), 1) AS minmax,
       (x - quartiles[2]) / coalesce(nullif(quartiles[3] - quartiles[1], 0), 1) AS robust
FROM ({UNPIVOTED_FEATURES}) JOIN summaries USING (feature)
"""


def _one_hot_sql(name: str) -> str:
    categories_sql = f"SELECT DISTINCT {name} AS category FROM labelled_dataset WHERE dataset_name = 'site_a'"
    sorted_categories_sql = f"SELECT coalesce(list(category ORDER BY category NULLS LAST), []) FROM ({categories_sql})"
    return f"[(category IS NOT DISTINCT FROM {name})::INT FOR category IN ({sorted_categories_sql})] AS {name}_onehot"


ONE_HOT_ENCODE = f"SELECT row_id, {_one_hot_sql('gender')}, {_one_hot_sql('race')} FROM labelled_dataset"

IMPUTE_MEASUREMENTS = f"""
SELECT row_id, feature, x IS NULL AS was_missing,
       coalesce(x, avg(x) FILTER (dataset_name = 'site_a') OVER (PARTITION BY feature), 0) AS value
FROM ({UNPIVOTED_FEATURES}) WHERE starts_with(feature, 'measurement_')
"""
