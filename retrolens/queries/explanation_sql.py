"""DuckDB SQL equivalents of the risk score explanation queries."""

from retrolens.queries.preparation_sql import UNPIVOTED_FEATURES

_LINEAR_TERMS = f"""
SELECT *, coefficient * coalesce(x, 0) AS term, -4 + sum(coefficient * coalesce(x, 0)) OVER (PARTITION BY row_id) AS z
FROM (
    SELECT *, (CASE feature WHEN 'age_at_outcome' THEN 0.04 WHEN 'visit_count' THEN 0.03
                            WHEN 'exposure_loravide' THEN 1.3 WHEN 'condition_nephrodrosis' THEN 1.2
                            WHEN 'measurement_urelate' THEN 0.02 ELSE 0 END)::DOUBLE AS coefficient
    FROM ({UNPIVOTED_FEATURES})
)
"""

_RISK_AT_GRID_VALUE = "1 / (1 + exp(-(z - term + coefficient * grid_value)))"

LINEAR_ATTRIBUTIONS = f"""
SELECT row_id, feature, term - avg(term) OVER (PARTITION BY feature) AS attribution, avg(z) OVER () AS base_value
FROM ({_LINEAR_TERMS}) WHERE coefficient != 0
"""

ATTRIBUTION_IMPORTANCE = f"""
SELECT dataset_name, feature, avg(abs(attribution)) AS mean_abs_attribution,
       row_number() OVER (PARTITION BY dataset_name ORDER BY avg(abs(attribution)) DESC, feature)::INT AS rank
FROM (
    SELECT *, coefficient * (coalesce(x, 0) - avg(coalesce(x, 0)) OVER (PARTITION BY dataset_name, feature))
              AS attribution
    FROM ({_LINEAR_TERMS})
) GROUP BY dataset_name, feature
"""

PARTIAL_DEPENDENCE = f"""
WITH terms AS (SELECT * FROM ({_LINEAR_TERMS}) WHERE coefficient != 0),
     ranges AS (
    SELECT feature, list_sort(list(DISTINCT x)) AS seen, quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high
    FROM terms WHERE x IS NOT NULL GROUP BY feature
), grids AS (
    SELECT feature, if(len(seen) < 50, seen, [low + (high - low) * step / 49 FOR step IN range(50)]) AS grid FROM ranges
)
SELECT feature, grid_index, grid_value, avg({_RISK_AT_GRID_VALUE}) AS mean_prediction
FROM (SELECT feature, unnest(range(len(grid)))::INT AS grid_index, unnest(grid) AS grid_value FROM grids)
JOIN terms USING (feature) GROUP BY ALL
"""

ICE_CURVES = f"""
SELECT row_id, grid_value, {_RISK_AT_GRID_VALUE} AS prediction,
       avg({_RISK_AT_GRID_VALUE}) OVER (PARTITION BY grid_value) AS mean_prediction
FROM ({_LINEAR_TERMS}), (SELECT DISTINCT exposure_loravide AS grid_value FROM labelled_dataset)
WHERE feature = 'exposure_loravide'
"""
