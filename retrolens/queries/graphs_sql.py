"""DuckDB SQL equivalents of the stored-graph queries, computed over dense weight matrices."""

_VARIABLES = """
SELECT graph_id, source_feature AS feature FROM edge_weights UNION SELECT graph_id, target_feature FROM edge_weights
"""

_EDGES = f"""
SELECT graph_id, sources.feature AS source_feature, targets.feature AS target_feature
FROM ({_VARIABLES}) sources JOIN ({_VARIABLES}) targets USING (graph_id) WHERE sources.feature != targets.feature
"""

_DENSE_WEIGHTS = f"""
SELECT graph_id, source_feature, target_feature, coalesce(weight, 0) AS w
FROM ({_EDGES}) JOIN (SELECT DISTINCT graph_id, replicate FROM edge_weights) USING (graph_id)
LEFT JOIN edge_weights USING (graph_id, replicate, source_feature, target_feature)
"""


def _median_sql(expr: str) -> str:
    sorted_values = f"list_sort(list({expr}))"
    return f"({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]) / 2"


EDGE_CONSTRAINTS = f"""
SELECT *, target_feature = 'age_at_outcome' OR source_feature = 'outcome' AS forbidden_minimal,
       target_feature = 'age_at_outcome'
       OR source_feature = 'outcome' AND regexp_matches(target_feature, '^(condition|exposure)_')
       OR starts_with(source_feature, 'exposure_') AND starts_with(target_feature, 'condition_') AS forbidden_tiered
FROM ({_EDGES})
"""

EDGE_STABILITY = f"""
SELECT *, selection_freq >= 0.8 AND sign_consistency >= 0.8 AND median_abs_effect >= 0.02 AS kept,
       if(kept, median_effect, 0) AS pruned_effect
FROM (
    SELECT graph_id, source_feature, target_feature, count(*) FILTER (abs(w) >= 0.02) / count(*) AS selection_freq,
           greatest(count(*) FILTER (w >= 0.02), count(*) FILTER (w <= -0.02))
               / greatest(count(*) FILTER (abs(w) >= 0.02), 1) AS sign_consistency,
           {_median_sql("abs(w)")} AS median_abs_effect, {_median_sql("w")} AS median_effect
    FROM ({_DENSE_WEIGHTS}) GROUP BY ALL
)
"""

EDGE_INTERVAL_PRUNING = f"""
SELECT graph_id, source_feature, target_feature, quantile_cont(w, 0.025) AS ci_low, quantile_cont(w, 0.975) AS ci_high,
       avg(w) AS mean_effect, ci_low > 0 OR ci_high < 0 AS kept, if(kept, median(w), 0) AS pruned_effect
FROM ({_DENSE_WEIGHTS}) GROUP BY graph_id, source_feature, target_feature
"""

_EFFECTS_CTE = f"""
effects AS MATERIALIZED (
    SELECT graph_id, source_feature AS feature, target_feature AS target, pruned_effect AS effect
    FROM ({EDGE_STABILITY})
), causes AS (SELECT graph_id, feature, effect AS to_outcome FROM effects WHERE target = 'outcome' AND effect != 0)
"""

ALL_EFFECTS_RANKED = f"""
SELECT graph_id, source_feature, target_feature, pruned_effect,
       row_number() OVER (PARTITION BY graph_id ORDER BY pruned_effect DESC, source_feature, target_feature)::INT
           AS rank
FROM ({EDGE_STABILITY})
"""

EFFECTS_TO_OUTCOME = f"""
WITH {_EFFECTS_CTE}
SELECT graph_id, feature, effect AS pruned_effect, abs(effect) AS rank_score,
       row_number() OVER (PARTITION BY graph_id ORDER BY abs(effect) DESC, feature)::INT AS rank
FROM effects WHERE target = 'outcome'
"""

SHARED_PARENTS = f"""
WITH {_EFFECTS_CTE}
SELECT graph_id, target AS drug, feature, effect AS to_drug, to_outcome,
       abs(effect) AS abs_to_drug, abs(to_outcome) AS abs_to_outcome,
       row_number() OVER (PARTITION BY graph_id, target ORDER BY abs(to_outcome) DESC, feature)::INT AS rank
FROM effects JOIN causes USING (graph_id, feature) WHERE starts_with(target, 'exposure_')
"""

DRUG_ONLY_PARENTS = f"""
WITH {_EFFECTS_CTE}
SELECT graph_id, target AS drug, feature, effect AS to_drug, abs(effect) AS abs_to_drug,
       row_number() OVER (PARTITION BY graph_id, target ORDER BY abs(effect) DESC, feature)::INT AS rank
FROM effects ANTI JOIN causes USING (graph_id, feature) WHERE starts_with(target, 'exposure_') AND effect != 0
"""

OUTCOME_ANCESTORS = f"""
WITH RECURSIVE {_EFFECTS_CTE}, sizes AS (SELECT graph_id, count(*) AS variables FROM ({_VARIABLES}) GROUP BY graph_id),
walks(graph_id, target, hops) AS (
    SELECT graph_id, feature, 1 FROM causes
    UNION
    SELECT graph_id, feature, hops + 1 FROM walks JOIN effects USING (graph_id, target) JOIN sizes USING (graph_id)
    WHERE effect != 0 AND feature != 'outcome' AND hops < variables
)
SELECT graph_id, target AS feature, min(hops) AS hops FROM walks GROUP BY ALL
"""

DRUG_EFFECT_REPORT = f"""
WITH {_EFFECTS_CTE}, into_drug AS (SELECT * FROM effects WHERE target = 'exposure_ferrozane'), sections AS (
    SELECT graph_id, 'from_drug' AS section, target AS feature, effect, NULL::DOUBLE AS drug_effect
    FROM effects WHERE effects.feature = 'exposure_ferrozane'
    UNION ALL SELECT graph_id, 'into_drug', feature, effect, NULL FROM into_drug
    UNION ALL SELECT graph_id, 'into_outcome', feature, to_outcome, NULL FROM causes
    UNION ALL SELECT graph_id, 'shared', feature, to_outcome, effect
    FROM causes JOIN into_drug USING (graph_id, feature)
    UNION ALL SELECT graph_id, 'drug_only', feature, effect, NULL
    FROM into_drug ANTI JOIN causes USING (graph_id, feature) WHERE effect != 0
)
SELECT *, row_number() OVER (
           PARTITION BY graph_id, section
           ORDER BY if(section IN ('shared', 'drug_only'), abs(effect), effect) DESC, feature
       )::INT AS rank
FROM sections
WHERE graph_id IN (SELECT graph_id FROM ({_VARIABLES}) WHERE feature = 'outcome')
  AND graph_id IN (SELECT graph_id FROM ({_VARIABLES}) WHERE feature = 'exposure_ferrozane')
"""
