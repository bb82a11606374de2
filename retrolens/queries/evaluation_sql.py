"""DuckDB SQL equivalents of the evaluation queries."""


def _ranking_metrics_sql(group_cols: str) -> str:
    """Return SQL for AUC (rank-sum formula) and average precision (mean precision at each positive)."""
    return f"""
    SELECT {group_cols}, count(*) AS scored_rows,
           (sum(mean_rank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2)
               / nullif(sum(y_true) * sum(1 - y_true), 0) AS auc,
           coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
               avg(y_true) OVER (PARTITION BY {group_cols} ORDER BY y_prob DESC) AS precision_here
        FROM scored_set WHERE y_prob IS NOT NULL
        WINDOW ascending AS (PARTITION BY {group_cols} ORDER BY y_prob)
    ) GROUP BY {group_cols}
    """


def confusion_counts_sql(group_cols: str) -> str:
    """Return SQL for the confusion matrix counts per group."""
    return f"""
    SELECT {group_cols}, sum((1 - y_true) * (1 - y_pred))::BIGINT AS tn, sum((1 - y_true) * y_pred)::BIGINT AS fp,
           sum(y_true * (1 - y_pred))::BIGINT AS fn, sum(y_true * y_pred)::BIGINT AS tp
    FROM scored_set GROUP BY {group_cols}
    """


CLASSIFICATION_METRICS = f"""
SELECT model_name, k, fold,
       (sum(tp + fn) OVER run)::BIGINT AS n_positive, (sum(tn + fp) OVER run)::BIGINT AS n_negative,
       tn, fp, fn, tp, auc, pr_auc, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1_macro,
       fp / greatest(fp + tn, 1) AS type1_error, fn / greatest(fn + tp, 1) AS type2_error
FROM ({confusion_counts_sql("model_name, k, fold")})
LEFT JOIN ({_ranking_metrics_sql("model_name, k, fold")}) USING (model_name, k, fold)
WINDOW run AS (PARTITION BY model_name, k)
"""

POOLED_RANKING_METRICS = f"""
SELECT model_name, k, coalesce(scored_rows, 0) AS scored_rows, auc, pr_auc AS average_precision
FROM (SELECT DISTINCT model_name, k FROM scored_set)
LEFT JOIN ({_ranking_metrics_sql("model_name, k")}) USING (model_name, k)
"""

THRESHOLD_SCAN = """
WITH counted AS (
    SELECT model_name, k, step, threshold, sum(y_true) AS positives, sum(1 - y_true) AS negatives,
           count(*) FILTER (y_prob >= threshold AND y_true = 1) AS tp,
           count(*) FILTER (y_prob >= threshold AND y_true = 0) AS fp
    FROM scored_set, (SELECT range::INT AS step, (99 + 49 * range)::DOUBLE / 9900 AS threshold FROM range(199))
    WHERE y_prob IS NOT NULL GROUP BY ALL
)
SELECT model_name, k, step, threshold, tp, fp,
       list_avg([tp / nullif(positives, 0), 1 - fp / nullif(negatives, 0)]) AS balanced_accuracy,
       row_number() OVER (
           PARTITION BY model_name, k ORDER BY tp * greatest(negatives, 1) - fp * greatest(positives, 1) DESC, step
       ) = 1 AS is_best
FROM counted
"""

CROSS_FITTED_THRESHOLDS = """
WITH counted AS (
    SELECT model_name, k, fold, threshold,
           count(*) FILTER (y_prob < threshold AND y_true = 0) AS tn,
           count(*) FILTER (y_prob >= threshold AND y_true = 0) AS fp,
           count(*) FILTER (y_prob < threshold AND y_true = 1) AS fn,
           count(*) FILTER (y_prob >= threshold AND y_true = 1) AS tp
    FROM scored_set, (SELECT (99 + 49 * range)::DOUBLE / 9900 AS threshold FROM range(199))
    WHERE y_prob IS NOT NULL GROUP BY ALL
), rated AS (
    SELECT *, list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy FROM counted
), elsewhere AS (
    SELECT model_name, k, own.fold, threshold, sum(tp) AS hits, sum(fp) AS alarms,
           sum(tp + fn) AS positives, sum(tn + fp) AS negatives
    FROM (SELECT DISTINCT model_name, k, fold FROM counted) own JOIN counted USING (model_name, k)
    WHERE counted.fold != own.fold GROUP BY ALL
), choices AS (
    SELECT model_name, k, fold,
           first(threshold ORDER BY hits * negatives - alarms * positives DESC, threshold) AS chosen
    FROM elsewhere WHERE positives > 0 AND negatives > 0 GROUP BY ALL
), untuned AS (
    SELECT model_name, k, fold, balanced_accuracy AS untuned_balanced_accuracy FROM rated WHERE threshold = 0.5
)
SELECT * EXCLUDE (chosen)
FROM rated JOIN untuned USING (model_name, k, fold) LEFT JOIN choices USING (model_name, k, fold)
WHERE threshold = coalesce(chosen, 0.5)
"""

SCORES_TO_PROBABILITIES = """
SELECT case_id, model_name, k, fold,
       coalesce(y_prob, (decision_score - min(decision_score) OVER scores)
                        / (max(decision_score) OVER scores - min(decision_score) OVER scores + 1e-12), 0)
           AS probability,
       if(y_prob IS NOT NULL, 'probability', if(decision_score IS NOT NULL, 'rescaled', 'none')) AS method
FROM scored_set WINDOW scores AS (PARTITION BY model_name, k, fold)
"""

FOLD_SUMMARY = f"""
SELECT model_name, k, count(*)::INT AS folds, count(auc)::INT AS auc_folds,
       avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std,
       avg(balanced_accuracy) AS balanced_accuracy_mean, stddev_pop(balanced_accuracy) AS balanced_accuracy_std,
       avg(recall) AS recall_mean, stddev_pop(recall) AS recall_std
FROM ({CLASSIFICATION_METRICS}) GROUP BY ALL
"""

AUC_BY_FEATURE_COUNT = f"""
WITH curve AS (SELECT k, count(auc) AS evaluations, avg(auc) AS mean_auc FROM ({CLASSIFICATION_METRICS}) GROUP BY k)
SELECT *, max(mean_auc) OVER () AS max_auc,
       (SELECT k FROM curve WHERE mean_auc IS NOT NULL ORDER BY mean_auc DESC, k LIMIT 1) AS best_k
FROM curve
"""
