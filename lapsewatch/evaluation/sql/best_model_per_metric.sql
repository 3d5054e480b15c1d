-- uses: churn_score_metrics
SELECT metric, model_name, best_value, customers
FROM churn_score_metrics UNPIVOT (best_value FOR metric IN (auc_roc, pr_auc, brier_score))
WHERE window_name = 'test'
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY if(metric = 'brier_score', best_value, -best_value), model_name
) = 1
