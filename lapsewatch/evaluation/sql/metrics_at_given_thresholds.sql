-- uses: labelled_scores, churn_score_metrics
SELECT
    model_name, window_name, threshold_no, customers, auc_roc, pr_auc, brier_score,
    cut AS threshold,
    coalesce(avg(churn) FILTER (p_churn >= cut), 0) AS precision,
    coalesce(avg((p_churn >= cut)::INT) FILTER (churn = 1), 0) AS recall,
    coalesce(2 * sum(churn * (p_churn >= cut)::INT) / nullif(sum(churn + (p_churn >= cut)::INT), 0), 0)
        AS f1,
    avg((p_churn >= cut)::INT) AS positive_rate,
    base_rate
FROM labelled_scores
JOIN churn_score_metrics USING (model_name, window_name),
    (VALUES (1, 0.4::DOUBLE), (2, 0.5::DOUBLE), (3, 0.7::DOUBLE)) AS given(threshold_no, cut)
WHERE p_churn IS NOT NULL
GROUP BY ALL
