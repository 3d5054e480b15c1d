-- uses: churn_labels
SELECT model_name, window_name, customer_id, churn, if(isfinite(p_churn), p_churn, NULL) AS p_churn
FROM model_scores JOIN churn_labels USING (window_name, customer_id)
