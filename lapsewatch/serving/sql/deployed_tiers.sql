SELECT
    customer_id, window_name, p_churn,
    CASE WHEN p_churn >= 0.7 THEN 'high' WHEN p_churn >= 0.4 THEN 'medium' ELSE 'low' END
        AS risk_tier,
    CASE risk_tier WHEN 'high' THEN 20 WHEN 'medium' THEN 10 ELSE 0 END AS suggested_discount_pct
FROM model_scores
WHERE model_name = 'deployed' AND isfinite(p_churn)
