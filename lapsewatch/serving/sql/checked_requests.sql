-- uses: live_scores
SELECT DISTINCT
    request_id, customer_id, p_churn, risk_tier, suggested_discount_pct,
    coalesce(top_k, 10) AS wanted,
    coalesce(use_llm_reranker, false) AS wants_reply_order,
    CASE
        WHEN customer_id IS NULL OR wanted NOT BETWEEN 1 AND 50 THEN 'invalid'
        WHEN p_churn IS NULL THEN 'unknown_customer'
    END AS refusal
FROM recommend_requests LEFT JOIN live_scores USING (customer_id)
