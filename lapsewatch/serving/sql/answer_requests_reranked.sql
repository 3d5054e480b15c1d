-- uses: checked_requests, offered_products, latest_replies
WITH judged AS (
    SELECT *, coalesce(refusal, if(codes IS NULL, 'no_history', 'ok')) AS status
    FROM checked_requests
    LEFT JOIN offered_products USING (customer_id)
    LEFT JOIN latest_replies USING (customer_id)
)
SELECT
    request_id, customer_id, status, p_churn, risk_tier, suggested_discount_pct,
    wants_reply_order AND coalesce(readable, false) AS reranked,
    if(
        reranked,
        list_filter(reply_codes, lambda x: x IN codes[:least(wanted, 20)]),
        codes[:wanted]
    ) AS top_products
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, customer_id, status FROM judged WHERE status <> 'ok'
