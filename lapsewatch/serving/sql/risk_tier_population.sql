-- uses: live_scores
SELECT
    tiers.*,
    count(customer_id) AS customers,
    customers / nullif((SELECT count(*) FROM live_scores), 0) AS customer_share
FROM (VALUES ('high', 20), ('medium', 10), ('low', 0)) AS tiers(risk_tier, suggested_discount_pct)
LEFT JOIN live_scores USING (risk_tier, suggested_discount_pct)
GROUP BY tiers.risk_tier, tiers.suggested_discount_pct
