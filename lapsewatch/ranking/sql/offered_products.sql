-- No request or prompt takes more than 50 products.
SELECT customer_id, list(stock_code ORDER BY retrieval_rank)[:50] AS codes
FROM stored_candidates
WHERE stock_code IS NOT NULL
GROUP BY ALL
