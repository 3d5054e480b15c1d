-- uses: label_period_purchases
SELECT
    stored_candidates.*,
    row_number() OVER in_order AS place,
    count(stock_code) OVER in_order AS product_place,
    (window_name IS NOT NULL)::INT AS relevance
FROM stored_candidates
LEFT JOIN (FROM label_period_purchases WHERE window_name = 'test') USING (customer_id, stock_code)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY retrieval_rank)
