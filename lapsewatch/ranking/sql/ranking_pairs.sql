-- uses: placed_candidates, live_scores, baseline_features, item_popularity
SELECT
    customer_id, retrieval_rank, stock_code, relevance,
    score::DOUBLE AS score,
    ln(1 + greatest(score::DOUBLE, 0)) AS log_score,
    1 / nullif(retrieval_rank + 1, 0) AS inv_rank,
    p_churn, recency_days, frequency, monetary, mean_interval_days, product_diversity,
    item_log_orders, item_n_customers, item_avg_price
FROM placed_candidates
LEFT JOIN live_scores USING (customer_id)
LEFT JOIN (FROM baseline_features WHERE window_name = 'test') USING (customer_id)
LEFT JOIN (FROM item_popularity WHERE window_name = 'test') USING (stock_code)
