-- uses: history_lines, item_popularity
SELECT
    window_name, customer_id,
    avg(item_log_orders) AS avg_item_popularity,
    avg(item_avg_price) AS avg_item_price_tier,
    min(pop_rank) AS max_item_pop_rank,
    avg((pop_rank > 1000)::INT) AS long_tail_share
FROM history_lines JOIN item_popularity USING (window_name, stock_code)
GROUP BY ALL
