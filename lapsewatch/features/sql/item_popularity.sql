-- uses: history_lines
SELECT
    window_name, stock_code,
    count(DISTINCT invoice) AS item_n_orders,
    count(DISTINCT customer_id) AS item_n_customers,
    avg(price) AS item_avg_price,
    sum(revenue) AS item_total_revenue,
    ln(1 + item_n_orders) AS item_log_orders,
    dense_rank() OVER (PARTITION BY window_name ORDER BY item_n_orders DESC) AS pop_rank
FROM history_lines
GROUP BY window_name, stock_code
