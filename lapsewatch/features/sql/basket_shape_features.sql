-- uses: history_orders, customer_rfm
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY window_name, customer_id ORDER BY revenue) AS i,
        quantity / n_items AS p
    FROM history_orders JOIN customer_rfm USING (window_name, customer_id)
)
SELECT
    window_name, customer_id,
    max(revenue) AS basket_revenue_max,
    stddev_samp(revenue) AS basket_revenue_std,
    (2 * sum(i * revenue) - (count(*) + 1) * sum(revenue)) / (count(*) * sum(revenue))
        AS basket_revenue_gini,
    abs(sum(p * ln(p))) AS basket_size_entropy,
    max(product_diversity / n_items) AS unique_sku_rate
FROM ranked
GROUP BY ALL
