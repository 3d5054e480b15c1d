-- uses: history_orders, customer_rfm
WITH paired AS (
    SELECT *, lag(basket) OVER (PARTITION BY window_name, customer_id ORDER BY order_no) AS previous
    FROM history_orders JOIN customer_rfm USING (window_name, customer_id)
)
SELECT
    window_name, customer_id,
    avg(len(list_intersect(basket, previous)) / list_unique(basket || previous))
        FILTER (order_no > 1) AS avg_basket_jaccard,
    if(count(*) > 1, 1 - max(product_diversity) / sum(len(basket)), NULL) AS repeat_sku_rate
FROM paired
GROUP BY ALL
