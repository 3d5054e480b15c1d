-- uses: label_period_purchases
SELECT
    customer_id, stock_code,
    dense_rank() OVER (ORDER BY customer_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY stock_code) - 1 AS item_index
FROM label_period_purchases
WHERE window_name = 'train'
