-- uses: customer_history_vectors, usable_vectors
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) - 1)::INT
        AS retrieval_rank,
    item_internal_id, score, stock_code
FROM (
    SELECT customer_id, item_internal_id, stock_code, list_dot_product(embedding, direction) AS score
    FROM customer_history_vectors, usable_vectors
)
QUALIFY retrieval_rank < 50
