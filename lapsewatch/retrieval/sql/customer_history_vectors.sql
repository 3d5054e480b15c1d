-- uses: purchase_sequences, usable_vectors
WITH recent AS (
    SELECT customer_id, vector
    FROM purchase_sequences JOIN usable_vectors USING (stock_code)
    WHERE window_name = 'test'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no DESC) <= 50
), means AS (
    SELECT customer_id, i, count(*) AS n, avg(vector[i]) AS x
    FROM recent, range(1, 65) AS axes(i)
    GROUP BY ALL
), vectors AS (
    SELECT customer_id, max(n) AS n, list(x ORDER BY i) AS mean, sqrt(sum(x * x)) AS length
    FROM means
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(n, 0)::INT AS n_known,
    coalesce(
        list_transform(mean, lambda x: x / greatest(length, 1e-12)),
        list_resize([]::DOUBLE[], 64, 0)
    ) AS embedding
FROM (SELECT DISTINCT customer_id FROM purchase_sequences WHERE window_name = 'test')
LEFT JOIN vectors USING (customer_id)
