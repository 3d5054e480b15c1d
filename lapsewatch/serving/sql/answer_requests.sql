-- uses: checked_requests, clean_invoice_lines, usable_vectors
WITH recent AS (
    SELECT customer_id, vector
    FROM clean_invoice_lines JOIN usable_vectors USING (stock_code)
    WHERE customer_id IN (SELECT customer_id FROM checked_requests)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY invoice_date DESC, invoice DESC, stock_code DESC
    ) <= 50
), means AS (
    SELECT customer_id, list(x ORDER BY i) AS mean, greatest(sqrt(sum(x * x)), 1e-12) AS norm
    FROM (SELECT customer_id, i, avg(vector[i]) AS x FROM recent, range(1, 65) a(i) GROUP BY ALL)
    GROUP BY ALL
), scored AS (
    SELECT customer_id, stock_code, list_dot_product(mean, direction) / norm AS score
    FROM means, usable_vectors
), nearest AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) - 1)::INT
            AS rank
    FROM scored
    QUALIFY rank < 50
), judged AS (
    SELECT *, coalesce(refusal, if(products IS NULL, 'no_history', 'ok')) AS status
    FROM checked_requests
    LEFT JOIN (
        SELECT customer_id, list(struct_pack(stock_code, score, rank) ORDER BY rank) AS products
        FROM nearest
        GROUP BY ALL
    ) USING (customer_id)
)
SELECT
    request_id, customer_id, status, p_churn, risk_tier, suggested_discount_pct,
    products[:wanted] AS top_products
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, customer_id, status FROM judged WHERE status <> 'ok'
