-- uses: history_lines, high_risk_customers
SELECT customer_id, list_rank, stock_code, n_lines
FROM high_risk_customers, (
    SELECT
        (row_number() OVER (ORDER BY count(*) DESC, stock_code) - 1)::INT AS list_rank,
        stock_code,
        count(*) AS n_lines
    FROM history_lines
    WHERE window_name = 'test'
    GROUP BY stock_code
    QUALIFY list_rank < 10
)
