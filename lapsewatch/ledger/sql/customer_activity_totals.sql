-- uses: clean_invoice_lines
SELECT
    customer_id,
    count(DISTINCT invoice) AS n_orders,
    sum(quantity)::BIGINT AS n_items,
    sum(revenue) AS revenue
FROM clean_invoice_lines
GROUP BY ALL
