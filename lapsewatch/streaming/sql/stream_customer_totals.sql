-- uses: clean_invoice_lines
SELECT
    customer_id,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice) AS n_orders,
    sum(quantity)::BIGINT AS n_items,
    sum(revenue) AS revenue
FROM clean_invoice_lines
GROUP BY ALL
