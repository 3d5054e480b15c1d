-- uses: history_lines
SELECT
    window_name, customer_id, invoice,
    min(invoice_date) AS started,
    sum(revenue) AS revenue,
    sum(quantity) AS quantity,
    list(DISTINCT stock_code) AS basket,
    row_number() OVER (PARTITION BY window_name, customer_id ORDER BY min(invoice_date), invoice)
        AS order_no
FROM history_lines
GROUP BY window_name, customer_id, invoice
