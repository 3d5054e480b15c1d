SELECT
    invoice_date::DATE AS invoice_day,
    count(*) AS raw_rows,
    count(*) FILTER (quantity <= 0) AS returns,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(*) FILTER (customer_id IS NULL) AS null_customers
FROM invoice_lines
GROUP BY ALL
