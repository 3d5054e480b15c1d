SELECT
    count(*) AS raw_rows,
    min(invoice_date) AS first_date,
    max(invoice_date) AS last_date,
    count(*) - count(invoice) AS null_invoice,
    count(*) - count(stock_code) AS null_stock_code,
    count(*) - count(description) AS null_description,
    count(*) - count(quantity) AS null_quantity,
    count(*) - count(invoice_date) AS null_invoice_date,
    count(*) - count(price) AS null_price,
    count(*) - count(customer_id) AS null_customer_id,
    count(*) - count(country) AS null_country,
    count(*) FILTER (quantity <= 0) AS returns,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    returns / nullif(raw_rows, 0) AS return_rate,
    nonpositive_prices / nullif(raw_rows, 0) AS nonpositive_price_rate,
    null_customer_id / nullif(raw_rows, 0) AS null_customer_rate
FROM invoice_lines
