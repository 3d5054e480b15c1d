-- uses: ingest_invoice_exports
SELECT
    invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
    (quantity * price)::DECIMAL(18, 2) AS revenue,
    min(file_name) AS first_file
FROM ingest_invoice_exports
WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
    AND upper(stock_code) NOT IN
        ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE', 'C2', 'TEST', 'ADJUST')
GROUP BY ALL
