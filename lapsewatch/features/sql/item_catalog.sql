-- uses: clean_invoice_lines
SELECT stock_code, description, price
FROM clean_invoice_lines
QUALIFY row_number() OVER (
    PARTITION BY stock_code ORDER BY invoice_date, invoice, price, description NULLS FIRST
) = 1
