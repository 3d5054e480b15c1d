-- uses: clean_invoice_lines
SELECT invoice_date::DATE AS invoice_day, count(*) AS n_lines FROM clean_invoice_lines GROUP BY ALL
