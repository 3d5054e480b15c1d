-- uses: clean_invoice_lines
SELECT
    row_number() OVER (ORDER BY count(*) DESC, country)::INT AS country_rank,
    country,
    count(*) AS n_lines,
    count(*) / (SELECT count(*) FROM clean_invoice_lines) AS line_share
FROM clean_invoice_lines
WHERE country IS NOT NULL
GROUP BY country
QUALIFY country_rank <= 10
