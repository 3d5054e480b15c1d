-- uses: history_lines, top_countries
SELECT
    window_name, customer_id,
    country AS last_country,
    list_transform(range(1, 9), lambda i: coalesce(names[i] = country, false)::INT) AS country_flags
FROM history_lines, (SELECT list(country ORDER BY country_rank) AS names FROM top_countries)
QUALIFY row_number() OVER (
    PARTITION BY window_name, customer_id
    ORDER BY invoice_date DESC, invoice DESC, stock_code DESC, country DESC NULLS LAST
) = 1
