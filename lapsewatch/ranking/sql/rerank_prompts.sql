-- uses: clean_invoice_lines, placed_candidates, item_catalog
WITH recent AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY invoice_date DESC, invoice DESC, stock_code DESC, description DESC NULLS LAST
        ) AS back
    FROM clean_invoice_lines
    QUALIFY back <= 30
), bought AS (
    SELECT
        customer_id,
        string_agg(
            '- ' || stock_code || ': ' || coalesce(description, '?'), chr(10) ORDER BY back DESC
        ) AS purchases
    FROM recent
    GROUP BY ALL
), offered AS (
    SELECT
        customer_id,
        string_agg(
            '- ' || stock_code || ': ' || coalesce(description, '?')
                || ' (price=' || coalesce(price::VARCHAR, '0.00')
                || ', score=' || printf('%.3f', score::DOUBLE) || ')',
            chr(10) ORDER BY place
        ) AS candidates
    FROM placed_candidates LEFT JOIN item_catalog USING (stock_code)
    WHERE stock_code IS NOT NULL AND product_place <= 20
    GROUP BY ALL
)
SELECT
    customer_id,
    concat_ws(
        chr(10),
        'Customer''s recent purchases:', coalesce(purchases, ''), '',
        'Candidate products to reorder:', candidates, '',
        'Return a JSON array of stock_codes in the optimal order.'
    ) AS prompt
FROM offered LEFT JOIN bought USING (customer_id)
