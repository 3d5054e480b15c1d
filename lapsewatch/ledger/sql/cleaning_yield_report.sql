-- uses: clean_invoice_lines
WITH passing AS (
    SELECT
        count(*) AS raw_rows,
        count(customer_id) AS with_customer,
        count(customer_id) FILTER (quantity > 0 AND price > 0) AS positive,
        count(customer_id) FILTER (
            quantity > 0 AND price > 0 AND upper(stock_code) NOT IN
                ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE', 'C2', 'TEST', 'ADJUST')
        ) AS of_products
    FROM invoice_lines
), kept AS (
    SELECT
        count(*) AS clean_rows,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT stock_code) AS products,
        min(invoice_date) AS first_date,
        max(invoice_date) AS last_date
    FROM clean_invoice_lines
)
SELECT
    raw_rows,
    raw_rows - with_customer AS dropped_no_customer,
    with_customer - positive AS dropped_nonpositive,
    positive - of_products AS dropped_non_product,
    of_products - clean_rows AS dropped_repeats,
    clean_rows,
    clean_rows / nullif(raw_rows, 0) AS kept_share,
    customers, products, first_date, last_date
FROM passing, kept
