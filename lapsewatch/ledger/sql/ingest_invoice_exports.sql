WITH split AS (
    SELECT
        file_name,
        raw_line,
        regexp_full_match(raw_line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){7}') AS shaped,
        list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
            lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
        ) AS f
    FROM export_lines
    WHERE raw_line NOT IN
        ('', 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country')
), typed AS (
    SELECT
        *,
        if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS units,
        if(
            regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[5] NOT LIKE '0000%',
            try_strptime(f[5], '%Y-%m-%d %H:%M:%S'),
            NULL
        ) AS sold_at,
        if(regexp_full_match(f[6], '[+-]?\d+(\.\d\d?)?'), try_cast(f[6] AS DECIMAL(12, 2)), NULL)
            AS unit_price,
        try_cast(regexp_extract(f[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS buyer,
        shaped AND f[1] IS NOT NULL AND f[2] IS NOT NULL AND sold_at IS NOT NULL
            AND (f[4] IS NULL OR units IS NOT NULL)
            AND (f[6] IS NULL OR unit_price IS NOT NULL)
            AND (f[7] IS NULL OR buyer IS NOT NULL) AS accepted
    FROM split
)
SELECT
    file_name, f[1] AS invoice, f[2] AS stock_code, f[3] AS description, units AS quantity,
    sold_at AS invoice_date, unit_price AS price, buyer AS customer_id, f[8] AS country
FROM typed
WHERE accepted
UNION ALL BY NAME
SELECT file_name, raw_line AS bad_line FROM typed WHERE NOT accepted
