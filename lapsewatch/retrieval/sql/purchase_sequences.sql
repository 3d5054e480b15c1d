-- uses: history_lines
SELECT
    window_name, customer_id,
    row_number() OVER (
        PARTITION BY window_name, customer_id ORDER BY invoice_date, invoice, stock_code
    ) - 1 AS seq_no,
    stock_code
FROM history_lines
WHERE window_name <> 'val'
QUALIFY count(*) OVER (PARTITION BY window_name, customer_id) >= if(window_name = 'train', 5, 3)
