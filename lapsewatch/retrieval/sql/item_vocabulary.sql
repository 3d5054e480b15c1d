-- uses: purchase_sequences
WITH codes AS (
    SELECT DISTINCT stock_code FROM purchase_sequences WHERE window_name = 'train'
)
SELECT row_number() OVER (ORDER BY stock_code) AS item_id, stock_code, 'item' AS kind FROM codes
UNION ALL
SELECT 0, NULL, 'pad'
UNION ALL
SELECT count(*) + 1, NULL, 'mask' FROM codes
