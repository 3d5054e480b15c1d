-- uses: purchase_sequences, item_vocabulary
SELECT
    window_name, customer_id,
    coalesce(list(item_id ORDER BY seq_no) FILTER (item_id IS NOT NULL), []) AS ids,
    ids[greatest(len(ids) - 49, 1):] AS last_50,
    ids[greatest(len(ids) - 50, 1):] AS last_51
FROM purchase_sequences LEFT JOIN item_vocabulary USING (stock_code)
GROUP BY window_name, customer_id
