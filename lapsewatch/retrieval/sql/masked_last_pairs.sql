-- uses: encoded_sequences, item_vocabulary
SELECT
    customer_id,
    list_resize([]::BIGINT[], 50 - len(last_50), 0) || last_50[:-2] || [item_id] AS input_ids,
    last_50[-1] AS target_id
FROM encoded_sequences, item_vocabulary
WHERE window_name = 'train' AND kind = 'mask'
