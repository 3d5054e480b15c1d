-- uses: encoded_sequences
SELECT
    customer_id,
    list_resize(last_51[:-2], 50, 0) AS input_ids,
    list_resize(last_51[2:], 50, 0) AS target_ids
FROM encoded_sequences
WHERE window_name = 'train'
