-- uses: encoded_sequences
SELECT customer_id, len(last_50)::INT AS n_known, list_resize(last_50, 50, 0) AS input_ids
FROM encoded_sequences
WHERE window_name = 'test'
