SELECT
    stock_code, item_internal_id,
    embedding::DOUBLE[] AS vector,
    greatest(sqrt(list_dot_product(vector, vector)), 1e-12) AS length,
    list_transform(vector, lambda x: x / length) AS direction
FROM item_vectors
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
