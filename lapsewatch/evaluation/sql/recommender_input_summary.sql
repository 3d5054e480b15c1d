-- uses: purchase_sequences, placed_candidates
WITH lengths AS (
    SELECT count(*) AS length FROM purchase_sequences WHERE window_name = 'train' GROUP BY customer_id
)
SELECT
    (SELECT count(*) FROM lengths) AS train_sequences,
    (SELECT median(length) FROM lengths) AS median_length,
    count(*) AS candidate_pairs,
    count(*) FILTER (relevance = 1) AS relevant_pairs,
    avg(relevance) AS relevance_rate
FROM placed_candidates
