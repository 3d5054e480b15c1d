-- uses: labelled_scores
SELECT model_name, customer_id, churn, coalesce(p_churn, middle) AS p_churn, was_filled
FROM (
    SELECT *, median(p_churn) OVER (PARTITION BY model_name) AS middle, p_churn IS NULL AS was_filled
    FROM labelled_scores
    WHERE window_name = 'test'
)
WHERE middle IS NOT NULL
