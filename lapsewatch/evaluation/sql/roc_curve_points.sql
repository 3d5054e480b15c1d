-- uses: threshold_counts
SELECT model_name, point_no, threshold, fpr, tpr, sum(strip) OVER (PARTITION BY model_name) AS area
FROM (
    SELECT
        *,
        misses / negatives AS fpr,
        hits / positives AS tpr,
        (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS strip
    FROM threshold_counts
    WHERE positives > 0 AND negatives > 0
    WINDOW along AS (PARTITION BY model_name ORDER BY point_no)
)
