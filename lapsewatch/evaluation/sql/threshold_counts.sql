-- uses: aligned_scores
WITH steps AS (
    SELECT model_name, p_churn AS threshold, sum(churn) AS churners, sum(1 - churn) AS stayers
    FROM aligned_scores
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM aligned_scores
)
SELECT
    model_name, threshold,
    row_number() OVER from_top - 1 AS point_no,
    sum(churners) OVER from_top AS hits,
    sum(stayers) OVER from_top AS misses,
    sum(churners) OVER (PARTITION BY model_name) AS positives,
    sum(stayers) OVER (PARTITION BY model_name) AS negatives
FROM steps
WINDOW from_top AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
