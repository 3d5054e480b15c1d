-- uses: labelled_scores
WITH live AS (
    FROM labelled_scores
    WHERE model_name = 'deployed' AND window_name = 'test' AND p_churn IS NOT NULL
), bounds AS (
    SELECT
        unnest([50, 80, 95]) AS quantile_pct,
        unnest(quantile_cont(p_churn, [0.5, 0.8, 0.95])) AS threshold
    FROM live
), ranked AS (
    SELECT
        *,
        avg(churn) OVER (PARTITION BY quantile_pct ORDER BY p_churn DESC) AS precision_here,
        (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank
    FROM live JOIN bounds ON p_churn >= threshold - 1e-12
    WINDOW from_bottom AS (PARTITION BY quantile_pct ORDER BY p_churn)
)
SELECT
    quantile_pct,
    count(*) AS customers,
    (sum(churn * mid_rank) - sum(churn) * (sum(churn) + 1) / 2)
        / nullif(sum(churn) * sum(1 - churn), 0) AS auc_roc,
    avg(precision_here) FILTER (churn = 1) AS pr_auc,
    avg(pow(churn - least(greatest(p_churn, 0), 1), 2)) AS brier_score,
    threshold,
    avg(churn) AS precision,
    max(churn)::DOUBLE AS recall,
    2 * sum(churn) / sum(churn + 1) AS f1,
    avg(1) AS positive_rate,
    avg(churn) AS base_rate
FROM ranked
GROUP BY ALL
