-- uses: labelled_scores
WITH ranked AS (
    SELECT
        *,
        sum(churn) OVER from_top AS hits,
        count(*) OVER from_top AS flagged,
        (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank,
        sum(churn) OVER (PARTITION BY model_name, window_name) AS positives
    FROM labelled_scores
    WHERE p_churn IS NOT NULL
    WINDOW from_top AS (PARTITION BY model_name, window_name ORDER BY p_churn DESC),
        from_bottom AS (PARTITION BY model_name, window_name ORDER BY p_churn)
), best AS (
    SELECT
        model_name, window_name,
        first(p_churn ORDER BY 2 * hits / (flagged + positives) DESC, p_churn) AS cut
    FROM ranked
    GROUP BY ALL
), chosen AS (
    SELECT own.model_name, own.window_name, coalesce(val.cut, own.cut) AS cut
    FROM best own
    LEFT JOIN best val
        ON val.model_name = own.model_name AND val.window_name = 'val' AND own.window_name = 'test'
)
SELECT
    model_name, window_name,
    count(*) AS customers,
    (sum(churn * mid_rank) - sum(churn) * (sum(churn) + 1) / 2)
        / nullif(sum(churn) * sum(1 - churn), 0) AS auc_roc,
    avg(hits / flagged) FILTER (churn = 1) AS pr_auc,
    avg(pow(churn - least(greatest(p_churn, 0), 1), 2)) AS brier_score,
    cut AS threshold,
    coalesce(avg(churn) FILTER (p_churn >= cut), 0) AS precision,
    coalesce(avg((p_churn >= cut)::INT) FILTER (churn = 1), 0) AS recall,
    coalesce(2 * sum(churn * (p_churn >= cut)::INT) / nullif(sum(churn + (p_churn >= cut)::INT), 0), 0)
        AS f1,
    avg((p_churn >= cut)::INT) AS positive_rate,
    avg(churn) AS base_rate
FROM ranked JOIN chosen USING (model_name, window_name)
GROUP BY ALL
