SELECT
    model_name, window_name,
    count(*) AS customers,
    count(score) AS scored,
    avg(score) AS mean_score,
    stddev_samp(score) AS std_score
FROM (SELECT *, if(isfinite(p_churn), p_churn, NULL) AS score FROM model_scores)
GROUP BY ALL
