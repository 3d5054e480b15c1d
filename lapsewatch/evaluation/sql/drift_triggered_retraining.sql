-- uses: feature_drift_check, churn_labels
SELECT
    count(*)::INT AS features_checked,
    coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
    avg(drifted::INT) AS drift_share,
    drift_share >= 0.5 AS retrained,
    if(retrained, (SELECT count(*) FROM churn_labels WHERE window_name = 'test'), 0)
        AS scored_customers
FROM feature_drift_check
