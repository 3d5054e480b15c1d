-- uses: clean_invoice_lines
WITH cutoffs AS (
    SELECT horizon_days, window_name, last_day - to_days(horizon_days * steps) AS feature_end
    FROM (SELECT max(invoice_date)::DATE::TIMESTAMP AS last_day FROM clean_invoice_lines),
        (VALUES (30), (60), (90), (180)) AS horizons(horizon_days),
        (VALUES ('train', 3), ('val', 2), ('test', 1)) AS offsets(window_name, steps)
), activity AS (
    SELECT
        horizon_days, window_name, feature_end, customer_id,
        bool_or(invoice_date < feature_end) AS known,
        bool_or(invoice_date >= feature_end AND invoice_date < feature_end + to_days(horizon_days))
            AS bought
    FROM cutoffs, clean_invoice_lines
    GROUP BY ALL
)
SELECT
    horizon_days, window_name, feature_end,
    count(*) FILTER (known) AS customers,
    count(*) FILTER (known AND NOT bought) AS churned,
    churned / nullif(customers, 0) AS churn_rate
FROM activity
GROUP BY horizon_days, window_name, feature_end
