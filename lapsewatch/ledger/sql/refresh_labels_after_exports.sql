-- uses: merge_exports_into_clean, churn_labels
WITH cutoffs AS (
    SELECT window_name, last_day - to_days(days_back) AS feature_end
    FROM (SELECT max(invoice_date)::DATE::TIMESTAMP AS last_day FROM merge_exports_into_clean),
        (VALUES ('train', 270), ('val', 180), ('test', 90)) AS offsets(window_name, days_back)
), fresh AS (
    SELECT
        window_name, customer_id, feature_end,
        max(invoice_date) FILTER (invoice_date < feature_end) AS last_purchase_pre,
        bool_and(invoice_date < feature_end OR invoice_date >= feature_end + INTERVAL 90 DAY)::INT
            AS churn
    FROM cutoffs, merge_exports_into_clean
    GROUP BY ALL
    HAVING last_purchase_pre IS NOT NULL
)
SELECT
    fresh.*,
    held.churn AS previous_churn,
    CASE
        WHEN held.churn IS NULL THEN 'inserted'
        WHEN held.churn = fresh.churn AND held.last_purchase_pre = fresh.last_purchase_pre
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM fresh LEFT JOIN churn_labels held USING (window_name, customer_id)
