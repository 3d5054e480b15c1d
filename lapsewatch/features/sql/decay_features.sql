-- uses: history_lines
WITH aged AS (
    SELECT *, epoch(feature_end - invoice_date) / 86400 AS age, pow(0.5, age / 30) AS weight
    FROM history_lines
)
SELECT
    window_name, customer_id,
    sum(weight * revenue) AS decay_revenue,
    sum(weight * quantity) AS decay_items,
    sum(weight) AS decay_n_events,
    sum(if(age <= 30, revenue, 0)) / (sum(revenue) + 1e-6) AS ratio_recent30_lifetime_rev,
    sum(if(age <= 7, revenue, 0)) / (sum(revenue) + 1e-6) AS ratio_recent7_lifetime_rev,
    sum(weight * revenue) / (sum(revenue) + 1e-6) AS decay_rev_over_lifetime
FROM aged
GROUP BY ALL
