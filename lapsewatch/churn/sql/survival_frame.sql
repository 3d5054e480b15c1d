-- uses: baseline_features, churn_labels
SELECT
    customer_id,
    greatest(tenure_days - recency_days, 1) AS duration,
    churn AS event,
    [
        recency_days, tenure_days, frequency, monetary, n_items,
        avg_basket_revenue, avg_basket_items, avg_basket_skus,
        mean_interval_days, std_interval_days, product_diversity, country_changes,
        orders_last_7d, revenue_last_7d, items_last_7d,
        orders_last_30d, revenue_last_30d, items_last_30d,
        orders_last_90d, revenue_last_90d, items_last_90d,
        revenue_per_order, items_per_order, recency_over_tenure, recent_share_30d
    ]::DOUBLE[] || country_flags::DOUBLE[] AS covariates
FROM baseline_features JOIN churn_labels USING (window_name, customer_id)
WHERE window_name = 'train' AND mean_interval_days IS NOT NULL
