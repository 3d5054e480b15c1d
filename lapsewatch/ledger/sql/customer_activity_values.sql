-- uses: customer_activity_totals
SELECT
    unnest(['n_orders', 'n_items', 'revenue']) AS measure,
    unnest([n_orders::DOUBLE, n_items::DOUBLE, revenue::DOUBLE]) AS value
FROM customer_activity_totals
