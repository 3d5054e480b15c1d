-- uses: customer_activity_values
SELECT
    measure,
    count(*) AS customers,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.95) AS p95,
    quantile_cont(value, 0.99) AS p99,
    max(value) AS max_value
FROM customer_activity_values
GROUP BY ALL
