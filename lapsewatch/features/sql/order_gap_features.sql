-- uses: history_orders
WITH gaps AS (
    SELECT
        *,
        date_sub(
            'day',
            lag(started) OVER (PARTITION BY window_name, customer_id ORDER BY order_no),
            started
        )::INT AS gap
    FROM history_orders
)
SELECT
    window_name, customer_id,
    avg(gap) AS interval_mean,
    if(count(*) = 1, 0, stddev_samp(gap)) AS interval_std,
    min(gap) AS interval_min,
    max(gap) AS interval_max,
    arg_max(gap, order_no) / nullif(avg(gap), 0) AS last_gap_over_mean
FROM gaps
GROUP BY ALL
