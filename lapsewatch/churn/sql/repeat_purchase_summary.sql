-- uses: history_lines
WITH purchase_days AS (
    SELECT
        window_name, customer_id, feature_end,
        invoice_date::DATE AS day,
        sum(revenue) AS revenue,
        row_number() OVER (PARTITION BY window_name, customer_id ORDER BY day) AS day_no
    FROM history_lines
    GROUP BY window_name, customer_id, feature_end, day
)
SELECT
    window_name, customer_id,
    (count(*) - 1)::INT AS frequency,
    (max(day) - min(day))::INT AS recency,
    (max(feature_end)::DATE - min(day))::INT AS age_days,
    coalesce(avg(revenue) FILTER (day_no > 1), 0) AS monetary_value
FROM purchase_days
GROUP BY ALL
