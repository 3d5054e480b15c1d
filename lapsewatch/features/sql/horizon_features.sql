-- uses: history_lines
SELECT
    window_name, customer_id,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 7 DAY) AS orders_last_7d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 7 DAY), 0) AS revenue_last_7d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 7 DAY), 0)::BIGINT AS items_last_7d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 7 DAY) AS unique_skus_last_7d,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 14 DAY) AS orders_last_14d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 14 DAY), 0) AS revenue_last_14d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 14 DAY), 0)::BIGINT AS items_last_14d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 14 DAY) AS unique_skus_last_14d,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 30 DAY) AS orders_last_30d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 30 DAY), 0) AS revenue_last_30d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 30 DAY), 0)::BIGINT AS items_last_30d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 30 DAY) AS unique_skus_last_30d,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 60 DAY) AS orders_last_60d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 60 DAY), 0) AS revenue_last_60d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 60 DAY), 0)::BIGINT AS items_last_60d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 60 DAY) AS unique_skus_last_60d,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 90 DAY) AS orders_last_90d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 90 DAY), 0) AS revenue_last_90d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 90 DAY), 0)::BIGINT AS items_last_90d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 90 DAY) AS unique_skus_last_90d,
    count(DISTINCT invoice) FILTER (age <= INTERVAL 180 DAY) AS orders_last_180d,
    coalesce(sum(revenue) FILTER (age <= INTERVAL 180 DAY), 0) AS revenue_last_180d,
    coalesce(sum(quantity) FILTER (age <= INTERVAL 180 DAY), 0)::BIGINT AS items_last_180d,
    count(DISTINCT stock_code) FILTER (age <= INTERVAL 180 DAY) AS unique_skus_last_180d
FROM (SELECT *, feature_end - invoice_date AS age FROM history_lines)
GROUP BY ALL
