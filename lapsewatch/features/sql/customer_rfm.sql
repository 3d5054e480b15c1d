-- uses: history_lines
SELECT
    window_name, customer_id,
    date_sub('day', max(invoice_date), max(feature_end))::INT AS recency_days,
    date_sub('day', min(invoice_date), max(feature_end))::INT AS tenure_days,
    count(DISTINCT invoice) AS frequency,
    sum(revenue) AS monetary,
    sum(quantity)::BIGINT AS n_items,
    count(DISTINCT stock_code) AS product_diversity,
    month(min(invoice_date))::INT AS cohort_month,
    year(min(invoice_date))::INT AS cohort_year,
    tenure_days AS days_since_cohort
FROM history_lines
GROUP BY window_name, customer_id
