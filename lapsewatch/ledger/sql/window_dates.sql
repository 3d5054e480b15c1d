-- uses: clean_invoice_lines
SELECT
    window_name,
    last_day - to_days(days_back + 90) AS feature_end,
    last_day - to_days(days_back) AS label_end
FROM (SELECT max(invoice_date)::DATE::TIMESTAMP AS last_day FROM clean_invoice_lines),
    (VALUES ('train', 180), ('val', 90), ('test', 0)) AS offsets(window_name, days_back)
WHERE last_day IS NOT NULL
