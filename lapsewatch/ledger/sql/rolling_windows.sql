-- uses: window_dates, history_lines, label_lines, churn_labels
SELECT
    window_name, feature_end, label_end,
    (SELECT count(*) FROM history_lines WHERE window_name = w.window_name) AS history_lines,
    (SELECT count(*) FROM label_lines WHERE window_name = w.window_name) AS label_lines,
    (SELECT count(*) FROM churn_labels WHERE window_name = w.window_name) AS active_customers,
    (SELECT count(DISTINCT customer_id) FROM label_lines WHERE window_name = w.window_name)
        AS buying_customers,
    (SELECT avg(churn) FROM churn_labels WHERE window_name = w.window_name) AS churn_rate
FROM window_dates w
