-- uses: history_lines, label_lines
SELECT window_name, customer_id, last_purchase_pre, (bought IS NULL)::INT AS churn
FROM (
    SELECT window_name, customer_id, max(invoice_date) AS last_purchase_pre
    FROM history_lines
    GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT window_name, customer_id, true AS bought FROM label_lines)
    USING (window_name, customer_id)
