-- uses: history_lines
SELECT DISTINCT window_name, customer_id FROM history_lines
