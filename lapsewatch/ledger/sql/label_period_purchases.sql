-- uses: label_lines
SELECT DISTINCT window_name, customer_id, stock_code FROM label_lines
