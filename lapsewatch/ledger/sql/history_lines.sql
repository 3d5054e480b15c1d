-- uses: clean_invoice_lines, window_dates
SELECT * FROM clean_invoice_lines JOIN window_dates ON invoice_date < feature_end
