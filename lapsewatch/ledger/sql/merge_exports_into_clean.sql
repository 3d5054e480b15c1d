-- uses: clean_invoice_lines, clean_export_lines
SELECT * EXCLUDE (first_file), if(count(*) = 1, min(first_file), NULL) AS first_file
FROM (FROM clean_invoice_lines UNION ALL BY NAME FROM clean_export_lines)
GROUP BY ALL
