-- uses: clean_export_lines
SELECT * EXCLUDE (first_file) FROM clean_export_lines
