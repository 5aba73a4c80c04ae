SELECT file_name, line_no, run_date, source_name, reason, bad_column, line_text
FROM ${parsed_lines}
WHERE reason IS NOT NULL
