-- Every landing line with its RFC 4180 fields; null if it is empty or no valid record.
SELECT *,
    CASE WHEN line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] END AS fields
FROM landing_lines
