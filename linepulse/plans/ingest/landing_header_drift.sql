WITH files AS (
    SELECT file_name, run_date, source_name,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM ${split_lines} GROUP BY ALL
),
sources AS (
    SELECT source_name, list(column_name ORDER BY position) AS declared FROM ${declared_columns} GROUP BY ALL
),
compared AS (
    SELECT *,
        [name FOR name IN declared IF NOT list_contains(header, name)] AS missing,
        [name FOR name IN header IF NOT list_contains(declared, name)] AS extra,
        [name FOR name IN header IF list_contains(declared, name)] AS known
    FROM files JOIN sources USING (source_name)
)
SELECT file_name, run_date, source_name,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    CASE WHEN list_sort(known) <> list_sort(declared) THEN 'unusable' WHEN len(extra) > 0 THEN 'extended'
         WHEN header <> declared THEN 'reordered' ELSE 'exact' END AS verdict,
    data_lines
FROM compared
