WITH files AS (
    SELECT source_name, count(DISTINCT file_name) AS files
    FROM landing_lines WHERE run_date = (SELECT max(run_date) FROM landing_lines) GROUP BY ALL
),
lines AS (
    SELECT source_name, count(*) - count(reason) AS loaded, count(reason) AS rejected
    FROM ${parsed_lines} WHERE run_date = (SELECT max(run_date) FROM landing_lines) GROUP BY ALL
)
SELECT source_name, coalesce(files.files, 0) AS files, coalesce(loaded, 0) AS loaded_rows,
    coalesce(rejected, 0) AS rejected_rows
FROM (SELECT DISTINCT source_name FROM ${declared_columns})
LEFT JOIN files USING (source_name)
LEFT JOIN lines USING (source_name)
