WITH loaded AS (
    SELECT run_date, source_name, count(*) AS loaded_rows, list_distinct(list(cell[1]::BIGINT)) AS numbers
    FROM ${parsed_lines} WHERE reason IS NULL GROUP BY ALL
), extracts AS (
    SELECT run_date, source_name, coalesce(loaded_rows, 0) AS loaded_rows, coalesce(loaded.numbers, []) AS present,
        lag(coalesce(loaded.numbers, [])) OVER (PARTITION BY source_name ORDER BY run_date) AS earlier
    FROM (
        SELECT run_date, unnest(['subscribers', 'device_location', 'network_voice', 'network_data', 'complaints',
            'churn_label']) AS source_name
        FROM (SELECT DISTINCT run_date FROM landing_lines)
    ) LEFT JOIN loaded USING (run_date, source_name)
)
SELECT run_date, source_name, loaded_rows, len(present) AS lines, len(earlier) AS lines_before,
    len(list_distinct(present || earlier)) - len(earlier) AS added_lines,
    added_lines + len(earlier) - len(present) AS dropped_lines,
    if(source_name = 'complaints', abs(added_lines - dropped_lines), added_lines + dropped_lines)
        > 0.2::DOUBLE * len(earlier) AS suspect
FROM extracts
