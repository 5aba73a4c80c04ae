WITH lines AS MATERIALIZED (
    SELECT * FROM ${split_lines} WHERE run_date = (SELECT max(run_date) FROM landing_lines)
), files AS MATERIALIZED (
    SELECT file_name, source_name, line_text AS header_line, [lower(name) FOR name IN fields] AS names
    FROM lines WHERE line_no = 1 AND NOT list_contains(names, '') AND list_unique(names) = len(names)
), loaded AS MATERIALIZED (
    SELECT files.source_name, names, fields FROM lines JOIN files USING (file_name)
    WHERE line_no > 1 AND line_text <> header_line AND len(fields) = len(names)
), cells AS (
    SELECT * FROM (SELECT source_name, unnest(names) AS column_name, unnest(fields) AS field FROM loaded)
    JOIN ${field_types} USING (field)
)
SELECT source_name, column_name,
    CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
         WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS data_type,
    coalesce(max(size), 0) AS row_count,
    coalesce(max(size), 0) - count(field) AS null_count,
    CASE WHEN bool_and(is_bigint) THEN count(DISTINCT try_cast(field AS BIGINT))
         WHEN bool_and(is_double) THEN count(DISTINCT try_cast(field AS DOUBLE))
         ELSE count(DISTINCT field) END AS distinct_count
FROM (SELECT DISTINCT source_name, unnest(names) AS column_name FROM files)
LEFT JOIN (SELECT source_name, count(*) AS size FROM loaded GROUP BY source_name) USING (source_name)
LEFT JOIN cells USING (source_name, column_name)
GROUP BY source_name, column_name
