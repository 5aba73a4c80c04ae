-- Every data line of a known source: its fields in declared order, and why it is rejected, if it is.
WITH lines AS MATERIALIZED ${split_lines},
cells AS (
    SELECT line.*, header.fields AS header, column_name, position, data_type,
        len([name FOR name IN header.fields IF name = column_name]) AS times_named,
        nullif(line.fields[list_position(header.fields, column_name)], '') AS field
    FROM lines AS line
    JOIN ${declared_columns} USING (source_name)
    LEFT JOIN (SELECT file_name, fields FROM lines WHERE line_no = 1) AS header USING (file_name)
    WHERE line.line_no > 1 AND line.line_text <> ''
),
judged AS (
    SELECT file_name, line_no, run_date, source_name, line_text,
        list(field ORDER BY position) AS cell,
        bool_and(coalesce(times_named = 1, false)) AS header_fits,
        bool_and(coalesce(len(fields) = len(header), false)) AS shape_fits,
        arg_min(column_name, position) FILTER (
            NOT CASE data_type WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double
                               WHEN 'date' THEN is_date END
        ) AS misfit
    FROM cells LEFT JOIN ${field_types} USING (field)
    GROUP BY ALL
)
SELECT file_name, line_no, run_date, source_name, line_text, cell,
    CASE WHEN NOT header_fits THEN 'header' WHEN NOT shape_fits THEN 'shape'
         WHEN misfit IS NOT NULL THEN 'type' END AS reason,
    CASE WHEN header_fits AND shape_fits THEN misfit END AS bad_column
FROM judged
