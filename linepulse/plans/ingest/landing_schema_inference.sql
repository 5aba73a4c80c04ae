WITH cells AS MATERIALIZED (
    SELECT file_name, line_no, len(fields) AS width,
        unnest(fields) AS field, generate_subscripts(fields, 1)::INTEGER AS position
    FROM ${split_lines}
)
SELECT file_name, position, header.field AS column_name,
    CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
         WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS inferred_type,
    count(body.field) AS filled_values
FROM (SELECT * FROM cells WHERE line_no = 1) AS header
LEFT JOIN (SELECT * FROM cells JOIN ${field_types} USING (field) WHERE line_no > 1) AS body
    USING (file_name, width, position)
GROUP BY file_name, position, header.field
