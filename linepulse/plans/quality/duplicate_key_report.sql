WITH per_column AS (
    SELECT source_name, msisdn, column_name, position,
        count(*) AS row_count,
        count(DISTINCT content) AS distinct_rows,
        count(DISTINCT [content ->> column_name]) AS distinct_values
    FROM ${source_keys} JOIN ${declared_columns} USING (source_name)
    WHERE source_name <> 'complaints' AND msisdn IS NOT NULL
    GROUP BY ALL
)
SELECT source_name, msisdn, row_count, distinct_rows,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (distinct_values > 1), '')
        AS differing_columns
FROM per_column
WHERE row_count > 1
GROUP BY ALL
