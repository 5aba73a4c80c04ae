SELECT source_name,
    column_name,
    count(cells.source_name) AS row_count,
    count(cells.source_name) - count(nullif(cell, '')) AS null_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    CASE WHEN data_type = 'varchar' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_chars
FROM ${declared_columns} LEFT JOIN ${source_cells} AS cells USING (source_name, column_name)
GROUP BY source_name, column_name, data_type
