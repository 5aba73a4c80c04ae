SELECT 'staging.stg_' || replace(source_name, 'churn_label', 'churn') AS view_name,
    column_name,
    position::INTEGER AS position,
    replace(data_type, 'varchar', 'string') AS data_type,
    count(cells.source_name) AS row_count,
    count(cells.source_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM ${declared_columns} LEFT JOIN ${source_cells} AS cells USING (source_name, column_name)
GROUP BY ALL
