SELECT source_name, column_name,
    count(cells.source_name) AS row_count,
    count(cells.source_name) - count(number) AS null_count,
    count(*) FILTER (number = 0) AS zero_count,
    count(*) FILTER (number < 0 OR (column_name LIKE '%ratio%' AND number > 1)) AS out_of_range,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_samp(number) AS stddev_value
FROM ${declared_columns}
LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS number FROM ${source_cells}) AS cells
    USING (source_name, column_name)
WHERE data_type = 'double'
GROUP BY ALL
