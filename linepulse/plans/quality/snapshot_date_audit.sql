SELECT source_name, expected_from, expected_to,
    count(*) FILTER (dt BETWEEN expected_from AND expected_to) AS rows_in_range,
    count(*) FILTER (dt < expected_from) AS rows_before,
    count(*) FILTER (dt > expected_to) AS rows_after,
    count(content) - count(dt) AS rows_undated,
    min(dt) AS min_dt,
    max(dt) AS max_dt
FROM (VALUES
    ('subscribers', DATE '2025-05-01', DATE '2025-05-01'),
    ('network_voice', DATE '2025-06-30', DATE '2025-06-30'),
    ('network_data', DATE '2025-06-30', DATE '2025-06-30'),
    ('complaints', DATE '2025-05-31', DATE '2025-06-30'),
    ('churn_label', DATE '2025-05-31', DATE '2025-05-31')
) AS expected (source_name, expected_from, expected_to)
LEFT JOIN ${source_keys} USING (source_name)
GROUP BY ALL
